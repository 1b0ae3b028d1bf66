"""Column helpers, special functions and distributed order statistics."""
