"""tabsight: tabular analysis on Spark DataFrames.

Profiling, cleaning, chart aggregates, per-segment hypothesis tests, linear and
logistic models with diagnostics, rebalancing, tree ensembles and model
comparison.  Every operator takes and returns Spark DataFrames; row-level work
stays on the executors and the driver only ever holds results sized by
columns, levels, buckets or tree nodes.
"""

from tabsight.session import build_session, checkpoint_root, output_root

__all__ = ["build_session", "checkpoint_root", "output_root"]
