"""What was worked out for a word, remembered in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tabsight.llm.shingles import BLANK, scan_words

PLACES = 1 << 20


class WordTable:
    """Turns texts into whole numbers, such as token ids, that depend on each word alone.

    ``look_up`` gives the numbers of a list of words, one after the other, and how many each word has.  It is asked
    once and the word is then known by its hash, which ignores the case of A to Z.  Each value of the hash's last
    bits has one place; of two words with the same place the later one stays, so rare words can't fill the memory.
    """

    def __init__(self, look_up: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], blank: np.ndarray = BLANK) -> None:
        self.look_up, self.blank = look_up, blank
        self.word = np.zeros(PLACES, np.uint64)
        self.begin, self.size = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.numbers, self.used = np.zeros(PLACES, np.int32), 0

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, size = self.look_up(words)
        end = self.used + len(found)
        if end > len(self.numbers):
            self.numbers = np.concatenate([self.numbers[:self.used], np.zeros(end, np.int32)])
        self.numbers[self.used:end] = found
        begin = self.used + np.cumsum(size) - size
        self.used = end
        return begin, size

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts in order, and where each text begins; the last value is the end."""
        if self.used > 4 * PLACES:
            self.word[:], self.used = 0, 0
        data, hashes, starts, ends, first = scan_words(texts, self.blank)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        begin, size = self.begin[place], self.size[place]
        new = np.flatnonzero(self.word[place] != hashes)
        if len(new):
            words, example, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            example = new[example]
            own_begin, own_size = self._learn([data[lo:hi].decode("utf-8", "surrogatepass") for lo, hi in
                                               zip(starts[example].tolist(), ends[example].tolist(), strict=True)])
            begin[new], size[new] = own_begin[same], own_size[same]
            # equal places are written in the same order in all three arrays
            place = place[example]
            self.word[place], self.begin[place], self.size[place] = words, own_begin, own_size
        stop = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        return self.numbers[np.arange(stop[-1]) + np.repeat(begin - stop[:-1], size)], stop[first]
