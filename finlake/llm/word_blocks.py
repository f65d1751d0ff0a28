"""Words, lines and word n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A :class:`WordBlock` holds one slice of an Arrow batch.  Hashes are rolling
polynomials modulo 2**64: a prefix sum over the bytes gives the hash of any
byte range, and a prefix sum over word hashes gives the hash of any run of
words, so every n-gram length costs one vector operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000  # text handled at a time; one longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# White space, control characters and ASCII punctuation.
NOT_A_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(batch: pa.RecordBatch, text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` bytes of text (null text counts as empty)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[text_col]), 0))
    begin, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > begin and held + n > size:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += n
    if len(lengths) > begin:
        yield batch.slice(begin)


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 65_536), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= SLICE_BYTES + 65_536:
            _POWERS[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


class RollingHash:
    """Hashes of any range of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._sums = _prefix(values * _powers(_BASE, len(values)))
        self._back = _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur more than once, and of those that equal an earlier key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


class WordBlock:
    """The words of ``texts`` (null: empty), by byte range, text number, hash and length."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.n + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        if fold_case:
            self.data = _LOWER[self.data]
        inside = ~separators[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        self.starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        self.text = np.searchsorted(self.bounds, self.starts, side="right") - 1
        self.bytes = RollingHash(self.data.astype(np.uint64) + np.uint64(1))
        self.hashes = self.bytes.of(self.starts, self.ends)
        self._points = _prefix(((self.data & 0xC0) != 0x80).astype(np.int64))
        self.chars = self._points[self.ends] - self._points[self.starts]
        self.words = RollingHash(self.hashes)
        self.text_keys = mixed(np.arange(1, self.n + 1, dtype=np.uint64))

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many of a byte mask's bytes each text holds."""
        sums = _prefix(mask.astype(np.int64))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def sums(self, of_words: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of a value of its words (their number by default)."""
        return np.bincount(self.text, of_words, self.n).astype(np.int64)

    def grams(self, n: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the runs of ``n`` words inside one text (starting ``at`` these words)."""
        at = np.arange(len(self.starts)) if at is None else at
        at = at[at + n <= len(self.starts)]
        at = at[self.text[at] == self.text[at + n - 1]]
        return at, self.words.of(at, at + n)

    def covered(self, at: np.ndarray, n: int) -> np.ndarray:
        """Mask of the words inside the runs of ``n`` words that start ``at`` these words."""
        edges = np.zeros(len(self.starts) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + n, -1)
        return np.cumsum(edges[:-1]) > 0

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per line with a word: its text number, hash, first word and word after its last."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.concatenate((np.arange(self.n), np.searchsorted(self.bounds, breaks, side="right") - 1))
        starts = np.concatenate((self.bounds[:-1], breaks + 1))
        order = np.lexsort((starts, text))
        text, starts = text[order], starts[order]
        last = np.append(text[1:] != text[:-1], True)[: len(text)]
        ends = np.where(last, self.bounds[text + 1], np.append(starts[1:], 0) - 1)
        first, after = np.searchsorted(self.starts, starts), np.searchsorted(self.starts, ends)
        full = after > first
        return text[full], self.bytes.of(starts[full], ends[full]), first[full], after[full]
