"""Quality rules by repetition: how much of a text lies inside repeated n-grams and lines.

Texts made of repeated passages (menus, spun pages, templates) teach a
language model little.  For several n-gram lengths the operator measures the
share of a text's characters inside n-grams that occurred earlier in the same
text, and the same for whole lines, and rejects texts beyond a limit.

Each text is judged alone, in one pass without a shuffle, so skew between
sources or copies doesn't matter.  Word n-grams are found with rolling
hashes: an n-gram can only repeat where its first n-1 words do, so each
length looks only at what the shorter one left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finlake.llm.word_blocks import WordBlock, repeated, text_slices

# Most of a text's characters that repeated n-grams of each length may hold
# (published limits for web text), and that repeated lines may hold.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_CHARS_LIMIT = 0.20
LINE_LIMIT = 0.30

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def measures(texts: pa.Array, ngram_limits: dict[int, float] = NGRAM_LIMITS) -> dict[str, np.ndarray]:
    """Counts, repetition shares and verdicts of an array of texts."""
    block = WordBlock(texts)
    key = block.text_keys
    words, chars = block.sums(), block.sums(block.chars)

    line_text, line_hash, first, after = block.lines()
    _, again = repeated(line_hash ^ key[line_text])
    char_sums = np.concatenate(([0], np.cumsum(block.chars)))
    line_chars = char_sums[after] - char_sums[first]
    dup_lines = np.bincount(line_text[again], minlength=block.n)
    dup_line_chars = np.bincount(line_text[again], line_chars[again], block.n)
    lines = np.bincount(line_text, minlength=block.n)

    at, grams = block.grams(3)
    every, _ = repeated(grams ^ key[block.text[at]])
    at = at[every]
    repeat_words = block.sums(block.covered(at, 3))

    share = {}
    fails = (dup_line_chars > LINE_CHARS_LIMIT * chars) | (dup_lines > LINE_LIMIT * lines)
    for n in range(4, max(ngram_limits) + 1):
        at, grams = block.grams(n, at)
        every, later = repeated(grams ^ key[block.text[at]])
        if n in ngram_limits:
            inside = block.sums(block.covered(at[later], n) * block.chars)
            share[n] = inside / np.maximum(chars, 1)
            fails |= share[n] > ngram_limits[n]
        at = at[every]

    base_failed = (words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_WORDS_PERCENT * words)
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": block.per_text(_SYMBOLS[block.data]),
        "n_dup_lines": dup_lines.astype(np.int64),
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~fails,
        "dup_line_share": dup_line_chars / np.maximum(chars, 1),
        **{f"dup_{n}gram_share": v for n, v in share.items()},
    }


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, repetition shares and verdict.

    Words are runs of anything but ASCII white space.  ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one) and ``n_repeat_words`` (words inside three-word runs found twice or
    more) are counts.  ``base_failed`` marks texts under 50 words or with
    over half their words repeated; ``kept`` also asks that no share exceeds
    its limit.  A null or empty text has no words and fails.  Repeated rows
    are judged one by one, null ids are passed through, other columns are
    left out, and an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, dup_line_share double, "
        + ", ".join(f"dup_{n}gram_share double" for n in NGRAM_LIMITS)
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = measures(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *(pa.array(v) for v in found.values())], [id_col, *found]
                )

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(judge, schema)
