"""What each filter of a chain removes, in every order the chain can take.

A document is reduced to the set of filters that it fails.  In an order of
the filters, the first one that it fails removes it.  Listed alphabetically,
all orders with the same beginning are neighbours, so for one set of failed
filters and one step, the orders in which the document goes at that step form
a few intervals.  Counts are added where an interval begins and taken off
where it ends; running sums over the orders then give every order's totals.
The orders of five filters cost 120 places in an array, not 120 passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.word_blocks import WordBlock, repeated, text_slices
from finlake.session import stored

FILTERS = "ABCDE"  # few words, few distinct words, many capitals, symbols, copy of an earlier document
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
_COPY = 1 << FILTERS.index("E")

_CAPITALS, _SYMBOLS = np.zeros(256, bool), np.zeros(256, bool)
_CAPITALS[65:91] = True
_SYMBOLS[list(b"#$%&*|")] = True

COUNTS = ("documents", "good", "toxic")


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Per text, a bit for each of the filters A to D that it fails (null: empty)."""
    block = WordBlock(texts)
    words = block.sums()
    _, again = repeated(block.hashes ^ block.text_keys[block.text])
    fails = (
        words < MIN_WORDS,
        100 * (words - block.sums(again)) < MIN_DISTINCT_PERCENT * words,
        100 * block.per_text(_CAPITALS[block.data]) > MAX_CAPITALS_PERCENT * block.per_text((block.data & 0xC0) != 0x80),
        block.per_text(_SYMBOLS[block.data]) > 0,
    )
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def documents_by_failure(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Per ``part`` and set of ``failed`` filters: ``documents``, ``good`` and ``toxic`` ones.

    A text is a copy if a row with a smaller ``doc_id`` has the same one.  All
    rows are counted as copies first; then each distinct text's first row is
    counted back.  So a text with any number of copies is one row of a grouped
    minimum, and no row has to meet its copies.
    """
    id_type, part = docs.schema["doc_id"].dataType.simpleString(), F.coalesce(part.cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("id"),
        part.alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                columns = [piece["id"], piece["part"], piece["content"], pa.array(failed_filters(piece["text"]), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "content", "failed"])

    judged = rows.mapInArrow(judge, f"doc_id {id_type}, part string, content binary, failed int")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = stored(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed-filters")

    copies = judged.groupBy("part", (F.col("failed") + _COPY).alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "failed", "good", "toxic")
    first = judged.groupBy("content").agg(F.min(order).alias("first")).select("first.*")
    moves = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("sign")), F.struct(F.lit(_COPY).alias("bit"), F.lit(-1).alias("sign"))))
    moved = first.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    moved = moved.withColumn("move", moves).select(
        "part", (F.col("failed") + F.col("move.bit")).alias("failed"), *((F.col(c) * F.col("move.sign")).alias(c) for c in COUNTS)
    )
    return copies.unionByName(moved).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``(failed, step, begin, end)``: a document that fails these filters goes at this step in orders ``begin`` to ``end - 1``.

    Orders of ``n`` filters are numbered alphabetically.  An order's number is
    the sum, over its places, of how many unused filters come before the one
    there, times the number of ways to order the rest.
    """
    found = []
    for step in range(n):
        size = factorial(n - 1 - step)
        for start in permutations(range(n), step + 1):
            smaller = (sum(f < chosen for f in range(n) if f not in start[:i]) for i, chosen in enumerate(start))
            begin = sum(s * factorial(n - 1 - i) for i, s in enumerate(smaller))
            passed = sum(1 << f for f in start[:-1])
            found += [(m, step, begin, begin + size) for m in range(1 << n) if m >> start[-1] & 1 and not m & passed]
    return found


def audit_filter_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per ``part``, order of the filters and step: what the step's filter removes there.

    ``counts`` is a table as :func:`documents_by_failure` returns it, with one
    bit of ``failed`` per letter of ``filters``.  ``kept`` documents are left
    after the step, ``removed`` ones go at it (``good_lost`` and ``toxic_lost``
    of them are labelled so), ``redundant`` ones fail its filter but went
    before, ``unique_fails`` fail no other filter.  ``shapley`` sums what the
    filter removes over all orders.  Parts without documents have no rows.
    """
    n = len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    letters = np.array([[filters.index(letter) for letter in order] for order in orders])
    failed, step, begin, end = np.array(removal_intervals(n)).T
    places = np.arange(len(orders))[:, None]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        by_set = np.zeros((1 << n, len(COUNTS)), np.int64)  # at most one row per set of filters
        by_set[rows["failed"]] = rows[list(COUNTS)]
        edges = np.zeros((len(orders) + 1, n, len(COUNTS)), np.int64)
        np.add.at(edges, (begin, step), by_set[failed])
        np.add.at(edges, (end, step), -by_set[failed])
        removed, good, toxic = np.moveaxis(np.cumsum(edges, axis=0)[:-1], 2, 0)
        fails = np.array([by_set[[m for m in range(1 << n) if m >> f & 1], 0].sum() for f in range(n)])
        alone = by_set[1 << np.arange(n), 0]
        of_filter = np.zeros((len(orders), n), np.int64)
        of_filter[places, letters] = removed
        return pd.DataFrame(
            {
                "part": key[0],
                "filter_order": np.repeat(orders, n),
                "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
                "kept": (by_set[:, 0].sum() - np.cumsum(removed, axis=1)).ravel(),
                "removed": removed.ravel(),
                "redundant": (fails[letters] - removed).ravel(),
                "unique_fails": alone[letters].ravel(),
                "good_lost": good.ravel(),
                "toxic_lost": toxic.ravel(),
                "shapley": of_filter.sum(0)[letters].ravel(),
            }
        )

    measures = "kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley".replace(",", " bigint,")
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {measures} bigint")
