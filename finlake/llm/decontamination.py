"""Finding benchmark items inside training documents.

A window as long as an item is laid over a document wherever the two share one
of the item's rarest runs of five words, aligned on that run.  An item has so
many of these that no window without any can reach the wanted similarity; a
phrase that many items share therefore lays no windows for items with rarer
words.

Windows and items are compared by SimHash, as a whole and in parts of up to
seven words.  Each fingerprint is cut into one block more than the radius has
bits, so any two within the radius agree in a block, and an equality join on
blocks finds all of them.  Where similarity is high enough, words are replaced
in fewer places than there are parts, so some part is unchanged, even if the
whole window's fingerprint is out of reach.  What the blocks find is verified
with the exact similarity.

Documents meet the items' runs of words in a join that Spark broadcasts
while the benchmark is small, so texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 3  # bits of 64 in which two fingerprints may differ
PART_WORDS = 7

_SEPARATORS = r"[\s\p{Punct}]+"


def words(text: Column) -> Column:
    """Lower-case words, without white space and punctuation."""
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def shingles(of: str) -> Column:
    """Hashes of every run of five words of an array column, in order."""
    run = ", ".join(f"{of}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(
        f"if(size({of}) >= {SHINGLE_WORDS}, "
        f"transform(sequence(0, size({of}) - {SHINGLE_WORDS}), i -> xxhash64({run})), cast(array() as array<bigint>))"
    )


def simhash(of: str) -> Column:
    """64-bit SimHash of an array of hashes: each bit as most of them have it."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (print, b) -> print | if(
            2 * aggregate({of}, 0L, (s, h) -> s + (shiftrightunsigned(h, b) & 1L)) > size({of}), shiftleft(1L, b), 0L))"""
    )


def fingerprints(texts: DataFrame, keys: list[str], of: str) -> DataFrame:
    """``keys``, ``part``, ``print``, ``block`` and ``bits`` of the array of words ``of``, laid out for ``n`` words.

    Part 0 is the whole array.  The others cut ``n`` words evenly, so equal
    parts of a window and its item have equal numbers.
    """
    parts = f"(1 + n div {PART_WORDS})"
    hashed = texts.select(*keys, "n", F.explode(F.array(F.transform(of, lambda word: F.xxhash64(word)))).alias("hashes"))
    cut = f"""transform(sequence(0, {parts}), p -> struct(p as part, if(p = 0, hashes, slice(
        hashes, (p - 1) * n div {parts} + 1, p * n div {parts} - (p - 1) * n div {parts})) as own))"""
    prints = hashed.select(*keys, F.inline(F.expr(cut))).where("size(own) > 0").select(*keys, "part", simhash("own").alias("print"))
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    blocks = F.array(
        *(
            F.struct(
                F.lit(k).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits")
            )
            for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
        )
    )
    return prints.select("*", F.inline(blocks))


def benchmark_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Items with their words, number of words ``n``, and each distinct shingle's weight.

    A shingle weighs one over the number of items that hold it, so that an
    item is also found where only a template shared by many items is missing.
    """
    items = benchmark.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("item_words")
    )
    items = items.dropDuplicates(["item_id"]).withColumn("n", F.size("item_words"))
    held = items.select("item_id", F.explode(F.array_distinct(shingles("item_words"))).alias("shingle"))
    weights = held.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = held.join(weights, "shingle").groupBy("item_id").agg(F.collect_list(F.struct("shingle", "weight")).alias("weights"))
    return items.join(weighted, "item_id")


def rare_runs(items: DataFrame, min_similarity: float) -> DataFrame:
    """``item_id``, ``n``, ``at`` and ``shingle`` of the rarest runs of each item.

    A window that lacks all of them lacks more than the similarity allows,
    plain or weighted, as the rarest runs also weigh most.
    """
    rarest = Window.partitionBy("item_id").orderBy(F.desc("weight"), "shingle")
    runs = items.select("item_id", F.size("weights").alias("distinct"), F.inline("weights"))
    runs = runs.withColumn("nth", F.row_number().over(rarest))
    rare = runs.where(F.col("nth") <= F.floor((1 - min_similarity) * F.col("distinct") + 1e-9) + 1)
    places = items.select("item_id", "n", F.posexplode(shingles("item_words")).alias("at", "shingle"))
    return places.join(rare.select("item_id", "shingle"), ["item_id", "shingle"])


def lay_windows(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """``id``, ``item_id``, ``first_word``, ``n`` and words of every window that shares a rare run with its item."""
    runs = texts.select("id", F.posexplode(shingles("words")).alias("pos", "shingle"))
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("first_word")
    hits = runs.join(anchors, "shingle").select("id", "item_id", start, "n").distinct()
    # Stored first: Spark then knows its size and moves the texts only if it is large.
    hits = stored(hits, "benchmark-hits")
    return texts.join(hits, "id").select("id", "item_id", "first_word", "n", F.expr("slice(words, first_word + 1, n)").alias("window"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: the document's id, ``item_id``, ``first_word`` (where the best
    window begins, in words) and ``similarity`` (Jaccard over runs of five
    words, plain or weighted, the larger; at least ``min_similarity``, which
    shouldn't be under 0.8).  Null texts, rows with a null id and items under
    five words match nothing.  Rows that share an id count as one document.
    """
    items = stored(benchmark_items(benchmark, item_id_col, item_text_col), "benchmark-items")
    anchors = stored(rare_runs(items, min_similarity), "benchmark-runs")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    windows = stored(lay_windows(texts, anchors), "benchmark-windows")
    place = ["id", "item_id", "first_word"]
    own = fingerprints(windows, place, "window")
    known = fingerprints(items, ["item_id"], "item_words").withColumnRenamed("print", "item_print")
    near = own.join(known, ["item_id", "part", "block", "bits"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    )
    pairs = windows.join(near.select(*place).distinct(), place, "left_semi").join(items.select("item_id", "weights"), "item_id")
    pairs = pairs.withColumn("own", F.array_distinct(shingles("window")))
    shared = F.filter("weights", lambda s: F.array_contains("own", s["shingle"]))
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda sum_, s: sum_ + s["weight"])
    other = F.size("own") - F.size(shared)
    plain = F.size(shared) / (F.size("weights") + other)
    similarity = F.greatest(plain, total(shared) / (total(F.col("weights")) + other))
    return (
        pairs.withColumn("similarity", similarity)
        .where(F.col("similarity") >= min_similarity)
        .groupBy("id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best"))
        .select(F.col("id").alias(id_col), "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )
