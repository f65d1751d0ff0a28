"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Each text is a set of five-word shingles, weighted by how often it holds one
and how rare that shingle is in the corpus.  Improved consistent weighted
sampling draws samples that two texts share with a probability equal to
their weighted Jaccard similarity.  Samples are banded; texts that share a
band are candidates, and each candidate pair is verified with the exact
weighted similarity.  Verified links are joined to classes.

Hot groups stay harmless: equal texts become one before anything is
compared, and a band's members are first compared with its most connected
one.  What such heads leave apart is few texts, and these meet only where they
share one of their rarest shingles, as any two that are similar enough must.
Nothing but the shingle weights' table (of a fixed size) is gathered on the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.word_blocks import NOT_A_WORD, WordBlock, mixed, repeated, text_slices
from finlake.session import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 14, 4

# Shingles are counted in this many buckets, as in feature hashing.  The
# rarest weigh 1, those in every document RARITY_FLOOR: a large group of near
# copies makes its own shingles common, and must still be recognised.
BUCKETS = 1 << 18
RARITY_FLOOR = 0.8

HEADS = 2  # members of a band that all its others are compared with
MAX_COUNT = 65_535  # more repetitions of a shingle in one text count as so many
SLICE = 500_000  # bytes of text handled at a time: samples take many arrays of that length

_SAMPLES = BANDS * ROWS
_LUT = 4096


def _gamma_table() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middle of _LUT equal steps."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(_LUT) + 0.5) / _LUT, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_table()
_LOG_GAMMA = np.log(_GAMMA)
_SEEDS = mixed(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, WordBlock]:
    """Distinct shingles of each text as 32-bit hashes: text numbers (ascending), hashes and counts.

    A text of one to four words is one shingle; one without words has none.
    """
    block = WordBlock(texts, NOT_A_WORD, fold_case=True)
    at, runs = block.grams(SHINGLE_WORDS)
    text = block.text[at]
    words = block.sums()
    short = np.flatnonzero((words > 0) & (words < SHINGLE_WORDS))
    first = np.searchsorted(block.text, short)
    text = np.concatenate((text, short))
    runs = np.concatenate((runs, block.words.of(first, first + words[short])))
    keys = np.sort((text.astype(np.uint64) << np.uint64(32)) | (runs >> np.uint64(32)))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    starts = np.flatnonzero(new)
    counts = np.minimum(np.diff(np.append(starts, len(keys))), MAX_COUNT)
    keys = keys[starts]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts, block


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each shingle bucket, from the share of all documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                _, hashes, _, _ = text_shingles(part["text"])
                held += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
                texts += len(part)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(held[used], texts))], ["bucket", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # at most BUCKETS + 1 rows
    held = np.zeros(BUCKETS + 1)
    held[table["bucket"]] = table["n"]
    share = (held[:-1] + 1) / (held[-1] + 1)
    rarity = np.log1p(1 / share)
    return (RARITY_FLOOR + (1 - RARITY_FLOOR) * rarity / rarity.max()).astype(np.float32)


def weights(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weight of each shingle; repetitions count logarithmically."""
    return (1 + np.log(counts)).astype(np.float32) * rarity[hashes % BUCKETS]


def weighted_samples(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A row of consistent weighted samples per text that has shingles, in the order of ``text``.

    Per sample and shingle, r and c are drawn from Gamma(2, 1) and b from the
    unit interval, all by hash.  The shingle with the least
    ln a = ln c - r (floor(ln w / r + b) - b + 1) is the sample, and that value
    stands for it: only the same shingle at the same level gives it again.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    samples = np.empty((len(starts), _SAMPLES), np.float32)
    wide, log_weight = mixed(hashes.astype(np.uint64) + np.uint64(1)), np.log(weight)
    for k, seed in enumerate(_SEEDS):
        h = wide * seed
        h ^= h >> np.uint64(31)
        r = _GAMMA[(h & np.uint64(_LUT - 1)).astype(np.intp)]
        log_c = _LOG_GAMMA[(h >> np.uint64(12) & np.uint64(_LUT - 1)).astype(np.intp)]
        b = (h >> np.uint64(24) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
        level = np.floor(log_weight / r + b)
        samples[:, k] = np.minimum.reduceat(log_c - r * (level - b + 1), starts)
    return samples


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Per document ``id``, ``content`` (hash of its words), ``bands`` and its ``shingles`` with ``counts``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                text, hashes, counts, block = text_shingles(part["text"])
                samples = weighted_samples(text, hashes, weights(hashes, counts, rarity)) if len(text) else np.zeros((0, _SAMPLES), np.float32)
                bits = samples.view(np.uint32).astype(np.uint64).reshape(-1, BANDS, ROWS)
                bands = np.zeros(bits.shape[:2], np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands + bits[:, :, row] + np.uint64(row))
                has = np.bincount(text, minlength=block.n)
                band_ends = np.concatenate(([0], np.cumsum((has > 0) * BANDS)))
                ends = np.concatenate(([0], np.cumsum(has)))
                first, after = np.searchsorted(block.text, [np.arange(block.n), np.arange(1, block.n + 1)])
                offsets = lambda v: pa.py_buffer(v.astype(np.int32))
                binary = lambda v, size: pa.Array.from_buffers(pa.binary(), block.n, [None, offsets(ends * size), pa.py_buffer(np.ascontiguousarray(v))])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array(block.words.of(first, after).view(np.int64)),
                        pa.array((after - first).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(band_ends.astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                        binary(hashes, 4),
                        binary(counts.astype(np.uint16), 2),
                    ],
                    ["id", "content", "n_words", "bands", "shingles", "counts"],
                )

    return docs.mapInArrow(
        sign, f"id {id_type}, content bigint, n_words bigint, bands array<bigint>, shingles binary, counts binary"
    )


def weighted_jaccard(a: tuple[bytes, bytes], b: tuple[bytes, bytes], rarity: np.ndarray) -> float:
    """Exact weighted Jaccard similarity of two texts' shingles and counts."""
    hashes = [np.frombuffer(x[0], np.uint32) for x in (a, b)]
    own = [weights(h, np.frombuffer(x[1], np.uint16), rarity) for h, x in zip(hashes, (a, b))]
    _, in_a, in_b = np.intersect1d(*hashes, assume_unique=True, return_indices=True)
    shared = np.minimum(own[0][in_a], own[1][in_b]).sum()
    return float(shared / max(own[0].sum() + own[1].sum() - shared, 1e-9))


def verified(pairs: DataFrame, signed: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar enough."""
    pairs = stored(pairs, "near-pairs")
    side = lambda name: signed.select(
        F.col("id").alias(name), F.col("shingles").alias(f"{name}_shingles"), F.col("counts").alias(f"{name}_counts")
    )
    id_type = pairs.schema["a"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c] for c in ("a_shingles", "a_counts", "b_shingles", "b_counts"))
            near = [
                weighted_jaccard((a.as_py(), m.as_py()), (b.as_py(), n.as_py()), rarity) >= min_similarity
                for a, m, b, n in zip(*columns)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(verify, f"a {id_type}, b {id_type}")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it is connected with) of every id in ``links`` (``a``, ``b``).

    Alternates between hanging each id's larger neighbours under its smallest
    one and doing so with its smaller ones, until only stars are left.  Each
    step aggregates before it shuffles, and is stored.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = stored(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now


def near_links(members: DataFrame, signed: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts among the ``members`` (``id``) of each ``band`` and ``key``.

    A band's members are compared with a head: the one whose bands together
    hold the most members, which is most likely the text that others were
    copied from.  After HEADS of them, texts that share a band but no class
    yet are compared wherever they can be similar at all.
    """
    key = ["band", "key"]
    shared = stored(members.join(members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), key), "shared-bands")
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    # Shingles are as long as the texts: only those of texts that share a band go further, and they are moved once.
    signed = signed.select("id", "shingles", "counts").join(reach.select("id").hint("merge"), "id", "left_semi")
    signed = stored(signed, "shared-texts")
    apart = shared.drop("n").join(reach, "id").withColumn("root", F.col("id"))
    several = F.min("root") < F.max("root")
    links = None
    for _ in range(HEADS):
        bands = apart.groupBy(key).agg(F.max(F.struct("reach", "id", "root")).alias("head"), several.alias("several"))
        apart = stored(apart.join(bands.where("several").drop("several"), key), "bands-apart")
        pairs = apart.where("root <> head.root").select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b"))
        found = stored(verified(pairs.distinct(), signed, rarity, min_similarity), "near-links")
        links = found if links is None else links.union(found)
        apart = apart.where("id <> head.id").select("id", *key, "reach").join(connected(links), "id", "left")
        apart = apart.withColumn("root", F.coalesce("root", "id"))
    left = stored(apart.groupBy(key).agg(several.alias("several")).where("several"), "bands-left")
    texts = stored(apart.join(left, key, "left_semi").select("id", "root").distinct(), "texts-left")
    return links.union(verified(possible_pairs(texts, signed, rarity, min_similarity), signed, rarity, min_similarity))


def possible_pairs(texts: DataFrame, signed: DataFrame, rarity: np.ndarray, min_similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of ``texts`` (``id``) of different ``root`` that hold all those of ``min_similarity``.

    Each text lists its shingles from the rarest to the commonest.  Two texts
    that are similar enough share so much weight that the first shingle they
    have in common comes early in both lists: before a share of 1 - s of the
    heavier text's weight is over, and of (1 - s) / (1 + s) of the lighter's.
    Shingles that one text alone holds use up its share without meeting any.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                hashes = [np.frombuffer(x.as_py(), np.uint32) for x in part["shingles"]]
                counts = [np.frombuffer(x.as_py(), np.uint16) for x in part["counts"]]
                own = [weights(h, c, rarity).astype(float) for h, c in zip(hashes, counts)]
                at = pa.array(np.repeat(np.arange(len(part)), [len(h) for h in hashes]))
                total = pa.array([w.sum() for w in own])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(at),
                        part["root"].take(at),
                        total.take(at),
                        pa.array(np.concatenate(hashes).astype(np.int64)),
                        pa.array(np.concatenate(own)),
                    ],
                    ["id", "root", "total", "shingle", "weight"],
                )

    rows = texts.join(signed.select("id", "shingles", "counts"), "id").mapInArrow(
        spread, f"id {id_type}, root {id_type}, total double, shingle bigint, weight double"
    )
    rows = stored(rows, "shingles-left")
    held = stored(rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    text = Window.partitionBy("id")
    # Weight of the shingles that come earlier; those of one text alone come first.
    earlier = F.col("total") - F.sum("weight").over(text) + F.sum("weight").over(text.orderBy("n", "shingle")) - F.col("weight")
    rows = rows.join(held, "shingle").withColumn("earlier", earlier / F.col("total") - 1e-6)
    rows = stored(rows.where(F.col("earlier") <= 1 - min_similarity).drop("weight", "n"), "rarest-shingles")
    light = rows.where(F.col("earlier") <= (1 - min_similarity) / (1 + min_similarity)).alias("x")
    # Whatever two texts share comes from their first common shingle on, so enough weight must be left in both there.
    left = F.least(*(F.col(f"{t}.total") * (1 - F.col(f"{t}.earlier")) for t in "xy"))
    enough = left >= min_similarity / (1 + min_similarity) * (F.col("x.total") + F.col("y.total"))
    lighter = F.col("x.total") <= F.col("y.total") * (1 + 1e-6)
    pairs = light.join(rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & lighter & enough)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicate_classes(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id in its class of near duplicates.

    A document without near duplicates is its own class.  Null, empty and
    wordless texts are duplicates of each other.  Case, punctuation and white
    space don't count.  A row with a null id has a null class and is compared
    with nothing.  Rows that share an id count as one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null")
    rarity = shingle_rarity(named)
    signed = stored(signatures(named, rarity), "signatures")
    same = ["content", "n_words"]
    firsts = stored(signed.groupBy(same).agg(F.min("id").alias("first")), "distinct-texts")

    members = signed.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    members = stored(members.select("id", F.posexplode("bands").alias("band", "key")), "bands")
    roots = connected(near_links(members, signed, rarity, min_similarity))

    classes = firsts.join(roots, firsts["first"] == roots["id"], "left").select(*same, F.coalesce("root", "first").alias("class_id"))
    result = signed.select("id", *same).join(classes, same).select("id", "class_id")
    unnamed = docs.where("id is null").select("id", F.col("id").alias("class_id"))
    return result.unionByName(unnamed).withColumnRenamed("id", id_col)
