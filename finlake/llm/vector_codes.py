"""Short codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts.  Vectors are kept in
blocks, and each block has a cover tree per part position.  A node of a tree
is a ball: a centre, a radius and all points inside.  If the entry nearest to
the centre stays nearest anywhere in the ball, the whole node is assigned at
once, and cumulative sums give its share of the new mean.  Only balls that
could be split between entries are opened, and their loose points compared.

Trees are built once, stored, and read again in every round.  Per round the
codebooks travel to the tasks and one sum per entry and task comes back.
Coordinates are whole numbers, so results don't depend on how vectors are
spread over tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
STEPS = 1024  # per unit of a component
LARGEST = 8192.0  # components beyond are cut to it: squared distances stay exact in double precision
BLOCK_VECTORS = 1024
LOOSE_POINTS = 8  # a node with so few points isn't divided


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact for whole numbers."""
    return (points**2).sum(1)[:, None] - 2 * points @ others.T + (others**2).sum(1)


def ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` to before its ``end``."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


@dataclass(frozen=True)
class CoverTree:
    """Points in tree order, so that each node's points are neighbours, and the nodes' arrays."""

    points: np.ndarray
    order: np.ndarray  # the points' places in the block
    centre: np.ndarray  # as a place in tree order
    radius: np.ndarray
    begin: np.ndarray
    loose: np.ndarray  # from here to the end, points that lie in no child
    end: np.ndarray
    parent: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Each child's ball has at most half its parent's radius; centres of siblings lie further apart than that."""
        apart = squared_distances(points, points)
        order: list[int] = []
        nodes: list[list] = []

        def add(members: np.ndarray, centre: int, parent: int) -> None:
            farthest = apart[centre, members].max()
            number, node = len(nodes), [centre, farthest, len(order), 0, 0, parent]
            nodes.append(node)
            single = members
            if len(members) > LOOSE_POINTS and farthest > 0:
                near = apart[np.ix_(members, members)] <= farthest / 4
                left = near.sum(1) > 1
                single = [members[~left]]
                first = np.flatnonzero(members == centre)
                for i in np.concatenate((first, np.flatnonzero(left))):
                    if left[i]:
                        inside = near[i] & left
                        left &= ~inside
                        if inside.sum() > 1:
                            add(members[inside], members[i], number)
                        else:
                            single.append(members[inside])
                single = np.concatenate(single)
            node[3] = len(order)
            order.extend(single.tolist())
            node[4] = len(order)

        add(np.arange(len(points)), 0, -1)
        places = np.empty(len(points), np.int64)
        places[order] = np.arange(len(points))
        centre, farthest, begin, loose, end, parent = (np.array(column) for column in zip(*nodes))
        return cls(points[order], np.array(order), places[centre], np.sqrt(farthest), begin, loose, end, parent)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first of equals), and per entry its number of points and their sum."""
        nearest = np.empty(len(self.points), np.int64)
        running = np.zeros((len(self.points) + 1, self.points.shape[1] + 1))
        running[1:, 0], running[1:, 1:] = 1, self.points
        running = np.cumsum(running, axis=0)
        sums = np.zeros((len(entries), running.shape[1]))
        open_nodes, loose = np.array([0]), []
        while len(open_nodes):
            distance = squared_distances(self.points[self.centre[open_nodes]], entries)
            chosen = distance.argmin(1)
            rows = np.arange(len(open_nodes))
            best = np.sqrt(distance[rows, chosen])
            distance[rows, chosen] = np.inf
            # The margin covers rounding of the roots; equal distances are never sure but where all points are the same.
            radius = self.radius[open_nodes]
            sure = (radius == 0) | (np.sqrt(distance.min(1)) - best > 2 * radius + 1e-3)
            whole, entry = open_nodes[sure], chosen[sure]
            begin, end = self.begin[whole], self.end[whole]
            nearest[ranges(begin, end)] = np.repeat(entry, end - begin)
            np.add.at(sums, entry, running[end] - running[begin])
            opened = open_nodes[~sure]
            loose.append(ranges(self.loose[opened], self.end[opened]))
            open_nodes = np.flatnonzero(np.isin(self.parent, opened))
        places = np.concatenate(loose)
        nearest[places] = squared_distances(self.points[places], entries).argmin(1)
        np.add.at(sums, nearest[places], running[places + 1] - running[places])
        return nearest, sums

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **asdict(self) | {"points": self.points.astype(np.int32)})
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> CoverTree:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"points": arrays["points"].astype(float)})


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` isn't null and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def stepped(values: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(values.astype(float), -LARGEST, LARGEST) * STEPS)


def build_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors of ``size`` components: their ids, labels and one packed tree per part position."""
    fields = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(begin, BLOCK_VECTORS)
                values = stepped(np.asarray(block["embedding"].flatten()).reshape(len(block), size))
                trees = pa.array([CoverTree.build(part).pack() for part in np.split(values, PARTS, axis=1)])
                columns = {"vec_id": block["vec_id"], "label": block["label"], "trees": trees}
                lists = [pa.ListArray.from_arrays([0, len(column)], column) for column in columns.values()]
                yield pa.RecordBatch.from_arrays(lists, list(columns))

    columns = vectors.where(F.size("embedding") == size).select("vec_id", "label", "embedding")
    return columns.mapInArrow(build, ", ".join(f"{c} array<{t}>" for c, t in fields.items()) + ", trees array<binary>")


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round: each entry is the mean of its parts, rounded down; unused entries stay."""
    width = codebooks[0].shape[1]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, len(codebooks[0]), width + 1))
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(trees):
                    total[part] += CoverTree.unpack(tree.as_py()).assign(codebooks[part])[1]
        part, entry = np.nonzero(total[:, :, 0])
        sums = total[part, entry].astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "sums": list(sums)})

    partial = blocks.select("trees").mapInArrow(sum_up, "part bigint, entry bigint, sums array<bigint>")
    totals = partial.groupBy("part", "entry").agg(*(F.sum(F.col("sums")[i]) for i in range(width + 1)))
    moved = [entries.copy() for entries in codebooks]
    for part, entry, count, *sums in totals.collect():  # one row per entry
        moved[part][entry] = [s // count for s in sums]
    return moved


def vector_codes(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row per whole vector of ``vectors`` (``vec_id``, ``embedding``, ``label``) with its code.

    ``code`` has two hex digits per part, ``error`` is the squared distance
    to the chosen entries, ``label_error`` its sum over all rows with that
    label (nulls together), and ``codebooks_sha256`` identifies the codebooks.
    They start as the vectors with the smallest ids (null ids last; equal ids
    by vector), so repeated rows may fill several entries, of which the first
    is used.  Vectors that are null, hold a null or an infinite or undefined
    number, or have another length than the first one are left out; other
    columns too.  Without any vector the result is empty.
    """
    kept = whole_vectors(vectors)
    first = kept.select("embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    size = len(first[0].embedding) if first else PARTS
    if size % PARTS or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    start = np.array([r.embedding for r in first if len(r.embedding) == size]).reshape(-1, size)
    codebooks = np.split(stepped(start), PARTS, axis=1)
    blocks = stored(build_blocks(kept, size), "cover-trees")
    for _ in range(rounds if first else 0):
        codebooks = next_codebooks(blocks, codebooks)
    numbers = np.concatenate([entries.ravel() for entries in codebooks]).astype(np.int64)
    digest = sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(batch["vec_id"], batch["label"], batch["trees"]):
                codes, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, packed in enumerate(trees):
                    tree = CoverTree.unpack(packed.as_py())
                    nearest, _ = tree.assign(codebooks[part])
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - codebooks[part][nearest]) ** 2).sum(1).astype(np.int64)
                text = codes.tobytes().hex()
                width = 2 * PARTS
                code = [text[i : i + width] for i in range(0, len(text), width)]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"])

    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"
    coded = stored(blocks.mapInArrow(encode, schema), "vector-codes")
    # Stored first: a join with a table that is only now being summed by its key couldn't be split where one label is frequent.
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
