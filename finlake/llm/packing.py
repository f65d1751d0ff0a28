"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are cut only where they exceed a sequence, then placed by best-fit
decreasing: longest first, each into the open sequence with the least room
that still holds it.  A segment tree over remaining capacities finds that
sequence in logarithmic time.

Pieces are dealt by hash into groups of a bounded number of rows, packed
independently: work per task stays the same as the corpus grows, no source
or key can make one group large, and only each group's last few sequences
stay partly empty.  Only row numbers and lengths are shuffled to be packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.token_ids import SLICE_BYTES, encoder
from finlake.llm.word_blocks import text_slices
from finlake.session import stored

SEQUENCE_TOKENS = 2048
ROWS_PER_GROUP = 200_000
_SEQUENCES_PER_GROUP = 1 << 32


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree of their counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << (capacity + 1).bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and that room."""
        count, node = self._count, self._leaves + size
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each item; no size may exceed ``capacity``."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, made = OpenSequences(capacity), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = tree.take_tightest(size)
        if found is None:
            found, made = (made, capacity), made + 1
        at, room = found
        sequence[item], offset[item] = at, capacity - room
        tree.add(at, room - size)
    return sequence, offset


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as token ids, those longer than ``capacity`` cut into pieces of that length.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``token_ids`` (little-endian unsigned 32-bit).  Every
    document ends with ``end_id``; a null or empty text is that id alone.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, token_ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(tokenizer_path).encode(part["text"], end_id)
                pieces = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[text] + piece * capacity
                length = np.minimum(bounds[text + 1] - begin, capacity)
                offsets = pa.py_buffer((np.append(begin, bounds[-1]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(pa.array(text)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array(length),
                        pa.Array.from_buffers(pa.binary(), len(text), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    [id_col, "piece", "start", "length", "token_ids"],
                )

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(cut, schema)


def pack_best_fit(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length", rows_per_group: int = ROWS_PER_GROUP
) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives each row.

    Every row is placed, repeated rows and rows with null ids too; a null
    length counts as 0.  Offsets in a sequence are gapless from 0.  A length
    over ``capacity`` is an error.  All columns of ``pieces`` are kept; an
    empty table gives an empty result.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // rows_per_group))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        sequence, offset = best_fit_decreasing(group["_length"].to_numpy(), capacity)
        first = int(group["_group"].iloc[0]) * _SEQUENCES_PER_GROUP
        return pd.DataFrame({"_row": group["_row"], "sequence_id": sequence + first, "offset": offset})

    placed = (
        rows.select(
            "_row",
            F.coalesce(F.col(length_col), F.lit(0)).cast("bigint").alias("_length"),
            F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"),
        )
        .groupBy("_group")
        .applyInPandas(pack, "_row bigint, sequence_id bigint, offset bigint")
    )
    return rows.join(placed, "_row").drop("_row")
