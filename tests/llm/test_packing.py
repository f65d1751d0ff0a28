import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from finlake.llm.packing import best_fit_decreasing, pack_best_fit, token_pieces
from finlake.llm.token_ids import encoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]
ODD_TEXTS = [None, "", "  ", "a  b\n\n c!\x1c!  x\u3000 y", "e\u0301 's it's a,b.c ,x. <|endoftext|>", "١٢, ǅa.b x \x1c y\t z"]


def plain_best_fit(sizes, capacity):
    """Rooms of the sequences that a linear search for the tightest one leaves."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - size)
    return sorted(rooms)


@settings(deadline=None, max_examples=80)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_packing_equals_a_linear_search(sizes):
    sequence, offset = best_fit_decreasing(np.array(sizes, np.int64), 20)
    filled = defaultdict(list)
    for s, o, n in zip(sequence.tolist(), offset.tolist(), sizes):
        filled[s].append((o, n))
    for own in filled.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert sorted(20 - sum(n for _, n in own) for own in filled.values()) == plain_best_fit(sizes, 20)


@settings(deadline=None, max_examples=80)
@given(st.lists(st.text(alphabet="aB é\u0301.,'s1\n\t\x1c\xa0", max_size=30), min_size=1, max_size=4))
def test_ids_equal_the_tokenizer_on_whole_texts(texts):
    for path in FILES:
        tokenizer = Tokenizer.from_file(path)
        marked = ["a <|endoftext|> b", "  x\n y<|endoftext|>", *texts, "<|EndOfText|> A  b", "<|startoftext|>", "<|endoftext"]
        for own in (texts, ODD_TEXTS, marked):
            ids, bounds = encoder(path).encode(pa.array(own, pa.string()))
            whole = [e.ids for e in tokenizer.encode_batch([t or "" for t in own], add_special_tokens=False)]
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole


def test_documents_can_be_read_back(spark):
    rows = [(i, "some words here " * (i * 7), "x") for i in range(30)] + [(3, "again", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = token_pieces(docs, FILES[0], capacity=100)
    packed = pack_best_fit(pieces, capacity=100, rows_per_group=20).collect()
    sequences = defaultdict(list)
    for r in packed:
        assert len(r.token_ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 100
    ids, _ = encoder(FILES[0]).encode(pa.array([rows[29][1]]), 0)
    whole = b"".join(r.token_ids for r in sorted((r for r in packed if r.doc_id == 29), key=lambda r: r.piece))
    assert whole == ids.tobytes()
    assert sum(r.doc_id is None for r in packed) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_best_fit(token_pieces(docs, FILES[0])).count() == 0
