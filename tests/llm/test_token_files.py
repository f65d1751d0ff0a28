import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from finlake.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from finlake.llm.token_ids import encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=80)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), min_size=1, max_size=700))
def test_blocks_are_read_back(values):
    ids = np.array(values, np.uint32)
    assert decode_blocks(encode_blocks(ids), len(ids)).tolist() == values


def test_files_are_read_back_in_id_order(spark, tmp_path):
    rows = [(i * 37 % 101, f"text number {i} " * (i % 9)) for i in range(101)] + [(50, "twice"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as start").repartition(5)
    write_token_files(docs, str(tmp_path / "files"), TOKENIZER)
    found = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert [r.start for r in found] == [sum(len(x.token_ids) // 4 for x in found[:i]) for i in range(len(found))]
    own = {i: t for i, t in rows}
    for r in found:
        if r.doc_id != 50:
            assert r.token_ids == encoder(TOKENIZER).encode(pa.array([own[r.doc_id]], pa.string()), 0)[0].tobytes()


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
