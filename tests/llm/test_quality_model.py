import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finlake.llm.jobs import scored_documents
from finlake.llm.quality_model import isotonic, statistics


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=12))
def test_isotonic_is_monotone_and_keeps_the_mean(pairs):
    values, weights = (np.array(x, float) for x in zip(*pairs))
    fitted = isotonic(values, weights)
    assert (np.diff(fitted) >= 0).all()
    assert np.isclose((fitted * weights).sum(), (values * weights).sum())
    # The largest mean over starts of the smallest mean over ends is the known solution.
    mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
    n = len(values)
    assert np.allclose(fitted, [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)])


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9)))
    rows, labels = [], []
    for i in range(600):
        words, good = [word() for _ in range(pick.randrange(20, 80))], pick.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else "!! ".join(w.upper() for w in words), "x"))
        labels.append((i, int(good)))
    rows += [(600, None, None), (601, "", None), (None, "text", None), (1, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels, (5, None), (7, 3), (1, labels[1][1])], "doc_id long, quality int")
    out = scored_documents(docs, known).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 60 and np.mean([r.predicted == labels[r.doc_id][1] for r in held]) > 0.97


def test_without_labels_and_without_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in scored_documents(docs, none).collect()] == [0.5]
    assert scored_documents(docs.where(F.lit(False)), none).count() == 0
    assert statistics(docs.where(F.lit(False))).count() == 0
