import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm.toxicity import Lexicon, density, fold, labelled_sample, learn_lexicon, toxicity


def score_of(weights, text):
    return density(Lexicon(weights).automaton(), text)


# All insults and sentences here are made up for the tests.
def test_lookalikes_digits_and_borders_are_folded():
    assert fold("An 1D10T, an іdіоt;idiot_") == " an  idiot  an  idiot  idiot "
    assert fold("") == fold("...") == "  "


def test_longest_entry_counts_and_exceptions_silence_it():
    weights = {" clown ": 2.0, " clown  fish ": 0.0, " idio": 3.0}
    assert score_of(weights, "A CLOWN and a cl0wn.") == pytest.approx(4 / 35)
    assert score_of(weights, "A clown-fish, idiotic clown") == pytest.approx(5 / 35)
    assert score_of(weights, "clowns, an-idiom") == pytest.approx(3 / 33)
    assert score_of({}, "clown") == score_of(weights, "") == 0


def test_density_equals_a_plain_count():
    pick = random.Random(3)
    weights = {" bad ": 1.0, " worse": 2.0}
    for _ in range(50):
        words = [pick.choice(["bad", "worse", "worsen", "fine", "badly", "bad."]) for _ in range(pick.randrange(1, 40))]
        total = sum(1 if w.strip(".") == "bad" else 2 if w.startswith("worse") else 0 for w in words)
        assert score_of(weights, " ".join(words)) == pytest.approx(total / (len(words) + 30))


def test_learned_lexicon_tells_unseen_texts_apart(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randrange(3, 9)))
    rows = []
    for i in range(900):
        words, toxic = [word() for _ in range(pick.randrange(30, 90))], int(pick.random() < 0.3)
        for _ in range(3):
            at = pick.randrange(len(words))
            words[at] = (pick.choice(["zonk", "Z0NK", "kwyx" + word()]) if toxic else pick.choice(["zonk tree", *(word() for _ in range(15))]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("toxic", F.lit("?"))
    labels = spark.createDataFrame([r[::2] for r in rows] + [(1, None), (2, 7), (5000, 1)], "doc_id long, toxic int")
    lexicon = learn_lexicon(labelled_sample(docs, labels.where("doc_id % 3 <> 0")), F.col("doc_id") % 3 == 1)
    assert lexicon.weights[" zonk "] > 0 and lexicon.weights[" zonk  tree "] == 0
    unseen = {r.doc_id: r.score for r in toxicity(docs, lexicon, "doc_id").where("doc_id % 3 = 0").collect()}
    assert np.mean([(unseen[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i in unseen]) > 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "zonk"), (4, "zonk " * 600_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = learn_lexicon(labelled_sample(docs, none), F.lit(False))
    assert [r.score for r in toxicity(docs, lexicon, "doc_id").collect()] == [0, 0, 0, 0]
    scores = {r.doc_id: r.score for r in toxicity(docs, Lexicon({" zonk ": 1.0}), "doc_id").collect()}
    assert scores[1] == 0 and scores[4] == 1 and 0 < scores[None] < 1
    assert toxicity(docs.where(F.lit(False)), lexicon, "doc_id").count() == 0
