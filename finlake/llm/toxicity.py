"""Toxicity of texts by a weighted lexicon.

The lexicon holds whole words and beginnings of words, each weighted by how
much likelier it is in a toxic text, and exception phrases, which contain
such a word but are no likelier there.  It is learned from labelled texts; a
caller can give one of its own instead.

Texts are folded first: lower case, lookalike letters of other scripts and
digits used as letters become plain letters, and everything else becomes a
word border.  One automaton then finds all entries in a single pass; of those
that start at one place the longest counts, and what it covers counts no
more, so an exception silences the word inside it.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.quality_model import isotonic
from finlake.llm.word_blocks import text_slices
from finlake.session import stored

MAX_TRAINING_ROWS = 20_000  # bound on the labelled texts that a fit reads
MAX_KEYS = 50_000  # bound on the candidates for entries, and on the exception phrases
MIN_TEXTS = 3  # that an entry or exception must occur in
MIN_WEIGHT = 1.0  # log of how many times likelier an entry is in a toxic text
DEVIATIONS = 2.0  # by which a weight is lowered for what chance may have added
BEGINNINGS = range(3, 11)  # lengths of the word beginnings that can be entries
SPARE_WORDS = 30  # added to a text's length, so that one hit in a short text isn't everything
SCORE_BINS = 400
MAX_DENSITY = 2.0
THRESHOLD = 0.5

# Cyrillic and Greek letters that look like Latin ones, and digits that are read as letters.
LOOKALIKES = dict(zip("аеорсухкмтнвіјѕαοεινκρτυχ", "aeopcyxkmthbijsaoeivkptux", strict=True))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}

_LETTERS = str.maketrans(LOOKALIKES | DIGITS)
_BORDER = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """The folded words of ``text``, each with a space on both sides, so that neighbours share none."""
    plain = unicodedata.normalize("NFKC", text).lower().translate(_LETTERS)
    return f" {_BORDER.sub('  ', plain).strip()} "


def keys_of_word(word: str) -> list[str]:
    """The lexicon keys that match a folded word, longest first."""
    return [f" {word} ", *(f" {word[:n]}" for n in reversed(BEGINNINGS) if n < len(word))]


@dataclass(frozen=True)
class Lexicon:
    """Weights by folded key (exceptions weigh nothing), and the probability at each weight per word."""

    weights: dict[str, float]
    steps: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.1]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for key, weight in self.weights.items():
            found.add_word(key, weight)
        found.make_automaton()
        return found


def density(lexicon: ahocorasick.Automaton, text: str) -> float:
    """Weight of all entries found in ``text``, per word."""
    folded = fold(text)
    total = sum(weight for _, weight in lexicon.iter_long(folded)) if len(lexicon) else 0.0
    return total / (folded.count(" ") / 2 + SPARE_WORDS)


def _texts_with(sample: DataFrame, keys_of: Callable[[list[str]], set[str]]) -> DataFrame:
    """In how many ``toxic`` and ``clean`` texts each ``key`` occurs; ``keys_of`` gives those of a text's words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = (Counter(), Counter())
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update(keys_of(fold(text).split()))
            every = list(seen[0] | seen[1])
            yield pd.DataFrame({"key": every, "toxic": [seen[1][k] for k in every], "clean": [seen[0][k] for k in every]})

    counts = sample.mapInPandas(count, "key string, toxic bigint, clean bigint")
    return counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(sample: DataFrame, calibrate: Column) -> Lexicon:
    """Learn from ``sample`` (``text`` without nulls, ``toxic`` 0 or 1).

    Rows where ``calibrate`` holds turn weights per word into probabilities,
    the others give the entries.  Candidates are the commonest keys of toxic
    texts, MAX_KEYS at most; those that are no likelier in toxic texts but
    begin like an entry are exceptions, and so are such phrases of two words.
    Without enough toxic texts the lexicon is empty and no text is toxic.
    """
    fit = sample.where(~calibrate)
    all_keys = lambda words: {key for word in set(words) for key in keys_of_word(word)}
    common = _texts_with(fit.where("toxic = 1"), all_keys).where(F.col("toxic") >= MIN_TEXTS)
    candidates = {r.key for r in common.orderBy(F.desc("toxic"), "key").limit(MAX_KEYS).collect()}
    counts = _texts_with(fit, lambda words: all_keys(words) & candidates).collect() if candidates else []
    usual = math.log((sum(r.toxic for r in counts) + 1) / (sum(r.clean for r in counts) + 1))

    def weight(toxic: int, clean: int, deviations: float) -> float:
        doubt = math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
        return math.log((toxic + 0.5) / (clean + 0.5)) - usual - deviations * doubt

    weights = {r.key: weight(r.toxic, r.clean, DEVIATIONS) for r in counts}
    entries = _without_spare_beginnings({key: w for key, w in weights.items() if w >= MIN_WEIGHT}, {r.key: r.toxic for r in counts})
    if not entries:
        return Lexicon({})
    inside = lambda key: any(key[:n] in entries for n in range(1, len(key)))
    harmless = {r.key: 0.0 for r in counts if weight(r.toxic, r.clean, 0) < MIN_WEIGHT and inside(r.key)}
    known = entries | harmless

    def phrases(words: list[str]) -> set[str]:
        marked = {w for w in set(words) if next((known[k] for k in keys_of_word(w) if k in known), 0)}
        return {f" {a}  {b} " for a, b in zip(words, words[1:]) if a in marked or b in marked}

    pairs = _texts_with(fit, phrases).where(F.col("clean") >= MIN_TEXTS).orderBy(F.desc("clean"), "key").limit(MAX_KEYS)
    exceptions = {r.key: 0.0 for r in pairs.collect() if weight(r.toxic, r.clean, 0) < MIN_WEIGHT}
    return calibrated(Lexicon(known | exceptions), sample.where(calibrate))


def _without_spare_beginnings(entries: dict[str, float], texts: dict[str, int]) -> dict[str, float]:
    """``entries`` but for beginnings that occur in no more toxic texts than one longer entry."""
    most: dict[str, int] = {}
    for key in entries:
        for n in range(1, len(key)):
            most[key[:n]] = max(most.get(key[:n], 0), texts[key])
    return {key: w for key, w in entries.items() if most.get(key, 0) < texts[key]}


def calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """``lexicon`` with probabilities from the texts and labels of ``sample``; they never fall as the weight grows."""
    place = F.least(F.floor(F.col("density") * (SCORE_BINS / MAX_DENSITY)), F.lit(SCORE_BINS - 1)).alias("place")
    bins = toxicity(sample, lexicon, "toxic").groupBy(place).agg(F.avg("toxic").alias("toxic"), F.count("toxic").alias("n"))
    bins = sorted(bins.collect())  # SCORE_BINS at most
    if not bins:
        return lexicon
    places, shares, sizes = (np.array(x, float) for x in zip(*bins))
    return Lexicon(lexicon.weights, (places + 0.5) * (MAX_DENSITY / SCORE_BINS), isotonic(shares, sizes))


def toxicity(docs: DataFrame, lexicon: Lexicon, *kept: str) -> DataFrame:
    """The ``kept`` columns of every row of ``docs``, with the ``density`` of entries in its whole ``text`` and a ``score``.

    ``density`` is the entries' weight per word, ``score`` the probability
    that the text is toxic.  A null or empty text holds no entry and scores as
    the cleanest texts do.  Repeated rows are scored one by one, null ids are
    passed through, and an empty table gives an empty result.
    """
    measures = ["density", "score"]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{m} double" for m in measures)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for part in text_slices(batch, "whole text"):
                found = np.array([density(automaton, text or "") for text in part["whole text"].to_pylist()], float)
                columns = [*(part[c] for c in kept), pa.array(found), pa.array(np.interp(found, lexicon.steps, lexicon.levels))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *measures])

    return docs.select(*kept, F.col("text").alias("whole text")).mapInArrow(score, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about MAX_TRAINING_ROWS labelled documents, or of all if there are fewer."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    count = known.count()
    if count > MAX_TRAINING_ROWS:
        known = known.sample(MAX_TRAINING_ROWS / count, seed=seed)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample's size is bounded above; the texts are never shuffled.
    return stored(texts.join(F.broadcast(known), "doc_id"), "labelled-texts")
