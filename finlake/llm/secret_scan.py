"""Secret scanning with a trigram inverted index.

Each rule is a regular expression.  From it follows which three-character
strings any match must contain, as alternatives of trigrams that are all
needed.  The index lists, per trigram, the documents that hold it; meeting
those lists leaves few candidates, and only they are searched with the
expression.  Rules without a mandatory trigram are searched in every text.

Only ids, hashes and positions are shuffled, besides the candidates' texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.session import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

_MAX_ALTERNATIVES = 64


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: every match holds all trigrams of at least one.

    Empty if some match needs no trigram.
    """

    def broken(states):  # nothing is known of the next character
        return {(runs | {run}, "") for runs, run in states}

    def follow(sequence, states):
        for kind, arg in sequence:
            if kind is op.LITERAL:
                states = {(runs, run + chr(arg).lower()) for runs, run in states}
            elif kind is op.SUBPATTERN:
                states = follow(arg[3], states)
            elif kind is op.BRANCH:
                states = set().union(*(follow(branch, states) for branch in arg[1]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
                least, most, repeated = arg
                once = follow(repeated, states)
                if most > 1:
                    once = broken(once)
                states = once if least else once | (broken(states) if most > 1 else states)
            elif kind is not op.AT:
                states = broken(states)
            if len(states) > _MAX_ALTERNATIVES:
                states = {(frozenset(), "")}
        return states

    found = set()
    for runs, run in broken(follow(parser.parse(pattern), {(frozenset(), "")})):
        found.add(frozenset(r[i : i + 3] for r in runs for i in range(len(r) - 2)))
    return [] if frozenset() in found else sorted((f for f in found if not any(g < f for g in found)), key=sorted)


def document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, text (null: empty) and text hash of each document; equal rows have equal keys."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return (a["text_hash"] == b["text_hash"]) & a["id"].eqNullSafe(b["id"])


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (``trigram``, ``id``, ``text_hash``): which documents hold which of ``trigrams``, in any case."""
    folded = docs.select("id", "text_hash", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), t) for t in trigrams)))
    return folded.select("id", "text_hash", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Documents (``id``, ``text_hash``) with the ``kinds`` of rules that may match, by meeting postings."""
    clauses = [
        (rule.kind, number, len(clause), trigram)
        for rule in rules
        for number, clause in enumerate(mandatory_trigrams(rule.pattern))
        for trigram in sorted(clause)
    ]
    fields = ("kind", "clause", "needed", "trigram")
    table = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(fields, row))) for row in clauses))
    # One row per trigram of each rule: as small as the list of rules.
    needed = F.broadcast(docs.sparkSession.range(1).select(F.inline(table)))
    postings = trigram_index(docs, sorted({row[3] for row in clauses}))
    met = postings.join(needed, "trigram").groupBy("id", "text_hash", "kind", "clause", "needed")
    met = met.agg(F.count_distinct("trigram").alias("held")).where("held = needed")
    return met.groupBy("id", "text_hash").agg(F.collect_set("kind").alias("kinds"))


def _matches(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Every match of the rules in ``kinds`` in order, with the length of the text since the one before."""

    def of(rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("gap"),
            F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("secret"),
        )
        lengths = F.transform(
            parts,
            lambda part, n: F.struct(
                F.lit(rule.kind).alias("kind"),
                n.alias("n"),
                F.length(part["gap"]).alias("gap"),
                F.length(part["match"]).alias("length"),
                (F.length(part["secret"]) >= rule.min_length).alias("long_enough"),
            ),
        )
        return F.when(F.array_contains("kinds", rule.kind) & F.rlike("text", pattern), lengths)

    found = F.flatten(F.array_compact(F.array(*(of(rule) for rule in rules))))
    return docs.select("id", "text_hash", F.inline(found)).where("length is not null")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per secret: ``id``, ``text_hash``, ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Matches of one kind are leftmost and don't overlap; those of several
    kinds may.  A null text is empty.  Equal rows count as one document, rows
    with a null id too if their texts are equal.  Whole texts are searched.
    """
    docs = document_key(docs, id_col, text_col)
    indexed = [rule for rule in rules if mandatory_trigrams(rule.pattern)]
    searched = docs.withColumn("kinds", F.array(*(F.lit(rule.kind) for rule in rules if rule not in indexed)))
    if indexed:
        # Stored first: Spark then knows its size and moves the texts only if it is large.
        possible = stored(candidates(docs, indexed), "secret-candidates")
        chosen = docs.join(possible, same_document(docs, possible)).select(docs["*"], "kinds")
        searched = searched.unionByName(chosen)
    found = _matches(searched, rules)
    own = Window.partitionBy("id", "text_hash", "kind").orderBy("n")
    return (
        found.repartition("id", "text_hash", "kind")
        .dropDuplicates(["id", "text_hash", "kind", "n"])
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(own))
        .where("long_enough")
        .select("id", "text_hash", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )
