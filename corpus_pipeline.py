"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes every stage's result as Parquet and gives it to the next one, so a
failed stage never repeats those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.llm.decontamination import find_contamination
from finlake.llm.jobs import WORD_TOKENIZER, scored_documents, tokenizer_path
from finlake.llm.line_dedup import drop_repeated_lines
from finlake.llm.near_duplicates import near_duplicate_classes
from finlake.llm.packing import pack_best_fit, token_pieces
from finlake.session import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those listed; documents without an id can't be listed and stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = scored_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _without(docs, stored(scored.where("predicted = 0").select("doc_id"), "rejected"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that occurred before."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id."""
    classes = near_duplicate_classes(docs)
    kept = _without(docs, stored(classes.where("class_id <> doc_id").select("doc_id"), "near-copies"))
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, stored(find_contamination(docs, benchmark).select("doc_id"), "contaminated"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048: order by sequence_id and offset to read them."""
    return pack_best_fit(token_pieces(docs, tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
