"""Published tables of the training-data operators: one function ``(spark, root)`` each.

``root`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
Parquet.  Tokenizer files are found in the folder that the environment
variable ``TOKENIZER_DIR`` names.  Intermediate tables and archives go to new
folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.decontamination import find_contamination
from finlake.llm.filter_audit import audit_filter_orders, documents_by_failure
from finlake.llm.line_dedup import drop_repeated_lines
from finlake.llm.near_duplicates import near_duplicate_classes
from finlake.llm.packing import pack_best_fit, token_pieces
from finlake.llm.quality_model import THRESHOLD, fit_quality_model, score_quality, statistics
from finlake.llm.repetition import repetition_rules
from finlake.llm.secret_scan import SECRET_RULES, document_key, find_secrets, same_document
from finlake.llm.token_files import read_token_files, write_token_files
from finlake.llm.toxicity import THRESHOLD as TOXIC
from finlake.llm.toxicity import labelled_sample, learn_lexicon, toxicity
from finlake.llm.url_filter import UrlRule, host_of, host_reputation, judge_urls, page_is_bad
from finlake.llm.vector_codes import vector_codes
from finlake.llm.warc import index_warc, write_warc
from finlake.session import fresh_dir, stored

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Verdict, host and path of the urls that are decided by hand.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, root, "documents"), tokenizer_path(WORD_TOKENIZER))
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, repetition shares and verdict of every document."""
    return repetition_rules(_table(spark, root, "documents"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many secrets it holds and where."""
    docs = _table(spark, root, "documents")
    order = F.create_map(*(F.lit(v) for i, rule in enumerate(SECRET_RULES) for v in (rule.kind, i)))
    span = F.struct("start", order[F.col("kind")].alias("order"), "kind", "end")
    found = find_secrets(docs).groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("found"))
    rows = document_key(docs, "doc_id", "text").drop("text")
    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))

    def listed(only_base: bool) -> Column:
        own = F.filter(spans, lambda s: s["kind"].isin(*BASE_SECRETS)) if only_base else spans
        return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return rows.join(found, same_document(rows, found), "left").select(
        rows["id"].alias("doc_id"),
        *(count(kind) for kind in BASE_SECRETS),
        F.sha2(listed(True), 256).alias("base_sha256"),
        listed(False).alias("spans"),
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents as read back from token-id files: place, number of ids and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Pages as read back from WARC archives: payload size and digest, and which page a revisit refers to."""
    path = fresh_dir(spark, "warc")
    pages = _table(spark, root, "pages")
    write_warc(pages, path)
    id_type = pages.schema["page_id"].dataType
    page = lambda column: F.expr(f"nullif(regexp_extract({column}, '<urn:page:(.*)>', 1), '')").cast(id_type)
    return index_warc(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by rule, or by its host's record of bad pages."""
    pages = _table(spark, root, "pages")
    outcomes = pages.select(host_of(F.col("url")).alias("host"), page_is_bad(F.col("html")).alias("bad"))
    judged = judge_urls(pages.select("page_id", "url"), host_reputation(outcomes), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def _fold(doc_id: Column) -> Column:
    """0 (held out from learning) to 4, by the id's checksum; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    A fifth of the ids, chosen by checksum, is held out from learning and
    another fifth calibrates the scores.
    """
    fold = _fold(F.col("doc_id"))
    stats = stored(statistics(docs), "document-statistics")
    known = labels.select("doc_id", "quality").where("quality in (0, 1)").dropDuplicates(["doc_id"])
    model = fit_quality_model(stats.join(known, "doc_id").where(fold != 0), F.col("quality"), fold == 1)
    scored = score_quality(stats, model)
    return scored.select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being a good one."""
    return scored_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place, already has."""
    return drop_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place."""
    return find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source's documents, in each of their 120 orders."""
    counts = documents_by_failure(_table(spark, root, "documents"), _table(spark, root, "labels"), F.col("source"))
    return audit_filter_orders(counts)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, by a lexicon learned from four fifths of the labels."""
    docs, fold = _table(spark, root, "documents"), _fold(F.col("doc_id"))
    sample = labelled_sample(docs, _table(spark, root, "labels").where(fold != 0))
    scored = toxicity(docs, learn_lexicon(sample, calibrate=fold == 1), "doc_id")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's four-byte code and what it loses."""
    return vector_codes(_table(spark, root, "embeddings"))
