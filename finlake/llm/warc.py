"""WARC archives of web pages: written with revisit records, read back in splits.

Writing stores each large payload once; pages with the same payload become
revisit records that refer to it.  Archives are uncompressed, so Spark can
read one with many tasks, each starting anywhere in the file.

A task can't tell a record's first bytes from the same bytes inside a page.
So every place that looks like a record start is a candidate with an offset
of its successor (where its stated length ends), and only the candidates
that the chain from the start of the file reaches are records.  Pointer
jumping follows that chain in logarithmically many steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import stored

MAGIC = "WARC/1.0\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 50_000


def find_revisits(pages: DataFrame, id_col: str, payload: Column, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload another page holds: ``page``, ``digest`` and ``refers_to`` (the largest id).

    Only digests are shuffled, after a partial aggregate per task.
    """
    digests = pages.where(F.octet_length(payload) >= min_bytes).select(
        pages[id_col].alias("page"), F.sha1(payload.cast("binary")).alias("digest")
    )
    shared = digests.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(shared.drop("n"), "digest").where(~F.col("page").eqNullSafe(F.col("refers_to"))).distinct()


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one record per page to archives in a new folder.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is a response and the others are revisits.  A null payload is
    empty, a null url too.  Repeated rows with the largest id are all
    responses; rows with a null id are written, but never referred to.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    # Stored first: Spark then knows its size and moves the pages themselves only if it is large.
    revisits = stored(find_revisits(pages, id_col, payload), "revisits").select(
        F.col("page").alias("_page"), F.col("digest").alias("_digest"), F.col("refers_to").alias("_refers_to")
    )
    rows = pages.select(
        F.col(id_col).alias("_id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("_url"),
        payload.alias("_payload"),
        F.sha1(payload.cast("binary")).alias("_sha1"),
    )
    rows = rows.join(revisits, F.col("_id").eqNullSafe(F.col("_page")) & (F.col("_sha1") == F.col("_digest")), "left")
    revisit = F.col("_digest").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("_payload")))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("_url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("_sha1"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("_refers_to").cast("string"),
                F.lit(f">\r\nWARC-Profile: {_PROFILE}"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
        F.lit("\r\n\r"),  # the writer adds the last line feed
    )
    writer = rows.select(record.alias("value")).write.option("lineSep", "\n")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_RECORD = (
    "file string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, parts array<string>"
)


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?mi)^{name}:[ \t]*([^\r\n]*)", 1)


def _payload(record: str, head: str) -> Column:
    """The HTTP body in a whole record's text, after its two blank lines and before the closing one."""
    block = f"substr({record}, length({head}) + 5)"
    return F.expr(f"substr({block}, instr({block}, '\r\n\r\n') + 4, length({block}) - instr({block}, '\r\n\r\n') - 7)")


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch of the archives between two record magics.

    ``block`` and ``at`` order the stretches of a file within one scan.  Splits
    depend on the number of cores, so another scan may number them otherwise;
    only ``content`` (a digest) identifies a stretch across scans.
    """
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
        F.sha1(F.col("value").cast("binary")).alias("content"),
        F.substring_index("value", "\r\n\r\n", 1).alias("head"),
    )


def reachable(successor: np.ndarray, first: int) -> np.ndarray:
    """Mask of the candidates on the chain that starts at ``first``, by pointer jumping.

    ``successor`` holds the index of each candidate's successor, or their
    number where there is none.  Each step doubles the distance covered.
    """
    end = len(successor)
    jump = np.append(successor, end)
    found = np.zeros(end + 1, bool)
    found[first] = True
    while (jump[:end] != end).any():
        found[jump[found]] = True
        jump = jump[jump]
    found[jump[found]] = True
    return found[:end]


def _follow_chain(group: pd.DataFrame) -> pd.DataFrame:
    """The records of one archive, from its candidates' sizes and stated lengths."""
    group = group.sort_values(["block", "at"], ignore_index=True)
    size = group["size"].to_numpy(np.int64) + len(MAGIC)
    start = np.cumsum(size) - size - len(MAGIC)  # of the magic before each stretch
    total = int(size.sum()) - len(MAGIC)
    after = start + group["length"].fillna(total + 1).to_numpy(np.int64)
    successor = np.searchsorted(start, after)
    inside = successor < len(start)
    inside[inside] = start[successor[inside]] == after[inside]
    successor[~inside] = len(start)
    first = int(np.searchsorted(start, 0))
    if first == len(start):
        return group.iloc[:0].reindex(columns=[c.split()[0] for c in _RECORD.split(", ")])
    found = np.flatnonzero(reachable(successor, first) & (inside | (after == total)))
    records = group.iloc[found].assign(offset=start[found])
    spans = [(i, int(successor[i])) if not group.at[i, "whole"] else (i, i) for i in found]
    content = group["content"].to_numpy()
    records["parts"] = [content[a:b] for a, b in spans]
    return records[[c.split()[0] for c in _RECORD.split(", ")]]


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, read in splits.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to`` (a record id, for revisits) and the
    ``payload_digest`` (lower-case hexadecimal SHA-1) and ``payload_bytes`` of
    the full payload, computed from the stored bytes.  A revisit has those of
    the record it refers to.  Of a damaged archive, the records before the
    damage are returned.  Each archive's chain is followed in one task that
    gets sizes and digests, never payloads.
    """
    length = (
        F.lit(len(MAGIC) + 8) + F.octet_length("head") + F.expr("try_cast(content_length as bigint)")
    )
    whole = F.coalesce(F.col("length") == F.octet_length("value") + len(MAGIC), F.lit(False))
    stored_body = F.col("whole") & (F.col("record_type") != "revisit")
    candidates = (
        _stretches(spark, path)
        .withColumn("content_length", _header("Content-Length"))
        .withColumn("length", length)
        .withColumns({"whole": whole, "record_type": _header("WARC-Type")})
        .withColumn("payload", F.when(stored_body, _payload("value", "head")))
        .select(
            "file",
            "block",
            "at",
            "content",
            F.octet_length("value").cast("bigint").alias("size"),
            "length",
            "whole",
            "record_type",
            _header("WARC-Record-ID").alias("record_id"),
            _header("WARC-Target-URI").alias("target_uri"),
            _header("WARC-Refers-To").alias("refers_to"),
            F.sha1(F.col("payload").cast("binary")).alias("payload_digest"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        )
    )
    records = stored(candidates.groupBy("file").applyInPandas(_follow_chain, _RECORD), "warc-records")
    keys = ["file", "offset"]
    parts = records.where(F.size("parts") > 0).select(*keys, F.posexplode("parts").alias("nth", "content"))
    if not parts.isEmpty():  # payloads that contain the magic: put their stretches together again
        same = ["file", "content"]
        pieces = _stretches(spark, path).select(*same, "value").join(parts.select(*same).distinct(), same, "left_semi")
        joined = (
            pieces.dropDuplicates(same)
            .join(parts, same)
            .groupBy(keys)
            .agg(F.sort_array(F.collect_list(F.struct("nth", "value"))).alias("own"))
            .withColumn("value", F.array_join("own.value", MAGIC))
            .withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
            .withColumn("payload", _payload("value", "head"))
            .select(
                *keys,
                F.sha1(F.col("payload").cast("binary")).alias("joined_digest"),
                F.octet_length("payload").cast("bigint").alias("joined_bytes"),
            )
        )
        records = records.join(joined, keys, "left").withColumns(
            {
                "payload_digest": F.coalesce("joined_digest", "payload_digest"),
                "payload_bytes": F.coalesce("joined_bytes", "payload_bytes"),
            }
        )
    records = records.drop("parts").withColumn("refers_to", F.expr("nullif(refers_to, '')"))
    responses = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"),
        F.col("payload_digest").alias("full_digest"),
        F.col("payload_bytes").alias("full_bytes"),
    )
    revisits = records.where("record_type = 'revisit'")
    referred = responses.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi").dropDuplicates(["refers_to"])
    resolved = revisits.join(referred, "refers_to", "left").withColumns(
        {"payload_digest": F.col("full_digest"), "payload_bytes": F.col("full_bytes")}
    )
    return records.where("record_type <> 'revisit'").unionByName(resolved.select(*records.columns))
