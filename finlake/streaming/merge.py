"""Merge newly arrived landing files into the current tables, then stop.

Each run is a Structured Streaming query over a folder of landed Parquet
files with ``trigger(availableNow=True)``: it processes exactly the files
that arrived since the previous run (the file source's checkpoint records
them) and stops.  There is no watermark: "latest fetch wins" is decided by
the data, so a bar fetched long after its trading day still replaces older
fetches, and a file that arrives after a newer fetch of the same key loses.

A micro-batch only notes its files beside the checkpoint.  When all are
noted, the run merges them together into the table partitions they touch, so
the table is rewritten once per run, however many files and micro-batches
there are:

1. the touched partitions (months of trading days, or years of report
   dates) are read, merged with the new rows and written to a staging folder
   named after the run's last micro-batch;
2. the staging folder replaces those partitions (dynamic partition
   overwrite).

A run that stopped before its merge was complete leaves its notes, and the
next run first merges those files.  It reuses a complete staging folder
instead of recomputing it, so a partially replaced table is never read back;
the merge is idempotent, so replaying a batch changes nothing.  Landed files
must stay until a run that took them has ended.

The table folder belongs to the merge: its ``data`` partitions and its
staging folders are the only files it replaces, always ones it wrote itself.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlake.operators.merge import latest_per_key
from finlake.operators.pivot import pivot_winning_fetch
from finlake.plans.ingest import price_rows, statement_rows
from finlake.schemas import MERGED_PRICE_COLUMNS, SPECS
from finlake.sources.universe import restrict_to_universe

PRICE_LANDING_SCHEMA = (
    "ticker string, date string, open double, high double, low double, close double, "
    "volume bigint, load_id string, fetched_at timestamp"
)
STATEMENT_LANDING_SCHEMA = (
    "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, "
    "value double, load_id string, fetched_at timestamp"
)

PRICE_KEYS = ["ticker", "trade_date"]
PRICE_PART = "trade_month"
REPORT = ["statement", "ticker", "period", "report_date"]
CELL_PART = "report_year"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _mark(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def _join(*parts: str) -> str:
    return str(PurePosixPath(parts[0]).joinpath(*parts[1:])) if "://" not in parts[0] else "/".join(p.strip("/") for p in parts)


def _noted_batches(spark: SparkSession, notes: str) -> list[int]:
    """Micro-batches whose files are noted and not yet merged, oldest first."""
    if not _exists(spark, notes):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(notes)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = sorted(int(status.getPath().getName().removeprefix("batch=")) for status in fs.listStatus(hpath))
    state = {i: [_exists(spark, _join(notes, f"batch={i}", name)) for name in ("_SUCCESS", "_MERGED")] for i in ids}
    return [i for i in ids if state[i] == [True, False]]


def _merge_into_partitions(
    batch: DataFrame,
    batch_id: int,
    table: str,
    checkpoint: str,
    part_col: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    cluster_by: tuple[str, ...] = (),
) -> None:
    """Merge ``batch`` (already carrying ``part_col``) into the partitions of ``table`` it touches.

    The result is staged inside the stream's ``checkpoint`` folder first, as
    the partitions it replaces are read for it.  A batch that stopped halfway
    finds it there.  Another stream over the same table has its own
    checkpoint, and so never takes a staged result that isn't its own.
    """
    spark = batch.sparkSession
    data = _join(table, "data")
    staged = _join(checkpoint, "staged", f"batch={batch_id}")
    made_here = not _exists(spark, _join(staged, "_SUCCESS"))
    if made_here:
        # The touched partition values are bounded by the calendar (months or years).
        touched = [r[0] for r in batch.select(part_col).distinct().collect()]
        if _exists(spark, data):
            current = spark.read.parquet(data).filter(F.col(part_col).isin(touched))
            merged = merge(current, batch)
        else:
            merged = merge(batch.limit(0), batch)
        keys = [part_col, *cluster_by]
        merged = merged.repartitionByRange(*keys).sortWithinPartitions(*keys)
        merged.write.mode("overwrite").partitionBy(part_col).parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(data)
    if made_here:
        _remove(spark, staged)


def _run(
    spark: SparkSession,
    source: str,
    schema: str,
    checkpoint: str,
    merge_files: Callable[[DataFrame, int], None],
    max_files: int | None,
) -> StreamingQuery:
    """Note the new files of ``source`` micro-batch by micro-batch, then merge their rows with one call of ``merge_files``."""
    notes = _join(checkpoint, "arrived")
    noted_here = set()

    def note(files: DataFrame, batch_id: int) -> None:
        files.distinct().write.mode("overwrite").parquet(_join(notes, f"batch={batch_id}"))
        noted_here.add(batch_id)

    def merge_noted() -> None:
        batches = _noted_batches(spark, notes)
        folders = [_join(notes, f"batch={i}") for i in batches]
        # One short row per file, as the stream's own log of files holds them; Spark gives the paths URL-encoded.
        files = sorted({unquote(r[0]) for r in spark.read.schema("file_path string").parquet(*folders).collect()}) if folders else []
        if files:
            merge_files(spark.read.schema(schema).parquet(*files), batches[-1])
        for batch_id, folder in zip(batches, folders):
            if batch_id in noted_here:
                _remove(spark, folder)
            else:
                _mark(spark, _join(folder, "_MERGED"))

    merge_noted()  # what an interrupted run has left
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(source)
        .select("_metadata.file_path")
        .writeStream.foreachBatch(note)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_noted()
    return query


def price_stream_merge(
    spark: SparkSession, source: str, table: str, checkpoint: str, universe: DataFrame, max_files: int | None = None
) -> StreamingQuery:
    """One scheduled run: merge price files that arrived in ``source`` since the last run into ``table``."""
    values = [c for c in MERGED_PRICE_COLUMNS if c not in PRICE_KEYS]

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.unionByName(batch)
        return latest_per_key(both, [*PRICE_KEYS, PRICE_PART], "fetched_at", values)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = price_rows(restrict_to_universe(batch, universe)).withColumn(PRICE_PART, F.trunc("trade_date", "month"))
        _merge_into_partitions(rows, batch_id, table, checkpoint, PRICE_PART, merge, ("ticker", "trade_date"))

    return _run(spark, source, PRICE_LANDING_SCHEMA, checkpoint, handle, max_files)


def read_price_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged price table written by :func:`price_stream_merge`."""
    return spark.read.parquet(_join(table, "data")).select(*MERGED_PRICE_COLUMNS)


def _winning_cells(cells: DataFrame) -> DataFrame:
    """Keep each report's cells of its latest fetch; one cell per item.

    Older fetches of an item go first, so a report fetched a thousand times
    is no larger than its items.
    """
    newest = latest_per_key(cells, [*REPORT, CELL_PART, "column_name"], "fetched_at", ["value", "load_id", "fetched_at"])
    win = F.max("fetched_at").over(Window.partitionBy(*REPORT))
    return newest.withColumn("__win", win).filter(F.col("fetched_at") == F.col("__win")).drop("__win")


def statement_stream_merge(
    spark: SparkSession, source: str, table: str, checkpoint: str, universe: DataFrame, max_files: int | None = None
) -> StreamingQuery:
    """One scheduled run: merge statement files that arrived in ``source`` since the last run.

    The state kept in ``table`` is the cells of each report's winning fetch
    (a fetch's cells may arrive split over several files and runs); the
    three wide statement tables are pivoted from it, for the touched years.
    """

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        return _winning_cells(current.unionByName(batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = statement_rows(restrict_to_universe(batch, universe)).withColumn(CELL_PART, F.year("report_date"))
        rows = rows.select(*REPORT, CELL_PART, "column_name", "value", "load_id", "fetched_at")
        _merge_into_partitions(rows, batch_id, table, checkpoint, CELL_PART, merge, ("statement", "ticker", "report_date"))
        # Rewrite the wide tables' partitions for the touched years (bounded by the calendar).
        touched = [r[0] for r in rows.select(CELL_PART).distinct().collect()]
        state = read_statement_state(spark, table).filter(F.col(CELL_PART).isin(touched))
        for statement in SPECS:
            wide = statement_table(state, statement).withColumn(CELL_PART, F.year("report_date"))
            wide = wide.repartitionByRange(CELL_PART, "ticker", "report_date").sortWithinPartitions(CELL_PART, "ticker", "report_date")
            wide.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(CELL_PART).parquet(
                _join(table, "wide", statement)
            )

    return _run(spark, source, STATEMENT_LANDING_SCHEMA, checkpoint, handle, max_files)


def read_statement_state(spark: SparkSession, table: str) -> DataFrame:
    """The winning-fetch cells kept by :func:`statement_stream_merge`."""
    return spark.read.parquet(_join(table, "data"))


def statement_reports(state: DataFrame) -> DataFrame:
    """One row per report with its winning fetch's load id and time."""
    return state.groupBy(*REPORT).agg(F.max("fetched_at").alias("fetched_at"), F.max_by("load_id", "fetched_at").alias("load_id")).select(
        "ticker", "statement", "period", "report_date", "load_id", "fetched_at"
    )


def read_statement_table(spark: SparkSession, table: str, statement: str) -> DataFrame:
    """A wide merged statement table written by :func:`statement_stream_merge`."""
    spec = SPECS[statement]
    cols = ["ticker", "period", "report_date", *spec.merged_columns, "load_id", "fetched_at"]
    return spark.read.parquet(_join(table, "wide", statement)).select(*cols)


def statement_table(state: DataFrame, statement: str) -> DataFrame:
    """The wide merged table of one statement, pivoted from the winning-fetch cells."""
    spec = SPECS[statement]
    cells = state.filter(F.col("statement") == statement)
    return pivot_winning_fetch(cells, ["ticker", "period", "report_date"], "column_name", "value", "fetched_at", spec.merged_columns, carry=["load_id"])
