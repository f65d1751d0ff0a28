"""Removal of passages that repeat across documents, by overlapping windows of three lines.

A line here ends at a line break or at a clause's punctuation, so a passage is
found inside a paragraph too.  Where a clause goes on for long, lines also end
after words that are chosen by their last letter, so a passage without any
punctuation is cut at the same words wherever it stands.  Every three consecutive lines are
hashed; where a window occurs again anywhere in the corpus, all but its first
occurrence go.  Covered lines are merged into runs, so a long passage is cut
out in one piece, and a list of short lines counts with its whole length.

Windows are counted with a partial aggregate per task, so a passage in a
third of all documents is still one row per task.  Of the repeated windows,
the few that make up more than a thousandth of these are broadcast to find their
occurrences; there can't be more than a thousand.  The others are joined by a
shuffle in which no window is that large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.session import stored

LINES = 3
MIN_BYTES = 40  # shorter runs of lines ("Yes. No. Yes.") repeat by chance

HOT_SHARE = 0.001  # of all occurrences of repeated windows; windows above it are found by a broadcast join

_MARKS = "\n.,;:?"
LONG_CLAUSE = 60  # characters without a mark, after which words can end a line
# Every fourth letter: about a quarter of the words of a Latin text end in one.
_LAST_LETTERS = "dhlptxDHLPTX"
# The first look back rules out most places at once.
_LINE_END = rf"(?<=[{_MARKS}\s])(?:(?<=[{_MARKS}])|(?<=[{_LAST_LETTERS}]\s)(?<=[^{_MARKS}]{{{LONG_CLAUSE}}}))"


def lines(text: Column) -> Column:
    """``text`` cut after each line end; joined, the lines are the text again."""
    return F.split(text, _LINE_END)


def line_windows(docs: DataFrame) -> DataFrame:
    """``id``, position and hash of every window of three lines."""
    bare = docs.where("id is not null").select("id", lines(F.col("text")).alias("lines"))
    bare = bare.where(F.size("lines") >= LINES)
    own = [F.slice("lines", k + 1, F.size("lines") - LINES + 1).alias(f"line{k}") for k in range(LINES)]
    window = [f"window.line{k}" for k in range(LINES)]
    return (
        bare.select("id", F.posexplode(F.arrays_zip(*own)).alias("first_line", "window"))
        .select("id", "first_line", F.xxhash64(*window).alias("window"))
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document the runs of lines that occurred before: ``id``, ``runs`` (first and last lines, in order)."""
    windows = line_windows(docs)
    counted = windows.groupBy("window").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(counted, "repeated-windows")
    hot_size = HOT_SHARE * (repeated.select(F.sum("n")).first()[0] or 0)
    hot = repeated.where(F.col("n") > hot_size).select("window", F.col("first").alias("hot_first"))
    # A hot window gets a key of its own per occurrence, which spreads it over all tasks.
    spread = F.when(F.col("hot_first").isNull(), F.col("window")).otherwise(F.xxhash64("id", "first_line"))
    rest = repeated.where(F.col("n") <= hot_size).select(F.col("window").alias("key"), "first")
    again = (
        windows.join(F.broadcast(hot), "window", "left")
        .withColumn("key", spread)
        .join(rest, "key", "left")
        .withColumn("first", F.coalesce("hot_first", "first"))
        .where("first is not null")
        .select("id", "first_line", "window", "first")
        .repartition("id")
    )
    before = F.dense_rank().over(Window.partitionBy("id", "window").orderBy("first_line"))
    later = again.withColumn("nth", before).where("id <> first or nth > 1").select("id", "first_line")
    own = Window.partitionBy("id").orderBy("first_line")
    gap = F.col("first_line") > F.lag("first_line").over(own) + LINES
    runs = later.withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("run", F.sum("gap").over(own))
    return (
        runs.groupBy("id", "run")
        .agg(F.min("first_line").alias("first"), (F.max("first_line") + LINES - 1).alias("last"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut out of the text, and ``removed_lines``.

    The first occurrence is that in the smallest id, then the earliest in the
    text.  All rows and columns stay; a text may become empty.  Null texts and
    rows with a null id stay as they are.  Rows that share an id count as one
    document and should be equal.
    """
    rows = docs.drop("removed_lines")
    runs = repeated_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    runs = runs.select(F.col("id").alias("_id"), F.col("runs").alias("_runs"))
    joined = rows.join(runs, rows[id_col] == runs["_id"], "left")
    joined = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), lines(F.col(text_col))))
    size = lambda run: F.octet_length(F.array_join(F.slice("_lines", run["first"] + 1, run["last"] - run["first"] + 1), ""))
    joined = joined.withColumn("_runs", F.filter("_runs", lambda run: size(run) >= MIN_BYTES))
    # What lies before, between and after the runs, each cut out once.
    kept = F.expr(
        """flatten(transform(
            sequence(0, size(_runs)),
            i -> slice(
                _lines,
                if(i = 0, 1, _runs[i - 1].last + 2),
                if(i = size(_runs), size(_lines), _runs[i].first) - if(i = 0, 0, _runs[i - 1].last + 1))))"""
    )
    removed = F.aggregate("_runs", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    return (
        joined.withColumns(
            {
                text_col: F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "")),
                "removed_lines": F.coalesce(removed, F.lit(0)),
            }
        )
        .select(*rows.columns, "removed_lines")
    )
