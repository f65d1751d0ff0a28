"""Exact medians per group without gathering a group in one task.

Spark's ``median`` keeps every distinct value of a group in one task's
buffer.  Here values are first counted in buckets that grow with their
magnitude, so a group is at most a few thousand counts however many rows it
has.  The counts tell which bucket holds the middle of the group, and only
that bucket's values are ranked, equal ones as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.session import materialize

# Order-preserving buckets: about 1.5 % wide for large values, finer near zero.
_BUCKET = "cast(floor(greatest(least(signum(v) * ln(1 + abs(v) * 1e6) * 64, 1e9D), -1e9D)) as bigint)"


def exact_medians(df: DataFrame, group: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per ``group`` value: ``(output, input)`` exact medians.

    NULL inputs are skipped; a group whose inputs for a column are all NULL
    gets NULL for it.  A NULL group value is a group of its own.  The middle
    one or two ranks are interpolated as ``lo + (hi - lo) / 2``, as Spark's
    ``percentile`` does.
    """
    rows = materialize(df.select(F.col(group).alias("g"), *(F.col(src).cast("double").alias(out) for out, src in columns)))
    entries = [F.struct(F.lit(i).alias("m"), F.col(out).alias("v")) for i, (out, _) in enumerate(columns)]
    values = rows.select("g", F.inline(F.array(*entries))).where("v is not null").withColumn("bucket", F.expr(_BUCKET))

    own = Window.partitionBy("g", "m")
    counts = values.groupBy("g", "m", "bucket").agg(F.count("*").alias("n"))
    counts = counts.withColumns(
        {"before": F.sum("n").over(own.orderBy("bucket")) - F.col("n"), "total": F.sum("n").over(own)}
    )
    counts = counts.withColumns({"lo": F.expr("(total + 1) div 2"), "hi": F.expr("(total + 2) div 2")})
    middle = counts.where("before < hi and before + n >= lo").select(
        F.col("g").alias("mg"), F.col("m").alias("mm"), F.col("bucket").alias("mb"), "before", "lo", "hi"
    )
    inside = values.join(
        middle, values["g"].eqNullSafe(middle["mg"]) & (values["m"] == middle["mm"]) & (values["bucket"] == middle["mb"])
    )
    inside = inside.groupBy("g", "m", "bucket", "before", "lo", "hi", "v").agg(F.count("*").alias("n"))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("g", "m", "bucket").orderBy("v"))
    ranked = inside.withColumn("last", last).where("last >= lo and last - n < hi")
    medians = ranked.groupBy("g", "m").agg((F.min("v") + (F.max("v") - F.min("v")) * 0.5).alias("med"))
    wide = medians.groupBy(F.col("g").alias("_g")).agg(
        *(F.max(F.when(F.col("m") == i, F.col("med"))).alias(out) for i, (out, _) in enumerate(columns))
    )
    groups = rows.select(F.col("g").alias(group)).distinct()
    return groups.join(wide, groups[group].eqNullSafe(wide["_g"]), "left").drop("_g")
