"""Exact lower quantiles per group without gathering a group into one task.

The lower p-quantile of a group is the smallest value v such that at least
p of the group's values are at most v. Spark's exact percentile aggregates
keep every distinct value of a group in one buffer, which does not scale
when a group holds billions of rows. Here the work is split in two passes:

1. a histogram of fixed-width buckets per group (a partial aggregation),
   whose running counts tell, for each quantile, the bucket holding its
   rank and the rank left inside that bucket;
2. only rows of those buckets are counted per exact value, and a running
   count inside each (group, quantile) bucket finds the value.

A window only ever sees the buckets of one group or the distinct values of
one bucket, both bounded by the value range and the bucket width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Lower quantiles of the integer column ``value`` per ``by`` group.

    ``percents`` maps an output column name to a whole percent (50 for the
    median). Null values are ignored; groups without values are absent.
    Returns the ``by`` columns and one column per quantile, of the value's type.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, value).withColumn(
        "_b", F.floor(F.col(value) / F.lit(bucket_width)).cast("long")
    )
    hist = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"_cum": F.sum("_n").over(running), "_tot": F.sum("_n").over(group)})
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(int(p)).alias("pct")) for name, p in percents.items()])
    # rank of the quantile among the group's values, ceil(pct * tot / 100), at least 1
    ranked = hist.select(*by, "_b", "_n", "_cum", "_tot", F.inline(wanted)).withColumn(
        "_k", F.greatest(F.lit(1).cast("long"), F.expr("(pct * _tot + 99) div 100"))
    )
    keys = [*by, "_b"]
    targets = ranked.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys)], "q",
        (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_rem"),
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_t{i}"))
        cond = c if cond is None else cond & c
    picked = rows.join(targets, cond, "inner").select(*by, "q", "_rem", value)
    counts = picked.groupBy(*by, "q", "_rem", value).agg(F.count(F.lit(1)).alias("_n"))
    inner = Window.partitionBy(*by, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_n").over(inner))
    found = counts.where((F.col("_cum") >= F.col("_rem")) & (F.col("_cum") - F.col("_n") < F.col("_rem")))
    return found.groupBy(*by).pivot("q", list(percents)).agg(F.first(value))
