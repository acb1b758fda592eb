"""Order statistics without a window over a hot group.

A window partitioned by a key with a third of all rows runs in one task.  The
helpers here split the order into range buckets: totals per bucket (a small
table), running offsets over the buckets, and running sums inside each bucket,
which only holds the rows of one narrow value range.  The results are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.sizing import small_side
from goalline.session import checkpointed

DEFAULT_BUCKETS = 4096


def unit_bucket(c, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Monotone bucket of a value in [0, 1] (values outside are clamped)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.least(F.greatest(F.floor(x * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def real_bucket(c, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Monotone bucket of any real value, through ``atan`` onto (0, 1)."""
    x = F.col(c) if isinstance(c, str) else c
    return unit_bucket(F.atan(x) / F.lit(math.pi) + F.lit(0.5), buckets)


def running_sums(
    counts: DataFrame,
    group_cols,
    order_col: str,
    value_cols,
    bucket: Column,
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order within each group.

    ``counts`` must hold one row per (group, order value); ``bucket`` must be a
    non-decreasing function of ``order_col``.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    b = counts.withColumn("__bucket", bucket)
    totals = b.groupBy(*group_cols, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    ow = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__bucket",
        *[F.coalesce(F.sum(f"__t_{v}").over(ow), F.lit(0)).alias(f"__o_{v}") for v in value_cols],
    )
    iw = Window.partitionBy(*group_cols, "__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumns({f"__r_{v}": F.sum(v).over(iw) for v in value_cols})
    out = inner.join(small_side(offsets), [*group_cols, "__bucket"], "left")
    out = out.withColumns({f"{v}{suffix}": F.col(f"__o_{v}") + F.col(f"__r_{v}") for v in value_cols})
    return out.drop("__bucket", *[f"__o_{v}" for v in value_cols], *[f"__r_{v}" for v in value_cols])


def ordered_positions(df: DataFrame, group_cols, day_col: str, order_cols, partitions: int | None = None) -> DataFrame:
    """0-based ``position`` of each row in ``(day_col, *order_cols)`` order within its group.

    The rows are range-partitioned on the whole order key (so even one day
    holding a third of the data is split over many tasks), sorted inside each
    partition and checkpointed: the checkpoint fixes the sampled ranges and the
    row ids, so counts and rows always agree.  A row's position is the number
    of rows in earlier partitions (a running sum over a table with one row per
    partition) plus its index in its partition, minus the first position of
    its group.  ``order_cols`` must make the order unique within a group.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, day_col, *order_cols]
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = checkpointed(ranged.withColumns({"__pid": F.spark_partition_id(), "__id": F.monotonically_increasing_id()}))
    per_part = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("__pid", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    out = ranged.join(F.broadcast(per_part), "__pid")
    out = out.withColumn("__g", F.col("__off") + F.col("__id") - F.col("__first"))
    if group_cols:
        starts = out.groupBy(*group_cols).agg(F.min("__g").alias("__start"))
        out = out.join(small_side(starts), group_cols).withColumn("position", (F.col("__g") - F.col("__start")).cast("bigint"))
        out = out.drop("__start")
    else:
        out = out.withColumn("position", F.col("__g").cast("bigint"))
    return out.drop("__pid", "__id", "__first", "__off", "__g")


def group_sizes(df: DataFrame, group_cols) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))


def values_at_ranks(
    counts: DataFrame,
    group_cols,
    value_col: str,
    count_col: str,
    ranks: DataFrame,
    bucket: Column,
) -> DataFrame:
    """The value at each requested 1-based rank of a group's sorted multiset.

    ``counts`` holds (group, value, count); ``ranks`` holds (group, rank_id,
    rank).  Each distinct value covers ranks ``(cum - count, cum]``; the small
    ranks table is joined by group and the covering value kept.
    """
    group_cols = list(group_cols)
    cum = running_sums(counts, group_cols, value_col, [count_col], bucket)
    cum = cum.withColumn("__lo", F.col(f"{count_col}_cum") - F.col(count_col))
    joined = cum.join(small_side(ranks), group_cols, "inner").where(
        (F.col("rank") > F.col("__lo")) & (F.col("rank") <= F.col(f"{count_col}_cum"))
    )
    return joined.select(*group_cols, "rank_id", "rank", F.col(value_col).alias("value"))


def exact_quantiles(
    df: DataFrame,
    group_cols,
    value_col: str,
    qs,
    bucket: Column | None = None,
    interpolation: str = "linear",
) -> DataFrame:
    """Exact quantiles per group: one row per (group, q) with ``value``.

    ``linear`` interpolates between order statistics at 0-based position
    ``(n - 1) q`` (the median of an even count is the mean of the middle pair).
    NULL values are skipped.
    """
    group_cols = list(group_cols)
    x = df.where(F.col(value_col).isNotNull())
    counts = x.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("__c").alias("__n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    targets = sizes.select(*group_cols, "__n", F.posexplode(qarr).alias("qi", "q"))
    h = (F.col("__n") - 1) * F.col("q")
    targets = targets.withColumns({"__lo": F.floor(h) + 1, "__hi": F.ceil(h) + 1, "__frac": h - F.floor(h)})
    ranks = targets.select(*group_cols, F.concat_ws(":", F.col("qi"), F.lit("lo")).alias("rank_id"), F.col("__lo").alias("rank")).unionByName(
        targets.select(*group_cols, F.concat_ws(":", F.col("qi"), F.lit("hi")).alias("rank_id"), F.col("__hi").alias("rank"))
    )
    if bucket is None:
        bucket = real_bucket(F.col(value_col))
    vals = values_at_ranks(counts, group_cols, value_col, "__c", ranks, bucket)
    lo = vals.where(F.col("rank_id").endswith(":lo")).select(
        *group_cols, F.split("rank_id", ":")[0].cast("int").alias("qi"), F.col("value").alias("__vlo")
    )
    hi = vals.where(F.col("rank_id").endswith(":hi")).select(
        *group_cols, F.split("rank_id", ":")[0].cast("int").alias("qi"), F.col("value").alias("__vhi")
    )
    out = targets.join(lo, [*group_cols, "qi"]).join(hi, [*group_cols, "qi"])
    value = F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))
    return out.select(*group_cols, "q", value.cast("double").alias("value"))
