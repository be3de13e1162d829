"""Distributed statistics built from aggregates and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import materialise


def box_statistics(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group, exactly.

    Quartiles use linear interpolation between order statistics (position
    q * (n - 1)); whiskers are the furthest values inside 1.5 IQR of the
    box and ``outliers`` counts values beyond them.  NULL values are left
    out; a NULL group key is a group of its own.

    The rows are first reduced to a histogram of (group, value, count), so a
    group with billions of rows costs only as much as its distinct values;
    order statistics are then found from running counts over the histogram.
    """
    groups = list(groups)
    v = F.col(value).cast("double")
    hist = (df.where(v.isNotNull())
            .groupBy(*groups, v.alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    part = Window.partitionBy(*groups)
    running = part.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_cum", F.sum("_c").over(running))
                .withColumn("_n", F.sum("_c").over(part)))

    def quantile(q: float):
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("_cum") > lo, F.col("_v"))).over(part)
        v_hi = F.min(F.when(F.col("_cum") > hi, F.col("_v"))).over(part)
        return v_lo + (v_hi - v_lo) * (pos - lo)

    hist = (hist.withColumn("_q1", quantile(0.25))
                .withColumn("_q2", quantile(0.5))
                .withColumn("_q3", quantile(0.75)))
    iqr = F.col("_q3") - F.col("_q1")
    hist = (hist.withColumn("_lf", F.col("_q1") - F.lit(1.5) * iqr)
                .withColumn("_hf", F.col("_q3") + F.lit(1.5) * iqr))
    inside_low = F.col("_v") >= F.col("_lf")
    inside_high = F.col("_v") <= F.col("_hf")
    return (hist.groupBy(*groups).agg(
        F.first("_n").alias("n"),
        F.first("_q1").alias("q1"),
        F.first("_q2").alias("median"),
        F.first("_q3").alias("q3"),
        F.min(F.when(inside_low, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside_high, F.col("_v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~(inside_low & inside_high), F.col("_c"))),
                   F.lit(0)).cast("bigint").alias("outliers"),
    ))


def min_max_over(df: DataFrame, value: str, out: str = "score") -> DataFrame:
    """Scale ``value`` to 0..1 by the minimum and maximum over all rows.

    Meant for tables of one row per plan or scenario: the extremes come from
    one window over the whole (small) table, so its lineage is computed once.
    The score is NULL when every value is the same.
    """
    everything = Window.partitionBy(F.lit(0))
    lo, hi = F.min(value).over(everything), F.max(value).over(everything)
    scaled = df.withColumn("_lo", lo).withColumn("_hi", hi)
    return (scaled.withColumn(out, F.when(F.col("_hi") != F.col("_lo"),
                                          (F.col(value) - F.col("_lo"))
                                          / (F.col("_hi") - F.col("_lo"))))
                  .drop("_lo", "_hi"))


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[Column], cost: Column,
                  chunks: int | None = None, decimal_type: str = "decimal(30,10)") -> DataFrame:
    """``df`` with ``_run``: the total of ``cost`` over each group's rows up to this one in ``order``.

    ``order`` must order a group's rows totally, and group keys are never
    NULL.  A hot group is not one task: rows are range-partitioned on
    (group, order) into ``chunks`` slices (the session's shuffle partitions
    by default), so a large group spans several consecutive slices.  The
    slice number is stored with the rows (a checkpoint, so it stays fixed
    when tasks rerun); each slice's total per group, summed over the
    group's earlier slices, is the offset added to the running total within
    the slice.  Costs are summed as exact decimals, so the total does not
    depend on where the slices fall.
    """
    groups = list(groups)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = materialise(df.withColumn("_cost", cost.cast(decimal_type))
                         .repartitionByRange(n, *[F.col(g) for g in groups], *order)
                         .withColumn("_slice", F.spark_partition_id()))
    earlier = (Window.partitionBy(*groups).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (staged.groupBy(*groups, "_slice").agg(F.sum("_cost").alias("_slice_cost"))
               .select(*groups, "_slice", F.coalesce(F.sum("_slice_cost").over(earlier),
                                                     F.lit(0).cast(decimal_type)).alias("_offset")))
    within = (Window.partitionBy(*groups, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (staged.join(offsets, [*groups, "_slice"])
            .withColumn("_run", F.col("_offset") + F.sum("_cost").over(within))
            .drop("_offset", "_slice", "_cost"))
