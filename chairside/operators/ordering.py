"""Global positions, pages and per-group ranks without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.session import work_root


def _order_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: list, name: str = "position", partitions: int | None = None,
                  total: str | None = None) -> DataFrame:
    """Number every row 1..n in the given total order.

    The rows are range-partitioned on the order (sampled bounds keep partitions
    even), sorted inside each partition, and numbered by their index in the
    partition plus the row count of all earlier partitions. Only the per-partition
    counts (one row per partition) are broadcast. ``order`` must be a total order
    (end it with a unique key) so that the numbering is deterministic and a retried
    task numbers its rows the same way. With ``total`` set, every row also gets the
    row count under that name, from the same per-partition counts.
    """
    cols = _order_cols(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    # A fixed partition count keeps adaptive execution from re-cutting the ranges.
    # Range bounds come from a sample seeded per evaluation, so the numbered rows
    # are checkpointed (reliable storage, survives executor loss) and both the
    # counting pass and the numbering pass read the same partitions.
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_pid")
           .withColumn(name, F.col("_before") + F.col("_idx") + 1))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_pid", "_idx", "_before", "_total")


def page(df: DataFrame, order: list, offset: int, limit: int, name: str = "position") -> DataFrame:
    """Rows offset+1 .. offset+limit of the total order, numbered from offset+1.

    A top-(offset+limit) sort keeps only that many rows per task before the single
    final merge, so the window below sees at most ``limit`` rows.
    """
    cols = _order_cols(order)
    top = df.orderBy(*cols).offset(offset).limit(limit) if offset else df.orderBy(*cols).limit(limit)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*cols)) + offset).cast("int"))


def rank_within(df: DataFrame, keys: list, order: list, name: str = "rank",
                first: int = 1, last: int | None = None) -> DataFrame:
    """row_number per group in the given order, keeping ranks first..last.

    With an upper bound Spark limits each group map-side before the shuffle, so a
    hot group sends at most ``last`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    ranked = df.withColumn(name, F.row_number().over(w))
    if last is not None:
        ranked = ranked.filter(F.col(name) <= last)
    if first > 1:
        ranked = ranked.filter(F.col(name) >= first)
    return ranked
