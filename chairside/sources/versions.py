"""Tables that change batch by batch without being rewritten.

Each batch writes the rows it changes or adds to a folder of its own, under the table's
folder of changes. A batch that is run again replaces its own folder. The current table is
the stored one with the latest change of every key laid over it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overlay(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changed``, one per key, in place of those with equal keys
    or added to them. Columns that ``changed`` lacks are NULL; others it has are left out."""
    return (table.join(changed.select(key), key, "left_anti").unionByName(changed, allowMissingColumns=True)
            .select(*table.columns))


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    """Write a batch's rows, in place of what an interrupted run of the same batch left."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before a given one, with their ``batch_id``."""
    schema = f"{schema}, batch_id long"
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return rows if before is None else rows.filter(F.col("batch_id") < before)


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Of each key the row of its last batch, without the batch number."""
    columns = [name for name in rows.columns if name not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select(*keys, "row.*")
