"""API access-log audit against the request rate limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.rules import RATE_LIMITS
from chairside.sources.tables import Tables


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts`` (start inclusive)."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)).cast("long") * F.lit(size))


def rate_limit_audit(request_log: DataFrame, limits: dict | None = None) -> DataFrame:
    """Requests per (scope, client, clock-aligned window) and the excess over the limit.

    Repeated identical log rows count once. Each row is tagged with every scope it
    falls in (all rows are 'api'; '/api/auth' paths are also 'auth'), so one scan and
    one aggregation cover every scope; a client sending a large share of all rows is
    spread over its many windows.
    """
    limits = limits or RATE_LIMITS
    rows = request_log.dropDuplicates()
    tags = []
    for scope, (prefix, seconds, limit) in limits.items():
        applies = F.lit(True) if prefix is None else F.coalesce(F.col("path").startswith(prefix), F.lit(False))
        tags.append(F.when(applies, F.struct(F.lit(scope).alias("scope"),
                                             window_start(F.col("ts"), seconds).alias("window_start"),
                                             F.lit(limit).alias("limit"))))
    tagged = rows.select("client", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
    counts = (tagged.groupBy(F.col("t.scope").alias("scope"), "client", F.col("t.window_start").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("requests"), F.first(F.col("t.limit")).alias("limit")))
    return counts.select("scope", "client", "window_start", "requests",
                         F.greatest(F.col("requests") - F.col("limit"), F.lit(0)).cast("bigint").alias("excess"))


RATE_LIMIT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log),
t AS (SELECT 'api' AS scope, client, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS window_start, 120 AS lim FROM d
      UNION ALL
      SELECT 'auth', client, make_timestamp(CAST(floor(epoch_us(ts) / 900000000) AS BIGINT) * 900000000), 30 FROM d
      WHERE starts_with(path, '/api/auth'))
SELECT scope, client, window_start, CAST(COUNT(*) AS BIGINT) AS requests, CAST(greatest(COUNT(*) - lim, 0) AS BIGINT) AS excess
FROM t GROUP BY scope, client, window_start, lim
"""


def run_rate_limit_audit(spark: SparkSession, base: str) -> DataFrame:
    return rate_limit_audit(Tables(spark, base).request_log)
