"""Daily visits and approximate distinct visitors per arm, as a stream.

Page views arrive late (up to five days behind newer rows) and re-delivered
copies share a ``visit_id``.  The stream keeps a watermark on ``visit_ts``
that allows that lateness, drops copies within the watermark, and counts
each view in the calendar day of its own timestamp, not of its arrival.
With append output a day is emitted once the watermark has passed it, so
the state stays bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabsight.functions.columns import trimmed_lower
from tabsight.sources.tables import SCHEMAS


def daily_visitors(stream: DataFrame, lateness: str = "5 days", rsd: float = 0.01) -> DataFrame:
    """The streaming aggregation: (visit_date, group, visits, approx_users)."""
    # Watermarks need zoned timestamps; in a UTC session the cast keeps wall time.
    timed = stream.withColumn("_event_ts", F.col("visit_ts").cast("timestamp"))
    clean = timed.withWatermark("_event_ts", lateness).dropDuplicatesWithinWatermark(["visit_id"])
    per_day = clean.groupBy(F.window("_event_ts", "1 day").alias("day"),
                            trimmed_lower(F.col("group")).alias("group")).agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    return per_day.select(F.to_date(F.col("day.start")).alias("visit_date"), "group", "visits",
                          F.col("approx_users").cast("bigint").alias("approx_users"))


def start_daily_visitors(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         lateness: str = "5 days", available_now: bool = False) -> StreamingQuery:
    """Read page views from Parquet files under ``source``, write closed days to
    Parquet under ``sink``.  ``checkpoint`` must be a folder every executor and
    the driver can reach; it makes the query restartable after failures."""
    stream = spark.readStream.schema(SCHEMAS["page_visits"]).parquet(source)
    writer = (daily_visitors(stream, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
