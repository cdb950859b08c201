"""Warnings about copies of bookings that reach the feed later than allowed.

Two streaming queries read the same feed. One writes the late copies to a table
of their own, for whoever has to follow them up. The other counts the rows of
each arrival day. Its state holds the days that can still change, and the
watermark drops a day once the feed has moved on, so the state does not grow
with the feed. Both keep their progress in checkpoints: after a restart they go
on where they stopped, without losing rows or counting them twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ALLOWED_DAYS = 7
DAYS = "arrival_date date, received_rows bigint, late_copies bigint, longest_delay_days int, batch bigint"


def delay_days() -> Column:
    """Whole days between booking and arrival."""
    return F.extract(F.lit("DAY"), F.col("arrived_at") - F.col("booked_at")).cast("int")


def is_late(allowed_days: int) -> Column:
    return F.col("arrived_at") - F.expr(f"INTERVAL '{allowed_days}' DAY") > F.col("booked_at")


@dataclass(frozen=True)
class LateCopyAlerts:
    """The tables `late` and `days` under `root`, kept current from a feed with arrival times."""
    spark: SparkSession
    root: str
    allowed_days: int = ALLOWED_DAYS
    # How far rows of one run may lie behind those of an earlier one without being left out.
    disorder: str = "1 day"

    def follow(self, feed: DataFrame) -> None:
        """Processes what has arrived since the last run, then returns.

        `feed` streams raw bookings with `arrived_at`, roughly in that order.
        Rows without booking or arrival time are left out.
        """
        dated = feed.where("booked_at is not null and arrived_at is not null")
        late = dated.where(is_late(self.allowed_days)).withColumn("delay_days", delay_days())
        # A watermark needs an instant: the day's start in UTC, whatever the session's time zone.
        day = F.timestamp_seconds(F.unix_date(F.to_date("arrived_at")) * 86_400)
        counted = (dated.select("booked_at", "arrived_at", F.to_date("arrived_at").alias("arrival_date"), day.alias("day"))
                   .withWatermark("day", self.disorder).groupBy("day", "arrival_date")
                   .agg(F.count("*").alias("received_rows"), F.count_if(is_late(self.allowed_days)).alias("late_copies"),
                        F.max(F.when(is_late(self.allowed_days), delay_days())).alias("longest_delay_days"))
                   .select("arrival_date", "received_rows", "late_copies", "longest_delay_days"))

        def keep(days: DataFrame, batch: int) -> None:
            # A repeated batch replaces what it wrote before.
            days.withColumn("batch", F.lit(batch).cast("long")).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/days/run-{batch:09d}")

        queries = [
            late.writeStream.format("parquet").option("path", f"{self.root}/late").option("checkpointLocation", f"{self.root}/progress/late"),
            counted.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{self.root}/progress/days")]
        for query in [writer.trigger(availableNow=True).start() for writer in queries]:
            query.awaitTermination()

    def late(self) -> DataFrame:
        """Every late copy, with its delay_days."""
        return self.spark.read.parquet(f"{self.root}/late")

    def by_day(self) -> DataFrame:
        """One row per arrival day with late copies: all its rows, the late ones, and their longest delay."""
        newest = Window.partitionBy("arrival_date").orderBy(F.col("batch").desc())
        days = self.spark.read.schema(DAYS).parquet(f"{self.root}/days/*")
        return (days.withColumn("nth", F.row_number().over(newest)).where("nth = 1 and late_copies > 0")
                .select("arrival_date", "received_rows", "late_copies", "longest_delay_days"))
