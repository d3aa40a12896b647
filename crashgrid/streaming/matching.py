"""Send each crash once with the camera activity of its area and day, as both feeds stream in.

Camera rows are added up per area and day, and a day's sums are released once no further row of that
day can be on time.  Crashes wait for them in a stream-to-stream join, both in Spark's state store:
a crash is sent when the sums of its day arrive, or alone when none can come any more, and is then
forgotten.  Rows that come later than their feed allows take no part and go to a quarantine table.

Watermarks follow the newest day seen in each feed.  As rows arrive in the order in which they became
known, none that is on time can be older than its feed's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.calendar import calendar_date, ntz_literal
from crashgrid.functions.parsing import float_or_zero, int_or_zero
from crashgrid.operators.spatial import AreaIndex, tag_area
from crashgrid.streaming.common import feed, run_until_caught_up, write_batch

#: The day of the row that ends a feed; all others come before it.
_END = "9000-01-01"


def _late(happened: str, known: str, days: int) -> Column:
    return F.col(known) > F.col(happened) + F.make_dt_interval(F.lit(days))


def _day_start(day: Column) -> Column:
    """A day as the kind of time that watermarks need, whatever the session's zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


class CrashCameraMatcher:
    """Matches two delivery folders of landed rows.

    ``crashes`` has the landed crash lines and ``cameras`` the landed camera rows with their page's
    ``fetched_at``, in files that arrive in the order of DATE_POLICE_NOTIFIED and ``fetched_at``.  All tables
    and progress are kept under ``base``; a restarted run goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, crashes: str, cameras: str, base: str, index: AreaIndex,
                 crash_days: int = 7, camera_days: int = 90):
        self.spark, self.index, self.base = spark, index, base
        self.crashes, self.cameras = crashes, cameras
        self.crash_days, self.camera_days = crash_days, camera_days

    def _matched(self, files_per_batch: int) -> DataFrame:
        lines = feed(self.spark, self.crashes, files_per_batch)
        lines = lines.where(~_late("CRASH_DATE", "DATE_POLICE_NOTIFIED", self.crash_days)).select(
            "src_pos", calendar_date("CRASH_DATE").alias("crash_day"),
            float_or_zero("LONGITUDE").alias("lon"), float_or_zero("LATITUDE").alias("lat"))
        # A row as old as the watermark counts as late for Spark, so each feed gets a day more.
        lines = tag_area(lines, self.index, "lon", "lat", "place").withColumn("day", _day_start(F.col("crash_day"))).withWatermark(
            "day", f"{self.crash_days + 1} days").drop("lon", "lat")
        rows = feed(self.spark, self.cameras, files_per_batch)
        rows = rows.where(~_late("violation_date", "fetched_at", self.camera_days)).select(
            _day_start(calendar_date("violation_date")).alias("camera_day"), int_or_zero("violations").alias("n"),
            float_or_zero("longitude").alias("lon"), float_or_zero("latitude").alias("lat"))
        # Rows outside all areas match no crash, but they move the watermark: without a NULL Spark keeps them till then.
        placed = tag_area(rows, self.index, "lon", "lat", "camera_place").withColumn("camera_place", F.coalesce("camera_place", F.lit("")))
        sums = placed.withWatermark(
            "camera_day", f"{self.camera_days + 1} days").groupBy("camera_day", "camera_place").agg(
            F.count(F.lit(1)).alias("camera_rows"), F.sum("n").alias("violations"))
        met = lines.join(sums, (F.col("place") == F.col("camera_place")) & (F.col("day") == F.col("camera_day")), "left")
        # Told by its watermarked day, as Spark would apply any other test before the row can move the watermark.
        return met.where(F.col("day") < _day_start(F.lit(_END).cast("date"))).select(
            "src_pos", "place", "crash_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("camera_rows", "violations")])

    def run(self, files_per_batch: int = 1) -> None:
        """Process all that has been delivered, then stop."""
        late = ((self.crashes, "late_crashes", _late("CRASH_DATE", "DATE_POLICE_NOTIFIED", self.crash_days)),
                (self.cameras, "late_camera_rows", _late("violation_date", "fetched_at", self.camera_days)))
        for source, table, condition in late:
            run_until_caught_up(feed(self.spark, source, 1000).where(condition),
                                lambda batch, batch_id, to=table: write_batch(batch, f"{self.base}/{to}", batch_id), f"{self.base}/_progress/{table}")
        run_until_caught_up(self._matched(files_per_batch), lambda batch, batch_id: write_batch(batch, f"{self.base}/matched", batch_id),
                            f"{self.base}/_progress/matched")

    def finish(self) -> None:
        """End both feeds and send the crashes that still wait.  Nothing may be delivered afterwards."""
        for source, times in ((self.crashes, ("CRASH_DATE", "DATE_POLICE_NOTIFIED")), (self.cameras, ("violation_date", "fetched_at"))):
            schema = self.spark.read.parquet(source).schema
            end = [(ntz_literal(_END) if f.name in times else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
            self.spark.range(1).select(*end).coalesce(1).write.mode("append").parquet(source)
        self.run()

    def matched(self) -> DataFrame:
        """All crashes sent so far."""
        return self.spark.read.parquet(f"{self.base}/matched").drop("batch_id")
