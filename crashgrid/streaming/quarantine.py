"""Streaming split of crash lines into on-time lines and late lines.

A line is late when its crash time is more than the allowance behind the
greatest crash time among lines delivered before it.  Lines arrive in
``src_pos`` order, so the mark a batch starts from is the greatest time of
all earlier batches; each batch stores its own maximum in a small marks
table, and within the batch the running maximum is computed by
:func:`crashgrid.plans.checks.late_lines`.  Batch boundaries therefore never
change the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.calendar import ntz_literal
from crashgrid.functions.parsing import us_timestamp_or_null
from crashgrid.plans.checks import late_lines
from crashgrid.streaming.common import feed, read_batches, run_until_caught_up, write_batch


def late_quarantine_stream(spark: SparkSession, source_dir: str, on_time: str, late: str, marks: str,
                           checkpoint: str, days: int = 7, files_per_batch: int = 1) -> None:
    def handle(lines: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, marks, before=batch_id)
        judged = late_lines(lines, "CRASH_DATE", "src_pos", days)
        prior = earlier.agg(F.max("mark")).first()[0] if earlier is not None else None
        if prior is not None:
            # One timestamp: the greatest crash time of all earlier batches.
            judged = judged.withColumn(
                "high_mark", F.greatest(F.col("high_mark"), ntz_literal(prior))
            ).withColumn(
                "late", F.coalesce(F.col("high_mark") > F.col("CRASH_DATE") + F.make_dt_interval(F.lit(days)),
                                   F.lit(False))
            )
        judged = judged.checkpoint()
        out = judged.select("src_pos", "CRASH_RECORD_ID", "CRASH_DATE", "late")
        write_batch(out.where("late"), late, batch_id)
        write_batch(out.where(~F.col("late")), on_time, batch_id)
        write_batch(lines.agg(F.max("CRASH_DATE").alias("mark")), marks, batch_id)

    # Chosen before the batches are cut, as a batch holds every column of its stream, read or not.
    stream = feed(spark, source_dir, files_per_batch).select(
        "src_pos", "CRASH_RECORD_ID", us_timestamp_or_null(F.col("CRASH_DATE")).alias("CRASH_DATE"))
    run_until_caught_up(stream, handle, checkpoint)
