"""The physical plans are the ones wanted at scale."""

import os

from crashgrid.jobs import context as ctx
from crashgrid.plans import reports as R
from crashgrid.plans.pipeline import build_datatable
from crashgrid.sources.versions import read_table


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_datatable_build_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    done = ctx.published(spark, d)
    dt = build_datatable(read_table(spark, done.crashes), read_table(spark, done.violations),
                         ctx.area_index(spark, d))
    plan = executed(dt)
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert "GreaterThanOrEqual(CRASH_DATE,2023-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(violation_date,2023-01-01T00:00)" in plan


def test_report_reads_only_its_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = executed(R.top_crash_places(ctx.datatable(spark, d)))
    assert "ReadSchema: struct<CRASH_PLACE:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_defect_ranking_limits_inside_groups(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = R.road_defect_hotspots(ctx.datatable(spark, d))._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_positions_are_read_once(spark):
    lines = spark.createDataFrame([("-87.6", "41.9", 1), ("0", "41.9", 2), (None, "41.9", 3)], "x string, y string, id int")
    placed = ctx.located(lines, "x", "y", "id")
    assert sorted(placed.collect(), key=lambda r: r.id) == [(1, -87.6, 41.9), (2, None, None), (3, None, None)]
    plan = placed.where("lon IS NOT NULL AND lat > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and not any("RLIKE" in line for line in plan.splitlines() if "Filter" in line.split("(")[0])
