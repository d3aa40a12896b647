"""Every query whose result SQL can state, held against DuckDB over the raw tables."""

import os

import pytest

from crashgrid.jobs import checks, core
from crashgrid.jobs import duckdb_sql as S
from tests.compare import assert_same


def test_publication_ignores_session_settings(spark, data_root):
    """ANSI mode off and a zone with daylight-saving gaps give the same table."""
    data_dir = os.path.join(data_root, "sf0.01")
    old = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same(core.publish_datatable(spark, data_dir), data_dir, S.PUBLISH_DATATABLE_SQL)
        assert_same(checks.late_crash_lines(spark, data_dir), data_dir, S.LATE_CRASH_LINES_SQL)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
