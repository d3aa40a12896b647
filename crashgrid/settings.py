"""Defaults shared by the jobs: the publication cutoff and the report parameters."""

import datetime as _dt

# The published table keeps records on or after this wall-clock instant.
DEFAULT_CUTOFF = _dt.datetime(2023, 1, 1, 0, 0, 0)

# Road defects ranked by the defect report.
DEFAULT_DEFECTS = ("RUT", "HOLES", "WORN SURFACE")

# Weather conditions counted by the weather report.
DEFAULT_WEATHER = ("RAIN", "SNOW")

# Traffic-control label of crashes without any control device.
NO_CONTROLS = "NO CONTROLS"

# Name of the crash landing table, the camera landing table and the published table.
CRASH_TABLE = "traffic_crashes"
VIOLATION_TABLE = "violations"
DATATABLE = "datatable"

# Time zone of the clock times in both exports.
TIME_ZONE = "America/Chicago"
