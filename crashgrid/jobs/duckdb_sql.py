"""DuckDB statements that state what the batch jobs return.

They read the raw tables as views named ``crash_reports``,
``violation_pages`` and ``community_areas`` and recompute each result the
slow, obvious way - the area of a point by testing it against every polygon
edge, positions by ``row_number`` over whole days - so that the tests can
hold the distributed plans against an independent computation.
"""

from __future__ import annotations

# Shared common table expressions: landed and typed feeds, the published table.
DATATABLE_CTES = r"""
WITH
crash_typed AS (
  SELECT *,
    strptime(CRASH_DATE, '%m/%d/%Y %I:%M:%S %p') AS crash_ts,
    CASE WHEN regexp_full_match(coalesce(INJURIES_TOTAL, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trunc(TRY_CAST(INJURIES_TOTAL AS DOUBLE)) AS BIGINT) ELSE 0 END AS inj,
    CASE WHEN regexp_full_match(coalesce(CRASH_HOUR, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trunc(TRY_CAST(CRASH_HOUR AS DOUBLE)) AS BIGINT) ELSE 0 END AS hr,
    CASE WHEN regexp_full_match(coalesce(CRASH_DAY_OF_WEEK, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trunc(TRY_CAST(CRASH_DAY_OF_WEEK AS DOUBLE)) AS BIGINT) ELSE 0 END AS dow,
    CASE WHEN regexp_full_match(coalesce(CRASH_MONTH, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trunc(TRY_CAST(CRASH_MONTH AS DOUBLE)) AS BIGINT) ELSE 0 END AS mon,
    CASE WHEN regexp_full_match(coalesce(LATITUDE, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN coalesce(TRY_CAST(LATITUDE AS DOUBLE), 0.0) ELSE 0.0 END AS lat,
    CASE WHEN regexp_full_match(coalesce(LONGITUDE, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN coalesce(TRY_CAST(LONGITUDE AS DOUBLE), 0.0) ELSE 0.0 END AS lon
  FROM crash_reports
),
candidates AS (
  SELECT page_id, fetched_at, generate_subscripts(data, 1) - 1 AS item, unnest(data) AS r
  FROM violation_pages
),
named AS (
  SELECT page_id, fetched_at, CAST(item AS INTEGER) AS item,
    r[1] AS row_id, r[2] AS guid, r[3] AS meta1, r[4] AS created_at, r[5] AS meta2,
    r[6] AS updated_at, r[7] AS meta3, r[8] AS meta4, r[9] AS address, r[10] AS camera_id,
    strptime(r[11], '%Y-%m-%dT%H:%M:%S') AS violation_date, r[12] AS violations,
    r[13] AS x_coordinate, r[14] AS y_coordinate, r[15] AS latitude, r[16] AS longitude,
    r[17] AS location
  FROM candidates
),
landed_violations AS (
  SELECT * FROM named WHERE row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY page_id, item) = 1
),
violation_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(violations, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trunc(TRY_CAST(violations AS DOUBLE)) AS BIGINT) ELSE 0 END AS vcount,
    CASE WHEN regexp_full_match(coalesce(latitude, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN coalesce(TRY_CAST(latitude AS DOUBLE), 0.0) ELSE 0.0 END AS lat,
    CASE WHEN regexp_full_match(coalesce(longitude, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN coalesce(TRY_CAST(longitude AS DOUBLE), 0.0) ELSE 0.0 END AS lon
  FROM landed_violations
),
area_parts AS (SELECT area_pos, community, unnest(geometry) AS part FROM community_areas),
area_rings AS (SELECT area_pos, community, unnest(part) AS ring FROM area_parts),
ring_steps AS (SELECT area_pos, community, ring, unnest(range(1, len(ring))) AS i FROM area_rings),
edges AS (
  SELECT area_pos, community, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM ring_steps
),
crash_hits AS (
  SELECT p.src_pos, e.area_pos, e.community,
    bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
            AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge,
    sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
              AND ((e.x1 - p.lon) * (e.y2 - e.y1) + (p.lat - e.y1) * (e.x2 - e.x1)) * (e.y2 - e.y1) > 0
             THEN 1 ELSE 0 END) AS crossings
  FROM crash_typed p JOIN edges e
    ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  WHERE p.lon <> 0 AND p.lat <> 0
  GROUP BY p.src_pos, e.area_pos, e.community
),
crash_place AS (
  SELECT src_pos, arg_min(community, area_pos) AS place
  FROM crash_hits WHERE NOT on_edge AND crossings % 2 = 1 GROUP BY src_pos
),
violation_hits AS (
  SELECT p.row_id, e.area_pos, e.community,
    bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
            AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge,
    sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
              AND ((e.x1 - p.lon) * (e.y2 - e.y1) + (p.lat - e.y1) * (e.x2 - e.x1)) * (e.y2 - e.y1) > 0
             THEN 1 ELSE 0 END) AS crossings
  FROM violation_typed p JOIN edges e
    ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  WHERE p.lon <> 0 AND p.lat <> 0
  GROUP BY p.row_id, e.area_pos, e.community
),
violation_place AS (
  SELECT row_id, arg_min(community, area_pos) AS place
  FROM violation_hits WHERE NOT on_edge AND crossings % 2 = 1 GROUP BY row_id
),
crash_side AS (
  SELECT c.*, cp.place AS crash_place, CAST(c.crash_ts AS DATE) AS date_r,
    row_number() OVER (PARTITION BY CAST(c.crash_ts AS DATE) ORDER BY c.src_pos) - 1 AS n
  FROM crash_typed c LEFT JOIN crash_place cp USING (src_pos)
  WHERE c.crash_ts >= TIMESTAMP '2023-01-01 00:00:00'
),
violation_side AS (
  SELECT v.*, vp.place AS violation_place, CAST(v.violation_date AS DATE) AS date_r,
    row_number() OVER (PARTITION BY CAST(v.violation_date AS DATE) ORDER BY v.page_id, v.item) - 1 AS n
  FROM violation_typed v LEFT JOIN violation_place vp USING (row_id)
  WHERE v.violation_date >= TIMESTAMP '2023-01-01 00:00:00'
),
datatable AS (
  SELECT c.CRASH_RECORD_ID, c.crash_ts AS CRASH_DATE, CAST(c.POSTED_SPEED_LIMIT AS BIGINT) AS POSTED_SPEED_LIMIT,
    coalesce(c.TRAFFIC_CONTROL_DEVICE, '') AS TRAFFIC_CONTROL_DEVICE,
    coalesce(c.DEVICE_CONDITION, '') AS DEVICE_CONDITION,
    coalesce(c.WEATHER_CONDITION, '') AS WEATHER_CONDITION,
    coalesce(c.LIGHTING_CONDITION, '') AS LIGHTING_CONDITION,
    coalesce(c.FIRST_CRASH_TYPE, '') AS FIRST_CRASH_TYPE,
    coalesce(c.TRAFFICWAY_TYPE, '') AS TRAFFICWAY_TYPE,
    coalesce(c.ALIGNMENT, '') AS ALIGNMENT,
    coalesce(c.ROADWAY_SURFACE_COND, '') AS ROADWAY_SURFACE_COND,
    coalesce(c.ROAD_DEFECT, '') AS ROAD_DEFECT,
    coalesce(c.CRASH_TYPE, '') AS CRASH_TYPE,
    coalesce(c.HIT_AND_RUN_I, '') AS HIT_AND_RUN_I,
    coalesce(c.DAMAGE, '') AS DAMAGE,
    coalesce(c.PRIM_CONTRIBUTORY_CAUSE, '') AS PRIM_CONTRIBUTORY_CAUSE,
    coalesce(c.SEC_CONTRIBUTORY_CAUSE, '') AS SEC_CONTRIBUTORY_CAUSE,
    coalesce(c.MOST_SEVERE_INJURY, '') AS MOST_SEVERE_INJURY,
    c.inj AS INJURIES_TOTAL, c.hr AS CRASH_HOUR, c.dow AS CRASH_DAY_OF_WEEK, c.mon AS CRASH_MONTH,
    c.lat AS CRASH_LATITUDE, c.lon AS CRASH_LONGITUDE, c.crash_place AS CRASH_PLACE, c.date_r AS DATE_R,
    v.address AS ADDRESS, v.camera_id AS CAMERA_ID, v.violation_date AS VIOLATION_DATE,
    v.vcount AS VIOLATIONS, v.lat AS VIOLATION_LATITUDE, v.lon AS VIOLATION_LONGITUDE,
    v.violation_place AS VIOLATION_PLACE
  FROM crash_side c LEFT JOIN violation_side v ON c.date_r = v.date_r AND c.n = v.n
)
"""


def with_datatable(select: str) -> str:
    """A statement over the published table, with the shared expressions in front."""
    return DATATABLE_CTES + select


TAG_CRASH_AREAS_SQL = with_datatable("""
SELECT c.src_pos, c.lon AS longitude, c.lat AS latitude, p.place AS CRASH_PLACE
FROM crash_typed c LEFT JOIN crash_place p USING (src_pos)
""")

TAG_VIOLATION_AREAS_SQL = with_datatable("""
SELECT v.row_id, v.lon AS longitude, v.lat AS latitude, p.place AS VIOLATION_PLACE
FROM violation_typed v LEFT JOIN violation_place p USING (row_id)
""")

CLEAN_CRASH_FIELDS_SQL = with_datatable("""
SELECT src_pos, inj AS INJURIES_TOTAL, hr AS CRASH_HOUR, dow AS CRASH_DAY_OF_WEEK, mon AS CRASH_MONTH,
       lat AS LATITUDE, lon AS LONGITUDE
FROM crash_typed
""")

CLEAN_VIOLATION_FIELDS_SQL = with_datatable("""
SELECT row_id, vcount AS VIOLATIONS, lat AS VIOLATION_LATITUDE, lon AS VIOLATION_LONGITUDE
FROM violation_typed
""")

LAND_VIOLATION_ROWS_SQL = with_datatable("""
SELECT row_id, page_id, item, guid, meta1, created_at, meta2, updated_at, meta3, meta4, address, camera_id,
       violation_date, violations, x_coordinate, y_coordinate, latitude, longitude, location
FROM landed_violations
""")

LOAD_COMMUNITY_AREAS_SQL = """
SELECT area_pos, community,
       CAST(len(geometry) AS INTEGER) AS parts,
       CAST(list_sum(list_transform(geometry, lambda p: len(p) - 1)) AS INTEGER) AS holes,
       CAST(list_sum(list_transform(flatten(geometry), lambda r: len(r))) AS INTEGER) AS vertices,
       list_bool_and(list_transform(flatten(geometry), lambda r: len(r) >= 4 AND r[1] = r[-1])) AS closed
FROM community_areas
"""

PAIR_CRASHES_WITH_VIOLATIONS_SQL = with_datatable("""
SELECT c.src_pos, c.date_r AS DATE_R, CAST(c.n AS INTEGER) AS pair_no, v.row_id
FROM crash_side c LEFT JOIN violation_side v ON c.date_r = v.date_r AND c.n = v.n
""")

PAIR_FULL_OUTER_SQL = with_datatable("""
SELECT coalesce(c.date_r, v.date_r) AS DATE_R, CAST(coalesce(c.n, v.n) AS INTEGER) AS pair_no,
       c.src_pos, v.row_id
FROM crash_side c FULL OUTER JOIN violation_side v ON c.date_r = v.date_r AND c.n = v.n
""")

DAILY_PAIRING_SUMMARY_SQL = with_datatable("""
SELECT DATE_R, crashes, violation_rows, least(crashes, violation_rows) AS paired,
       crashes - least(crashes, violation_rows) AS unpaired_crashes,
       violation_rows - least(crashes, violation_rows) AS unpaired_violations
FROM (
  SELECT coalesce(c.d, v.d) AS DATE_R, coalesce(c.n, 0) AS crashes, coalesce(v.n, 0) AS violation_rows
  FROM (SELECT date_r AS d, COUNT(*) AS n FROM crash_side GROUP BY 1) c
  FULL OUTER JOIN (SELECT date_r AS d, COUNT(*) AS n FROM violation_side GROUP BY 1) v ON c.d = v.d
)
""")

PUBLISH_DATATABLE_SQL = with_datatable("SELECT * FROM datatable")

TOP_CRASH_PLACES_SQL = with_datatable("""
SELECT CRASH_PLACE AS place, COUNT(*) AS total_crashes FROM datatable
WHERE CRASH_PLACE IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
""")

TOP_VIOLATION_PLACES_SQL = with_datatable("""
SELECT VIOLATION_PLACE AS place, COUNT(*) AS total_violations FROM datatable
WHERE VIOLATION_PLACE IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
""")

TOP_VIOLATION_PLACES_WEIGHTED_SQL = with_datatable("""
SELECT VIOLATION_PLACE AS place, CAST(SUM(VIOLATIONS) AS BIGINT) AS total_violations FROM datatable
WHERE VIOLATION_PLACE IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
""")

CRASHES_BY_WEEKDAY_SQL = with_datatable("""
SELECT dayname(CRASH_DATE) AS weekday, CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no,
       COUNT(*) AS total_crashes
FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2
""")

PADDED_WEEKDAY_LABELS_SQL = with_datatable("""
SELECT rpad(dayname(CRASH_DATE), 9, ' ') AS weekday, CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no,
       COUNT(*) AS total_crashes
FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2
""")

VIOLATIONS_BY_WEEKDAY_SQL = with_datatable("""
SELECT dayname(VIOLATION_DATE) AS weekday, CAST(isodow(VIOLATION_DATE) AS INTEGER) AS weekday_no,
       COUNT(*) AS total_violations
FROM datatable WHERE VIOLATION_DATE IS NOT NULL GROUP BY 1, 2
""")

_HOTSPOTS = """
SELECT ROAD_DEFECT, CRASH_PLACE, total_crashes FROM (
  SELECT ROAD_DEFECT, CRASH_PLACE, COUNT(*) AS total_crashes,
         RANK() OVER (PARTITION BY ROAD_DEFECT ORDER BY COUNT(*) DESC) AS rk
  FROM datatable WHERE ROAD_DEFECT IN ('RUT', 'HOLES', 'WORN SURFACE')
  GROUP BY 1, 2
) WHERE rk <= 5
"""

ROAD_DEFECT_HOTSPOTS_SQL = with_datatable(_HOTSPOTS)

_LABELS = f"""
SELECT CAST(row_number() OVER (ORDER BY s) - 1 AS BIGINT) AS position, label FROM (
  SELECT label, MIN(s) AS s FROM (
    SELECT ROAD_DEFECT AS label, rn AS s FROM ordered
    UNION ALL
    SELECT CRASH_PLACE AS label, 1000000000 + rn AS s FROM ordered
  ) GROUP BY label
)
"""

_ORDERED = f"""
SELECT *, row_number() OVER (ORDER BY ROAD_DEFECT, total_crashes DESC, CRASH_PLACE NULLS LAST) - 1 AS rn
FROM ({_HOTSPOTS})
"""

DEFECT_PLACE_LABELS_SQL = with_datatable(f"""
SELECT * FROM (WITH ordered AS ({_ORDERED}) {_LABELS})
""")

DEFECT_PLACE_FLOW_LINKS_SQL = with_datatable(f"""
SELECT * FROM (
  WITH ordered AS ({_ORDERED}), labels AS ({_LABELS})
  SELECT s.position AS source_id, o.ROAD_DEFECT AS source, t.position AS target_id, o.CRASH_PLACE AS target,
         CAST(o.total_crashes AS BIGINT) AS value
  FROM ordered o
  JOIN labels s ON s.label IS NOT DISTINCT FROM o.ROAD_DEFECT
  JOIN labels t ON t.label IS NOT DISTINCT FROM o.CRASH_PLACE
)
""")

_WEATHER = """
SELECT WEATHER_CONDITION, CRASH_PLACE, COUNT(*) AS total_crashes FROM datatable
WHERE WEATHER_CONDITION IN ('RAIN', 'SNOW') AND CRASH_PLACE IS NOT NULL GROUP BY 1, 2
"""

WEATHER_CRASHES_BY_PLACE_SQL = with_datatable(_WEATHER)

WEATHER_PLACE_HIERARCHY_SQL = with_datatable(f"""
SELECT WEATHER_CONDITION, CRASH_PLACE, 2 AS level, total_crashes AS value,
       CAST(total_crashes AS DOUBLE) AS weighted_value
FROM ({_WEATHER})
UNION ALL
SELECT WEATHER_CONDITION, NULL, 1, CAST(SUM(total_crashes) AS BIGINT),
       SUM(CAST(total_crashes AS DOUBLE) * total_crashes) / SUM(total_crashes)
FROM ({_WEATHER}) GROUP BY 1
""")

_UNCONTROLLED = """
SELECT CRASH_PLACE, COUNT(*) AS total_crashes FROM datatable
WHERE TRAFFIC_CONTROL_DEVICE = 'NO CONTROLS' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""

UNCONTROLLED_CRASH_PLACES_SQL = with_datatable(_UNCONTROLLED)

UNCONTROLLED_PLACE_SHARES_SQL = with_datatable(f"""
SELECT CRASH_PLACE, total_crashes, 100.0 * total_crashes / SUM(total_crashes) OVER () AS percent
FROM ({_UNCONTROLLED})
""")

UNCONTROLLED_COUNT_RANGE_SQL = with_datatable(f"""
SELECT MIN(total_crashes) AS low, MAX(total_crashes) AS high FROM ({_UNCONTROLLED})
""")

_SPEED = """
SELECT dayname(CRASH_DATE) AS weekday, CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no,
       AVG(POSTED_SPEED_LIMIT) AS avg_speed_limit
FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2
"""

SPEED_LIMIT_BY_WEEKDAY_SQL = with_datatable(_SPEED)

SPEED_LIMIT_AXIS_RANGE_SQL = with_datatable(f"""
SELECT MIN(avg_speed_limit) - 5 AS low, MAX(avg_speed_limit) + 5 AS high FROM ({_SPEED})
""")

WEEKDAY_SHARES_SQL = with_datatable("""
SELECT series, weekday, weekday_no, total, 100.0 * total / SUM(total) OVER (PARTITION BY series) AS percent
FROM (
  SELECT 'crashes' AS series, dayname(CRASH_DATE) AS weekday, CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no,
         COUNT(*) AS total FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'violations', dayname(VIOLATION_DATE), CAST(isodow(VIOLATION_DATE) AS INTEGER), COUNT(*)
  FROM datatable WHERE VIOLATION_DATE IS NOT NULL GROUP BY 2, 3
)
""")

WEEKDAY_CRASH_VIOLATION_COMPARE_SQL = with_datatable("""
SELECT coalesce(c.weekday, v.weekday) AS weekday, coalesce(c.weekday_no, v.weekday_no) AS weekday_no,
       coalesce(c.n, 0) AS total_crashes, coalesce(v.n, 0) AS total_violations,
       CASE WHEN coalesce(c.n, 0) = 0 THEN NULL ELSE coalesce(v.n, 0) / c.n END AS violations_per_crash
FROM (SELECT dayname(CRASH_DATE) AS weekday, CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no, COUNT(*) AS n
      FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2) c
FULL OUTER JOIN
     (SELECT dayname(VIOLATION_DATE) AS weekday, CAST(isodow(VIOLATION_DATE) AS INTEGER) AS weekday_no, COUNT(*) AS n
      FROM datatable WHERE VIOLATION_DATE IS NOT NULL GROUP BY 1, 2) v
ON c.weekday = v.weekday
""")

MONTHLY_AREA_CRASH_TREND_SQL = with_datatable("""
SELECT CRASH_PLACE, month, crashes,
       CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN crashes - lag(crashes) OVER w END AS change
FROM (SELECT CRASH_PLACE, CAST(date_trunc('month', CRASH_DATE) AS DATE) AS month, COUNT(*) AS crashes
      FROM datatable WHERE CRASH_PLACE IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY CRASH_PLACE ORDER BY month)
""")

HIT_AND_RUN_SHARE_BY_AREA_SQL = with_datatable("""
SELECT CRASH_PLACE, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE HIT_AND_RUN_I = 'Y') AS hit_and_run,
       COUNT(*) FILTER (WHERE HIT_AND_RUN_I = 'Y') / COUNT(*) AS share
FROM datatable GROUP BY 1
""")

HOURLY_CRASH_PROFILE_SQL = with_datatable("""
SELECT CAST(isodow(CRASH_DATE) AS INTEGER) AS weekday_no, CAST(hour(CRASH_DATE) AS INTEGER) AS hour,
       COUNT(*) AS crashes
FROM datatable WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2
""")

CRASH_SEVERITY_MIX_SQL = with_datatable("""
SELECT MOST_SEVERE_INJURY, CRASH_TYPE, COUNT(*) AS crashes, CAST(SUM(INJURIES_TOTAL) AS BIGINT) AS injuries
FROM datatable GROUP BY 1, 2
""")

INJURY_RATE_BY_CONDITIONS_SQL = with_datatable("""
SELECT WEATHER_CONDITION, LIGHTING_CONDITION, COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE INJURIES_TOTAL > 0) AS injury_crashes,
       COUNT(*) FILTER (WHERE INJURIES_TOTAL > 0) / COUNT(*) AS injury_rate
FROM datatable GROUP BY 1, 2
""")

AREAS_WITHOUT_CRASHES_SQL = with_datatable("""
SELECT area_pos, community FROM community_areas
WHERE community NOT IN (SELECT CRASH_PLACE FROM datatable WHERE CRASH_PLACE IS NOT NULL)
""")

RECONCILE_LANDING_COUNTS_SQL = with_datatable("""
SELECT 'traffic_crashes' AS name, (SELECT COUNT(*) FROM crash_reports) AS source_rows,
       (SELECT COUNT(*) FROM crash_reports) AS stored_rows, 0 AS difference
UNION ALL
SELECT 'violations', (SELECT COUNT(*) FROM candidates), (SELECT COUNT(*) FROM landed_violations),
       (SELECT COUNT(*) FROM candidates) - (SELECT COUNT(*) FROM landed_violations)
""")

CRASH_DATE_BOUNDS_SQL = with_datatable("""
SELECT * FROM (
  (SELECT 'crashes' AS feed, 'oldest' AS which, CRASH_RECORD_ID AS record_id, crash_ts AS ts
   FROM crash_typed WHERE crash_ts >= TIMESTAMP '2023-01-01' ORDER BY crash_ts, src_pos LIMIT 1)
  UNION ALL
  (SELECT 'crashes', 'newest', CRASH_RECORD_ID, crash_ts
   FROM crash_typed WHERE crash_ts >= TIMESTAMP '2023-01-01' ORDER BY crash_ts DESC, src_pos LIMIT 1)
  UNION ALL
  (SELECT 'violations', 'oldest', row_id, violation_date
   FROM landed_violations WHERE violation_date >= TIMESTAMP '2023-01-01' ORDER BY violation_date, page_id, item LIMIT 1)
  UNION ALL
  (SELECT 'violations', 'newest', row_id, violation_date
   FROM landed_violations WHERE violation_date >= TIMESTAMP '2023-01-01'
   ORDER BY violation_date DESC, page_id, item LIMIT 1)
)
""")

CAMERA_DAY_TOTALS_SQL = with_datatable("""
SELECT camera_id, CAST(violation_date AS DATE) AS violation_day, COUNT(*) AS rows,
       CAST(SUM(vcount) AS BIGINT) AS violations
FROM violation_typed GROUP BY 1, 2
""")

TOP_VIOLATION_CAMERAS_SQL = with_datatable("""
SELECT CAST(row_number() OVER (ORDER BY violations DESC, camera_id) AS INTEGER) AS rank, * FROM (
  SELECT camera_id, CAST(SUM(vcount) AS BIGINT) AS violations, COUNT(DISTINCT CAST(violation_date AS DATE)) AS days
  FROM violation_typed WHERE violation_date >= TIMESTAMP '2023-01-01' AND camera_id IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
)
""")

VIOLATIONS_BY_WEEKDAY_ALL_ROWS_SQL = with_datatable("""
SELECT dayname(violation_date) AS weekday, CAST(isodow(violation_date) AS INTEGER) AS weekday_no,
       COUNT(*) AS total_rows, CAST(SUM(vcount) AS BIGINT) AS total_violations
FROM violation_typed WHERE violation_date >= TIMESTAMP '2023-01-01' GROUP BY 1, 2
""")

DUPLICATE_CAMERA_DAYS_SQL = with_datatable("""
SELECT camera_id, CAST(violation_date AS DATE) AS violation_day,
       list(row_id ORDER BY row_id) AS row_ids, list(violations ORDER BY row_id) AS counts
FROM landed_violations WHERE camera_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
""")

TOP_CRASH_STREETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crashes DESC, street) AS INTEGER) AS rank, street, crashes FROM (
  SELECT upper(trim(coalesce(STREET_NAME, ''))) AS street, COUNT(DISTINCT CRASH_RECORD_ID) AS crashes
  FROM crash_reports WHERE upper(trim(coalesce(STREET_NAME, ''))) <> ''
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
)
"""

LAND_CRASHES_UNIQUE_SQL = with_datatable("""
SELECT CRASH_RECORD_ID, src_pos, crash_ts AS CRASH_DATE FROM crash_typed
QUALIFY row_number() OVER (PARTITION BY CRASH_RECORD_ID ORDER BY src_pos) = 1
""")

UPSERT_CRASHES_LATEST_SQL = with_datatable("""
SELECT CRASH_RECORD_ID, src_pos, crash_ts AS CRASH_DATE, CAST(POSTED_SPEED_LIMIT AS BIGINT) AS POSTED_SPEED_LIMIT,
       coalesce(INJURIES_TOTAL, '') AS INJURIES_TOTAL, coalesce(DAMAGE, '') AS DAMAGE,
       coalesce(REPORT_TYPE, '') AS REPORT_TYPE,
       COUNT(*) OVER (PARTITION BY CRASH_RECORD_ID) AS versions
FROM crash_typed
QUALIFY row_number() OVER (PARTITION BY CRASH_RECORD_ID ORDER BY src_pos DESC) = 1
""")

UPSERT_VIOLATIONS_LATEST_SQL = with_datatable("""
SELECT row_id, page_id, item, camera_id, violation_date, violations, address,
       COUNT(*) OVER (PARTITION BY row_id) AS versions
FROM named WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY page_id DESC, item DESC) = 1
""")

LATE_CRASH_LINES_SQL = with_datatable("""
SELECT src_pos, CRASH_RECORD_ID, crash_ts AS CRASH_DATE, high_mark,
       CAST(floor(epoch(high_mark - crash_ts) / 86400) AS BIGINT) AS days_late
FROM (
  SELECT src_pos, CRASH_RECORD_ID, crash_ts,
         MAX(crash_ts) OVER (ORDER BY src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM crash_typed
) WHERE high_mark > crash_ts + INTERVAL 7 DAY
""")

LATE_VIOLATION_ROWS_SQL = with_datatable("""
SELECT row_id, page_id, camera_id, violation_date, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       CAST(floor(epoch(CAST(fetched_at AS TIMESTAMP) - violation_date) / 86400) AS BIGINT) AS days_late
FROM landed_violations WHERE CAST(fetched_at AS TIMESTAMP) > violation_date + INTERVAL 7 DAY
""")

QUARANTINE_DUPLICATE_VIOLATIONS_SQL = with_datatable("""
SELECT n.page_id, n.item, n.row_id, k.page_id AS kept_page_id, k.item AS kept_item,
  (n.row_id IS NOT DISTINCT FROM k.row_id AND n.guid IS NOT DISTINCT FROM k.guid
   AND n.meta1 IS NOT DISTINCT FROM k.meta1 AND n.created_at IS NOT DISTINCT FROM k.created_at
   AND n.meta2 IS NOT DISTINCT FROM k.meta2 AND n.updated_at IS NOT DISTINCT FROM k.updated_at
   AND n.meta3 IS NOT DISTINCT FROM k.meta3 AND n.meta4 IS NOT DISTINCT FROM k.meta4
   AND n.address IS NOT DISTINCT FROM k.address AND n.camera_id IS NOT DISTINCT FROM k.camera_id
   AND n.violation_date IS NOT DISTINCT FROM k.violation_date AND n.violations IS NOT DISTINCT FROM k.violations
   AND n.x_coordinate IS NOT DISTINCT FROM k.x_coordinate AND n.y_coordinate IS NOT DISTINCT FROM k.y_coordinate
   AND n.latitude IS NOT DISTINCT FROM k.latitude AND n.longitude IS NOT DISTINCT FROM k.longitude
   AND n.location IS NOT DISTINCT FROM k.location) AS same_as_kept
FROM named n JOIN landed_violations k ON n.row_id = k.row_id
WHERE NOT (n.page_id = k.page_id AND n.item = k.item)
UNION ALL
SELECT page_id, item, row_id, NULL, NULL, NULL FROM named WHERE row_id IS NULL
""")

COORDINATE_QUALITY_SQL = with_datatable("""
SELECT 'crashes' AS feed, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE c.lon = 0 OR c.lat = 0) AS zero_coordinate_rows,
       COUNT(p.place) AS tagged_rows,
       COUNT(*) FILTER (WHERE c.lon <> 0 AND c.lat <> 0 AND p.place IS NULL) AS outside_rows
FROM crash_typed c LEFT JOIN crash_place p USING (src_pos)
UNION ALL
SELECT 'violations', COUNT(*), COUNT(*) FILTER (WHERE v.lon = 0 OR v.lat = 0), COUNT(p.place),
       COUNT(*) FILTER (WHERE v.lon <> 0 AND v.lat <> 0 AND p.place IS NULL)
FROM violation_typed v LEFT JOIN violation_place p USING (row_id)
""")

AREA_CRASH_VIOLATION_BALANCE_SQL = with_datatable("""
SELECT coalesce(c.place, v.place) AS place, coalesce(c.crashes, 0) AS crashes,
       coalesce(v.camera_rows, 0) AS camera_rows, coalesce(v.violations, 0) AS violations
FROM (SELECT CRASH_PLACE AS place, COUNT(*) AS crashes FROM datatable GROUP BY 1) c
FULL OUTER JOIN (
  SELECT p.place, COUNT(*) AS camera_rows, CAST(SUM(t.vcount) AS BIGINT) AS violations
  FROM violation_typed t LEFT JOIN violation_place p USING (row_id)
  WHERE t.violation_date >= TIMESTAMP '2023-01-01' GROUP BY 1
) v ON c.place IS NOT DISTINCT FROM v.place
""")

CRASHES_IN_DATE_RANGE_SQL = with_datatable("""
SELECT CAST(crash_ts AS DATE) AS crash_day, COUNT(*) AS lines, COUNT(DISTINCT CRASH_RECORD_ID) AS crashes
FROM crash_typed WHERE crash_ts >= TIMESTAMP '2024-01-01' AND crash_ts < TIMESTAMP '2024-04-01'
GROUP BY 1
""")

NORMALIZE_CRASH_LABELS_SQL = """
SELECT column_name, raw_label,
       upper(trim(regexp_replace(raw_label, '\\s+', ' ', 'g'))) AS canonical, COUNT(*) AS lines
FROM (
  SELECT 'WEATHER_CONDITION' AS column_name, coalesce(WEATHER_CONDITION, '') AS raw_label FROM crash_reports
  UNION ALL SELECT 'ROAD_DEFECT', coalesce(ROAD_DEFECT, '') FROM crash_reports
  UNION ALL SELECT 'TRAFFIC_CONTROL_DEVICE', coalesce(TRAFFIC_CONTROL_DEVICE, '') FROM crash_reports
  UNION ALL SELECT 'LIGHTING_CONDITION', coalesce(LIGHTING_CONDITION, '') FROM crash_reports
  UNION ALL SELECT 'ROADWAY_SURFACE_COND', coalesce(ROADWAY_SURFACE_COND, '') FROM crash_reports
) GROUP BY 1, 2
"""

SURPLUS_VIOLATION_ROWS_SQL = with_datatable("""
SELECT v.row_id, v.date_r AS DATE_R, CAST(v.n AS INTEGER) AS pair_no, v.camera_id, v.vcount AS violations
FROM violation_side v
WHERE NOT EXISTS (SELECT 1 FROM crash_side c WHERE c.date_r = v.date_r AND c.n = v.n)
""")

AREA_MONTHLY_CRASHES_AND_VIOLATIONS_SQL = with_datatable("""
SELECT coalesce(c.place, v.place) AS place, coalesce(c.month, v.month) AS month,
       coalesce(c.crashes, 0) AS crashes, coalesce(v.camera_rows, 0) AS camera_rows,
       coalesce(v.violations, 0) AS violations
FROM (SELECT CRASH_PLACE AS place, CAST(date_trunc('month', CRASH_DATE) AS DATE) AS month, COUNT(*) AS crashes
      FROM datatable GROUP BY 1, 2) c
FULL OUTER JOIN (
  SELECT p.place, CAST(date_trunc('month', t.violation_date) AS DATE) AS month, COUNT(*) AS camera_rows,
         CAST(SUM(t.vcount) AS BIGINT) AS violations
  FROM violation_typed t LEFT JOIN violation_place p USING (row_id)
  WHERE t.violation_date >= TIMESTAMP '2023-01-01' GROUP BY 1, 2
) v ON c.place IS NOT DISTINCT FROM v.place AND c.month = v.month
""")

AREA_VIOLATION_ROWS_UNPAIRED_SHARE_SQL = with_datatable("""
SELECT v.violation_place AS VIOLATION_PLACE, count(*) AS camera_rows, count(*) - count(c.src_pos) AS unpaired_rows,
  (count(*) - count(c.src_pos)) / count(*) AS unpaired_share
FROM violation_side v LEFT JOIN crash_side c ON c.date_r = v.date_r AND c.n = v.n GROUP BY 1
""")

CRASH_STREET_AREA_HOTSPOTS_SQL = with_datatable(r"""
SELECT crash_place AS CRASH_PLACE, street, crashes, row_number() OVER (PARTITION BY crash_place ORDER BY crashes DESC, street) AS rank
FROM (
  SELECT crash_place, upper(regexp_replace(STREET_NAME, '^\s+|\s+$', '', 'g')) AS street, count(DISTINCT CRASH_RECORD_ID) AS crashes
  FROM crash_side WHERE crash_place IS NOT NULL GROUP BY 1, 2)
WHERE street <> '' QUALIFY rank <= 5
""")

AREA_CRASH_VIOLATION_CORRELATION_SQL = with_datatable("""
, pairs AS (
  SELECT crash_place AS place, date_trunc('month', date_r) AS m, 1 AS c, 0 AS v FROM crash_side
  UNION ALL SELECT violation_place, date_trunc('month', date_r), 0, vcount FROM violation_side),
months AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', (SELECT max(m) FROM pairs), INTERVAL 1 MONTH)) AS m),
monthly AS (
  SELECT p.place, m.m, coalesce(sum(c), 0) AS c, coalesce(sum(v), 0) AS v
  FROM (SELECT DISTINCT place FROM pairs WHERE place IS NOT NULL) p CROSS JOIN months m
  LEFT JOIN pairs q ON q.place = p.place AND q.m = m.m GROUP BY 1, 2)
SELECT place, count(*) AS months, CAST(sum(c) AS BIGINT) AS crashes, CAST(sum(v) AS BIGINT) AS violations,
  CASE WHEN min(c) < max(c) AND min(v) < max(v) THEN corr(c, v) END AS correlation
FROM monthly GROUP BY place
""")

CAMERA_REPORTING_UPTIME_SQL = with_datatable("""
, days AS (SELECT DISTINCT camera_id, CAST(violation_date AS DATE) AS day FROM landed_violations WHERE camera_id IS NOT NULL),
gaps AS (SELECT *, lead(day) OVER (PARTITION BY camera_id ORDER BY day) - day - 1 AS gap FROM days),
longest AS (SELECT * FROM gaps WHERE gap > 0 QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY gap DESC, day) = 1)
SELECT d.camera_id, min(d.day) AS first_day, max(d.day) AS last_day, count(*) AS active_days,
  max(d.day) - min(d.day) + 1 - count(*) AS silent_days, coalesce(any_value(l.gap), 0) AS longest_gap_days,
  any_value(l.day) + 1 AS longest_gap_start
FROM days d LEFT JOIN longest l USING (camera_id) GROUP BY d.camera_id
""")

_METRES = """2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(v.lat - c.lat) / 2), 2)
  + cos(radians(c.lat)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - c.lon) / 2), 2))))"""

NEAREST_CAMERA_TO_CRASH_SQL = with_datatable(f"""
, cameras AS (SELECT DISTINCT camera_id, lon, lat FROM violation_typed WHERE camera_id IS NOT NULL AND lon <> 0 AND lat <> 0),
ranked AS (
  SELECT c.src_pos, v.camera_id, {_METRES} AS metres FROM crash_side c CROSS JOIN cameras v WHERE c.lon <> 0 AND c.lat <> 0
  QUALIFY row_number() OVER (PARTITION BY c.src_pos ORDER BY metres, v.camera_id) = 1)
SELECT c.src_pos, r.camera_id, r.metres AS distance_m FROM crash_side c LEFT JOIN ranked r USING (src_pos)
""")

CAMERA_BEFORE_AFTER_CRASHES_SQL = with_datatable(f"""
, cameras AS (SELECT DISTINCT camera_id, lon, lat FROM violation_typed WHERE camera_id IS NOT NULL AND lon <> 0 AND lat <> 0),
firsts AS (
  SELECT camera_id, CAST(min(violation_date) AS DATE) AS first_day FROM landed_violations
  WHERE camera_id IN (SELECT camera_id FROM cameras) GROUP BY 1),
near AS (
  SELECT v.camera_id, c.CRASH_RECORD_ID AS id, CAST(c.crash_ts AS DATE) - f.first_day AS late
  FROM crash_typed c JOIN cameras v ON c.lon <> 0 AND c.lat <> 0 AND {_METRES} <= 500 JOIN firsts f USING (camera_id))
SELECT f.camera_id, f.first_day, f.first_day - (SELECT CAST(min(violation_date) AS DATE) FROM landed_violations) AS days_into_feed,
  count(DISTINCT n.id) FILTER (n.late BETWEEN -180 AND -1) AS crashes_before,
  count(DISTINCT n.id) FILTER (n.late BETWEEN 0 AND 179) AS crashes_after
FROM firsts f LEFT JOIN near n USING (camera_id) GROUP BY f.camera_id, f.first_day
""")

CRASH_NUMBER_CONTRADICTIONS_SQL = with_datatable(r"""
, classes AS (
  SELECT src_pos, CAST(sum(CASE WHEN regexp_full_match(coalesce(t, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN trunc(TRY_CAST(t AS DOUBLE)) ELSE 0 END) AS BIGINT) AS injured
  FROM (SELECT src_pos, unnest([INJURIES_FATAL, INJURIES_INCAPACITATING, INJURIES_NON_INCAPACITATING,
                                INJURIES_REPORTED_NOT_EVIDENT]) AS t FROM crash_reports) GROUP BY 1),
judged AS (
  SELECT src_pos, 'CRASH_HOUR' AS field, CRASH_HOUR AS delivered, hr AS cleaned, hour(crash_ts) AS expected FROM crash_typed
  UNION ALL SELECT src_pos, 'CRASH_DAY_OF_WEEK', CRASH_DAY_OF_WEEK, dow, dayofweek(crash_ts) + 1 FROM crash_typed
  UNION ALL SELECT src_pos, 'CRASH_MONTH', CRASH_MONTH, mon, month(crash_ts) FROM crash_typed
  UNION ALL SELECT src_pos, 'INJURIES_TOTAL', INJURIES_TOTAL, inj, injured FROM crash_typed JOIN classes USING (src_pos))
SELECT * FROM judged WHERE cleaned <> expected
""")

PROFILE_CRASH_COLUMNS_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (src_pos)) FROM (SELECT src_pos, coalesce(COLUMNS(* EXCLUDE (src_pos)), '') FROM crash_reports))
  ON COLUMNS(*) INTO NAME column_name VALUE v),
counted AS (SELECT column_name, v, count(*) AS n, regexp_matches(v, '\S') AS found FROM cells GROUP BY 1, 2)
SELECT 'crashes' AS feed, column_name, CAST(sum(n) AS BIGINT) AS total_rows,
  CAST(coalesce(sum(n) FILTER (NOT found), 0) AS BIGINT) AS missing_rows, count(*) FILTER (found) AS distinct_values,
  first(v ORDER BY n DESC, v) FILTER (found) AS top_value, coalesce(max(n) FILTER (found), 0) AS top_rows
FROM counted GROUP BY column_name
"""
