"""Reference SQL (DuckDB dialect) that states what the batch jobs return.

Each constant is a complete query over the views ``fixes_train`` and
``fixes_test`` and is compared with the Spark job of the same name in the
tests.  The SQL spells out the definitions directly, one driver window at a
time, with no attention to scale.  Upload order is the row order of each
table (``row_number() OVER ()`` over a single-file scan).
"""

from __future__ import annotations

# Both populations with NaN read as NULL and upload order as seq.
_FIXES = """
fx AS (
  SELECT 'train' AS split, TERMINALNO, TIME, TRIP_ID,
         CASE WHEN NOT isnan(LONGITUDE) THEN LONGITUDE END AS LONGITUDE,
         CASE WHEN NOT isnan(LATITUDE) THEN LATITUDE END AS LATITUDE,
         CASE WHEN NOT isnan(DIRECTION) THEN DIRECTION END AS DIRECTION,
         CASE WHEN NOT isnan(HEIGHT) THEN HEIGHT END AS HEIGHT,
         CASE WHEN NOT isnan(SPEED) THEN SPEED END AS SPEED,
         CALLSTATE,
         CASE WHEN NOT isnan(Y) THEN Y END AS Y,
         row_number() OVER () AS seq
  FROM fixes_train
  UNION ALL
  SELECT 'test', TERMINALNO, TIME, TRIP_ID,
         CASE WHEN NOT isnan(LONGITUDE) THEN LONGITUDE END,
         CASE WHEN NOT isnan(LATITUDE) THEN LATITUDE END,
         CASE WHEN NOT isnan(DIRECTION) THEN DIRECTION END,
         CASE WHEN NOT isnan(HEIGHT) THEN HEIGHT END,
         CASE WHEN NOT isnan(SPEED) THEN SPEED END,
         CALLSTATE, CAST(NULL AS DOUBLE), row_number() OVER ()
  FROM fixes_test
)"""

# First row per driver and TIME in upload order.
_DEDUP = """
dd AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY split, TERMINALNO, TIME ORDER BY seq) AS rk
    FROM fx) WHERE rk = 1
)"""

# Seconds since the driver's previous de-duplicated row, 0 on the first.
_GAPS = """
gp AS (
  SELECT *, coalesce(TIME - lag(TIME) OVER (PARTITION BY split, TERMINALNO ORDER BY TIME, seq), 0)
            AS gap
  FROM dd
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_FIX_COLS = "TERMINALNO, TIME, TRIP_ID, LONGITUDE, LATITUDE, DIRECTION, HEIGHT, SPEED, CALLSTATE, Y"

UNION_POPULATIONS_SQL = _with(_FIXES) + f"SELECT split, {_FIX_COLS} FROM fx"

DEDUP_FIXES_SQL = _with(_FIXES, _DEDUP) + f"SELECT split, {_FIX_COLS} FROM dd"

FIRST_FIX_PER_DRIVER_SQL = _with(_FIXES) + f"""
SELECT split, {_FIX_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY split, TERMINALNO ORDER BY seq) AS rk FROM fx)
WHERE rk = 1"""

OFFSET_TEST_IDS_SQL = """
SELECT DISTINCT TERMINALNO, TERMINALNO + (SELECT max(TERMINALNO) + 10 FROM fixes_train) AS shifted_id
FROM fixes_test"""

VALIDATE_FIXES_SQL = _with(_FIXES) + """
SELECT * FROM (
  SELECT split, TERMINALNO, TIME, TRIP_ID, LONGITUDE, LATITUDE,
         CASE WHEN LONGITUDE IS NULL OR LATITUDE IS NULL THEN 'missing_position'
              WHEN LONGITUDE < -180 OR LONGITUDE > 180 OR LATITUDE < -90 OR LATITUDE > 90
                THEN 'out_of_range'
              WHEN LONGITUDE = 0 AND LATITUDE = 0 THEN 'zero_position' END AS reason
  FROM fx) WHERE reason IS NOT NULL"""

SHARED_DRIVER_IDS_SQL = """
SELECT a.TERMINALNO, a.n AS train_fixes, b.n AS test_fixes
FROM (SELECT TERMINALNO, count(*) AS n FROM fixes_train GROUP BY 1) a
JOIN (SELECT TERMINALNO, count(*) AS n FROM fixes_test GROUP BY 1) b USING (TERMINALNO)"""

DRIVER_LABELS_SQL = """
SELECT TERMINALNO, Y, CASE WHEN Y <= 0 THEN 1e-5 ELSE Y END AS y_floored
FROM (SELECT DISTINCT TERMINALNO, Y FROM fixes_train)"""

TRIP_MAX_SQL = _with(_FIXES, _DEDUP) + \
    "SELECT split, TERMINALNO, max(TRIP_ID) AS trip_max FROM dd GROUP BY split, TERMINALNO"


def _distinct_stats(prefix: str, column: str, zero_fill: bool, stats: tuple[str, ...]) -> str:
    value = "coalesce(v, 0)" if zero_fill else "v"
    exprs = {
        "max": f"max({value}) AS {prefix}_max",
        "min": f"min({value}) AS {prefix}_min",
        "mean": f"avg({value}) AS {prefix}_mean",
        "median": f"quantile_cont({value}, 0.5) AS {prefix}_50",
        "std": f"stddev_samp({value}) AS {prefix}_std",
    }
    return _with(_FIXES) + f"""
SELECT split, TERMINALNO, {", ".join(exprs[s] for s in stats)}
FROM (SELECT DISTINCT split, TERMINALNO, {column} AS v FROM fx)
GROUP BY split, TERMINALNO"""


LONGITUDE_STATS_SQL = _distinct_stats("lon", "LONGITUDE", False, ("max", "min", "median", "std"))
LATITUDE_STATS_SQL = _distinct_stats("lat", "LATITUDE", False, ("max", "min", "median", "std"))
HEIGHT_STATS_SQL = _distinct_stats("heg", "HEIGHT", True, ("max", "min", "mean", "median", "std"))
SPEED_STATS_SQL = _distinct_stats("sp", "SPEED", True, ("max", "mean", "median", "std"))

_ROW_STATS = """
rs AS (
  SELECT split, TERMINALNO,
         max(LONGITUDE) AS lon_max, min(LONGITUDE) AS lon_min,
         max(LATITUDE) AS lat_max, min(LATITUDE) AS lat_min,
         max(HEIGHT) AS heg_max, min(HEIGHT) AS heg_min, avg(HEIGHT) AS heg_mean,
         max(SPEED) AS sp_max, avg(SPEED) AS sp_mean
  FROM fx GROUP BY split, TERMINALNO
)"""

ROW_WEIGHTED_STATS_SQL = _with(_FIXES, _ROW_STATS) + "SELECT * FROM rs"

ACTIVITY_VOLUME_SQL = _with(_FIXES, _ROW_STATS) + """
SELECT split, TERMINALNO, lon_max - lon_min AS lon, lat_max - lat_min AS lat,
       heg_max - heg_min AS heg, (lon_max - lon_min) * (lat_max - lat_min) * (heg_max - heg_min) AS vol
FROM rs"""

CALL_STATE_COUNTS_SQL = _with(_FIXES) + """
SELECT split, TERMINALNO, call0, call1,
       CASE WHEN call0 + call1 > 0 THEN call0 / (call0 + call1) END AS call_ratio_0,
       CASE WHEN call0 + call1 > 0 THEN call1 / (call0 + call1) END AS call_ratio_1
FROM (SELECT split, TERMINALNO, count(*) FILTER (WHERE CALLSTATE = 0) AS call0, count(*) FILTER (WHERE CALLSTATE > 0) AS call1
      FROM fx GROUP BY split, TERMINALNO)"""

_PATH = """
pts AS (
  SELECT split, TERMINALNO, TIME, min(seq) AS seq,
         coalesce(LONGITUDE, 0) AS lon, coalesce(LATITUDE, 0) AS lat
  FROM fx GROUP BY split, TERMINALNO, TIME, LONGITUDE, LATITUDE
),
steps AS (
  SELECT split, TERMINALNO,
         lat - lag(lat) OVER w AS dlat, lon - lag(lon) OVER w AS dlon
  FROM pts WINDOW w AS (PARTITION BY split, TERMINALNO ORDER BY TIME, seq)
),
pl AS (
  SELECT split, TERMINALNO, sum(coalesce(sqrt(dlat * dlat + dlon * dlon), 0)) AS dis
  FROM steps GROUP BY split, TERMINALNO
),
tm AS (SELECT split, TERMINALNO, max(TRIP_ID) AS trip_max FROM dd GROUP BY split, TERMINALNO)"""

PATH_LENGTH_SQL = _with(_FIXES, _DEDUP, _PATH) + """
SELECT split, TERMINALNO, dis, CASE WHEN trip_max <> 0 THEN dis / trip_max END AS avg_dis
FROM pl JOIN tm USING (split, TERMINALNO)"""


def _driving(unit: int, threshold: int) -> str:
    limit = unit * threshold
    return f"""
dt AS (
  SELECT split, TERMINALNO, max(TRIP_ID) AS trip_max,
         sum(CASE WHEN gap >= {limit} THEN 0 ELSE gap END) / {unit}.0 AS dri_time
  FROM gp GROUP BY split, TERMINALNO
)"""


DRIVING_TIME_SQL = _with(_FIXES, _DEDUP, _GAPS, _driving(60, 20)) + """
SELECT split, TERMINALNO, dri_time, CASE WHEN trip_max <> 0 THEN dri_time / trip_max END AS ave_dri_time
FROM dt"""

DRIVING_TIME_V3_SQL = _with(_FIXES, _DEDUP, _GAPS, _driving(1, 20)) + """
SELECT split, TERMINALNO, dri_time, CASE WHEN trip_max <> 0 THEN dri_time / trip_max END AS ave_dri_time
FROM dt"""

TRIP_DURATIONS_SQL = _with(_FIXES, _DEDUP, _GAPS) + """
SELECT split, TERMINALNO, TRIP_ID, sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) / 60.0 AS trip_minutes
FROM gp GROUP BY split, TERMINALNO, TRIP_ID"""

LONGEST_TRIP_SQL = _with(_FIXES, _DEDUP, _GAPS) + """
SELECT split, TERMINALNO, max(t) AS dri_time_trip_max FROM (
  SELECT split, TERMINALNO, TRIP_ID, sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) / 60.0 AS t
  FROM gp GROUP BY split, TERMINALNO, TRIP_ID)
GROUP BY split, TERMINALNO"""

# Local time in Asia/Shanghai: a fixed UTC+8 offset, no daylight saving since 1991.
_LOCAL = "make_timestamp((TIME + 28800) * 1000000)"

CALENDAR_KEYS_SQL = _with(_FIXES) + f"""
SELECT split, TERMINALNO, TIME,
       CAST(strftime({_LOCAL}, '%Y%m%d%H%M') AS BIGINT) AS time_key,
       CAST(strftime({_LOCAL}, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(hour({_LOCAL}) AS INTEGER) AS hour,
       CAST(minute({_LOCAL}) AS INTEGER) AS minute
FROM fx"""

# least(1, NULL) is 1 in DuckDB, so the clamp is a CASE that keeps NULL.
_HAV_TERM = """(pow(sin((radians(LATITUDE) - radians(plat)) / 2), 2)
    + cos(radians(plat)) * cos(radians(LATITUDE))
      * pow(sin((radians(LONGITUDE) - radians(plon)) / 2), 2))"""
_HAVERSINE = f"2 * 6371 * asin(sqrt(CASE WHEN {_HAV_TERM} > 1 THEN 1 ELSE {_HAV_TERM} END))"

_DAILY = f"""
dk AS (SELECT *, CAST(strftime({_LOCAL}, '%Y%m%d') AS INTEGER) AS date_key FROM fx),
dstep AS (
  SELECT split, TERMINALNO, date_key, LONGITUDE, LATITUDE,
         lag(LONGITUDE) OVER w AS plon, lag(LATITUDE) OVER w AS plat
  FROM dk WINDOW w AS (PARTITION BY split, TERMINALNO, date_key ORDER BY TIME, seq)
),
daily AS (
  SELECT split, TERMINALNO, date_key, sum(coalesce({_HAVERSINE}, 0)) AS km
  FROM dstep GROUP BY split, TERMINALNO, date_key
)"""

DAILY_GREAT_CIRCLE_KM_SQL = _with(_FIXES, _DAILY) + "SELECT * FROM daily"

TOTAL_GREAT_CIRCLE_KM_SQL = _with(_FIXES, _DAILY) + """
SELECT split, TERMINALNO, sum(km) AS km, count(*) AS days FROM daily GROUP BY split, TERMINALNO"""

TRIP_SUMMARY_SQL = _with(_FIXES, _DEDUP) + f"""
, tstep AS (
  SELECT *, lag(LONGITUDE) OVER w AS plon, lag(LATITUDE) OVER w AS plat
  FROM dd WINDOW w AS (PARTITION BY split, TERMINALNO, TRIP_ID ORDER BY TIME, seq)
)
SELECT split, TERMINALNO, TRIP_ID, min(TIME) AS start_time, max(TIME) AS end_time,
       count(*) AS fixes, sum(coalesce({_HAVERSINE}, 0)) AS km, max(SPEED) AS max_speed,
       count(*) FILTER (WHERE CALLSTATE > 0) AS phone_fixes
FROM tstep GROUP BY split, TERMINALNO, TRIP_ID"""

DRIVER_DAILY_SUMMARY_SQL = _with(_FIXES, _DEDUP, _GAPS) + f"""
SELECT split, TERMINALNO, CAST(strftime({_LOCAL}, '%Y%m%d') AS INTEGER) AS date_key,
       count(*) AS fixes, count(DISTINCT TRIP_ID) AS trips,
       sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) / 60.0 AS driving_minutes,
       max(SPEED) AS max_speed, count(*) FILTER (WHERE CALLSTATE > 0) AS phone_fixes
FROM gp GROUP BY ALL"""

NIGHT_DRIVING_SHARE_SQL = _with(_FIXES, _DEDUP, _GAPS) + f"""
SELECT split, TERMINALNO, dri_time, night_minutes,
       CASE WHEN dri_time <> 0 THEN night_minutes / dri_time END AS night_share
FROM (
  SELECT split, TERMINALNO,
         sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) / 60.0 AS dri_time,
         sum(CASE WHEN gap < 1200 AND hour({_LOCAL}) BETWEEN 0 AND 5 THEN gap ELSE 0 END) / 60.0
           AS night_minutes
  FROM gp GROUP BY split, TERMINALNO)"""

HOURLY_ACTIVITY_PROFILE_SQL = _with(_FIXES) + f"""
SELECT split, CAST(hour({_LOCAL}) AS INTEGER) AS hour, count(*) AS fixes,
       count(DISTINCT TERMINALNO) AS drivers, avg(SPEED) AS mean_speed,
       CASE WHEN count(*) FILTER (WHERE CALLSTATE >= 0) > 0
            THEN count(*) FILTER (WHERE CALLSTATE > 0) / count(*) FILTER (WHERE CALLSTATE >= 0) END AS phone_share
FROM fx GROUP BY ALL"""

DRIVER_ACTIVITY_SPAN_SQL = _with(_FIXES) + f"""
SELECT split, TERMINALNO, min(TIME) AS first_time, max(TIME) AS last_time, count(*) AS fixes,
       count(DISTINCT strftime({_LOCAL}, '%Y%m%d')) AS active_days,
       count(*) / count(DISTINCT strftime({_LOCAL}, '%Y%m%d')) AS fixes_per_day
FROM fx GROUP BY split, TERMINALNO"""

PHONE_USE_WHILE_MOVING_SQL = _with(_FIXES, _DEDUP) + """
SELECT split, TERMINALNO, moving_fixes, phone_moving,
       CASE WHEN moving_fixes > 0 THEN phone_moving / moving_fixes END AS phone_moving_share
FROM (SELECT split, TERMINALNO, count(*) FILTER (WHERE SPEED > 0) AS moving_fixes,
             count(*) FILTER (WHERE SPEED > 0 AND CALLSTATE > 0) AS phone_moving
      FROM dd GROUP BY split, TERMINALNO)"""

GAP_HISTOGRAM_SQL = _with(_FIXES, _DEDUP) + """
SELECT split, bucket, count(*) AS gaps, CAST(sum(g) AS BIGINT) AS total_seconds FROM (
  SELECT split, g, CASE WHEN g < 20 THEN 'under_20s' WHEN g < 1200 THEN 'under_20min'
                   ELSE 'break' END AS bucket
  FROM (SELECT split, TIME - lag(TIME) OVER (PARTITION BY split, TERMINALNO ORDER BY TIME, seq) AS g
        FROM dd)
  WHERE g IS NOT NULL)
GROUP BY split, bucket"""

# Quality reports read raw values: NaN and NULL are different there.
_RAW = """
raw AS (
  SELECT 'train' AS split, TERMINALNO, TIME, TRIP_ID, LONGITUDE, LATITUDE, DIRECTION, HEIGHT,
         SPEED, CALLSTATE, Y, row_number() OVER () AS seq
  FROM fixes_train
  UNION ALL
  SELECT 'test', TERMINALNO, TIME, TRIP_ID, LONGITUDE, LATITUDE, DIRECTION, HEIGHT, SPEED,
         CALLSTATE, CAST(NULL AS DOUBLE), row_number() OVER ()
  FROM fixes_test
)"""

FIX_QUALITY_REPORT_SQL = _with(_RAW) + f"""
, late AS (
  SELECT split, TIME < max(TIME) OVER (PARTITION BY split, TERMINALNO ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
  FROM raw
)
SELECT r.split, r.rows, r.drivers, r.rows - d.n AS exact_duplicates, r.rows - t.n AS repeated_times,
       l.late_rows, r.missing_height, r.missing_speed, r.missing_position
FROM (SELECT split, count(*) AS rows, count(DISTINCT TERMINALNO) AS drivers,
             count(*) FILTER (WHERE HEIGHT IS NULL OR isnan(HEIGHT)) AS missing_height,
             count(*) FILTER (WHERE SPEED IS NULL OR isnan(SPEED)) AS missing_speed,
             count(*) FILTER (WHERE LONGITUDE IS NULL OR isnan(LONGITUDE) OR LATITUDE IS NULL OR isnan(LATITUDE))
               AS missing_position
      FROM raw GROUP BY split) r
JOIN (SELECT split, count(*) AS n FROM (SELECT DISTINCT split, {_FIX_COLS} FROM raw) GROUP BY split) d
  USING (split)
JOIN (SELECT split, count(*) AS n FROM (SELECT DISTINCT split, TERMINALNO, TIME FROM raw) GROUP BY split) t
  USING (split)
JOIN (SELECT split, count(*) FILTER (WHERE is_late) AS late_rows FROM late GROUP BY split) l USING (split)"""

OUT_OF_ORDER_FIXES_SQL = _with(_FIXES) + """
SELECT split, TERMINALNO, count(*) AS late_rows, max(prior - TIME) AS max_lateness FROM (
  SELECT split, TERMINALNO, TIME,
         max(TIME) OVER (PARTITION BY split, TERMINALNO ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM fx)
WHERE TIME < prior GROUP BY split, TERMINALNO"""

CONFLICTING_TIME_COPIES_SQL = _with(_RAW) + f"""
SELECT split, TERMINALNO, TIME, sum(c) AS rows, count(*) AS distinct_rows,
       count(DISTINCT TRIP_ID) AS trip_ids
FROM (SELECT split, {_FIX_COLS}, count(*) AS c FROM raw GROUP BY ALL)
GROUP BY split, TERMINALNO, TIME HAVING count(*) >= 2"""

SORT_TRAJECTORIES_SQL = _with(_FIXES) + """
SELECT split, TERMINALNO,
       row_number() OVER (PARTITION BY split, TERMINALNO ORDER BY TIME, seq) AS seq,
       TIME, TRIP_ID, LONGITUDE, LATITUDE, DIRECTION, HEIGHT, SPEED, CALLSTATE, Y
FROM fx"""

PREVIEW_ROWS_SQL = _with(_FIXES) + f"""
SELECT CAST(seq AS INTEGER) AS position, {_FIX_COLS} FROM fx WHERE split = 'train' AND seq <= 5"""


def _profile(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        present = f"count({c})"
        if c in ("LONGITUDE", "LATITUDE", "DIRECTION", "HEIGHT", "SPEED", "Y"):
            present = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                     f"{present} AS present FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile("fixes_train", _FIX_COLS.split(", ")) + "\nUNION ALL\n" + \
    _profile("fixes_test", _FIX_COLS.split(", ")[:-1])

APPROX_DAILY_ACTIVE_DRIVERS_SQL = _with(_FIXES) + f"""
SELECT split, CAST(strftime({_LOCAL}, '%Y%m%d') AS INTEGER) AS date_key,
       count(DISTINCT TERMINALNO) AS drivers_approx, count(*) AS fixes
FROM fx GROUP BY ALL"""

# Feature profiles ------------------------------------------------------------

_FINAL_BLOCKS = """
lonv AS (SELECT split, TERMINALNO, max(v) AS lon_max, min(v) AS lon_min,
                quantile_cont(v, 0.5) AS lon_50, stddev_samp(v) AS lon_std
         FROM (SELECT DISTINCT split, TERMINALNO, LONGITUDE AS v FROM fx) GROUP BY ALL),
latv AS (SELECT split, TERMINALNO, max(v) AS lat_max, min(v) AS lat_min,
                quantile_cont(v, 0.5) AS lat_50, stddev_samp(v) AS lat_std
         FROM (SELECT DISTINCT split, TERMINALNO, LATITUDE AS v FROM fx) GROUP BY ALL),
hegv AS (SELECT split, TERMINALNO, max(v) AS heg_max, min(v) AS heg_min, avg(v) AS heg_mean,
                quantile_cont(v, 0.5) AS heg_50, stddev_samp(v) AS heg_std
         FROM (SELECT DISTINCT split, TERMINALNO, HEIGHT AS h FROM fx), LATERAL (SELECT coalesce(h, 0) AS v)
         GROUP BY ALL),
spv AS (SELECT split, TERMINALNO, max(v) AS sp_max, avg(v) AS sp_mean,
               quantile_cont(v, 0.5) AS sp_50, stddev_samp(v) AS sp_std
        FROM (SELECT DISTINCT split, TERMINALNO, SPEED AS s FROM fx), LATERAL (SELECT coalesce(s, 0) AS v)
        GROUP BY ALL)"""


def _scaled(columns: list[str], source: str) -> str:
    exprs = ", ".join(
        f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN "
        f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
        for c in columns)
    return f"SELECT split, TERMINALNO, {exprs} FROM {source}"


_FINAL_COLUMNS = ["trip_max", "lon_max", "lon_min", "lon_50", "lon_std", "lat_max", "lat_min",
                  "lat_50", "lat_std", "heg_max", "heg_min", "heg_mean", "heg_50", "heg_std",
                  "sp_max", "sp_mean", "sp_50", "sp_std", "dis", "avg_dis", "ave_dri_time",
                  "dri_time"]

_FINAL_UNSCALED = """
fu AS (
  SELECT split, TERMINALNO, CAST(dt.trip_max AS DOUBLE) AS trip_max,
         lon_max, lon_min, lon_50, lon_std, lat_max, lat_min, lat_50, lat_std,
         heg_max, heg_min, heg_mean, heg_50, heg_std, sp_max, sp_mean, sp_50, sp_std,
         dis, CASE WHEN dt.trip_max <> 0 THEN dis / dt.trip_max END AS avg_dis,
         CASE WHEN dt.trip_max <> 0 THEN dri_time / dt.trip_max END AS ave_dri_time, dri_time
  FROM dt JOIN lonv USING (split, TERMINALNO) JOIN latv USING (split, TERMINALNO)
       JOIN hegv USING (split, TERMINALNO) JOIN spv USING (split, TERMINALNO)
       JOIN pl USING (split, TERMINALNO)
)"""

_FINAL_CTES = _with(_FIXES, _DEDUP, _GAPS, _driving(60, 20), _PATH, _FINAL_BLOCKS, _FINAL_UNSCALED)

FEATURES_FINAL_SQL = _FINAL_CTES + _scaled(_FINAL_COLUMNS, "fu")

FEATURES_V4_SQL = _FINAL_CTES + _scaled([c for c in _FINAL_COLUMNS if not c.endswith("_std")], "fu")

FEATURE_SCALING_BOUNDS_SQL = _FINAL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min({c}) AS min_value, max({c}) AS max_value, "
    f"min({c}) = max({c}) AS constant FROM fu" for c in _FINAL_COLUMNS)

_V3_COLUMNS = ["trip_max", "lon_max", "lon_min", "lon_50", "lat_max", "lat_min", "lat_50",
               "heg_max", "heg_min", "heg_mean", "heg_50", "sp_max", "sp_mean", "sp_50", "dis",
               "avg_dis", "dri_time", "ave_dri_time", "dri_time_trip_max"]

FEATURES_V3_SQL = _with(_FIXES, _DEDUP, _GAPS, _driving(1, 20), _PATH, _FINAL_BLOCKS) + """
, lt AS (SELECT split, TERMINALNO, max(t) AS dri_time_trip_max FROM (
    SELECT split, TERMINALNO, TRIP_ID, sum(CASE WHEN gap >= 20 THEN 0 ELSE gap END) AS t
    FROM gp GROUP BY ALL) GROUP BY ALL),
v3 AS (
  SELECT split, TERMINALNO, CAST(dt.trip_max AS DOUBLE) AS trip_max,
         lon_max, lon_min, lon_50, lat_max, lat_min, lat_50, heg_max, heg_min, heg_mean, heg_50,
         sp_max, sp_mean, sp_50, dis, CASE WHEN dt.trip_max <> 0 THEN dis / dt.trip_max END AS avg_dis,
         dri_time, CASE WHEN dt.trip_max <> 0 THEN dri_time / dt.trip_max END AS ave_dri_time,
         CAST(dri_time_trip_max AS DOUBLE) AS dri_time_trip_max
  FROM dt JOIN lonv USING (split, TERMINALNO) JOIN latv USING (split, TERMINALNO)
       JOIN hegv USING (split, TERMINALNO) JOIN spv USING (split, TERMINALNO)
       JOIN pl USING (split, TERMINALNO) JOIN lt USING (split, TERMINALNO)
)
""" + _scaled(_V3_COLUMNS, "v3")

_V2_COLUMNS = ["trip_max", "lon_max", "lon_min", "lon", "lat_max", "lat_min", "lat", "heg_max",
               "heg_min", "heg_mean", "heg", "vol", "sp_max", "sp_mean", "dis", "ave_dri_time",
               "dri_time"]

FEATURES_V2_SQL = _with(_FIXES, _DEDUP, _GAPS) + """
, st AS (
  SELECT split, TERMINALNO, CAST(max(TRIP_ID) AS DOUBLE) AS trip_max,
         max(LONGITUDE) AS lon_max, min(LONGITUDE) AS lon_min,
         max(LATITUDE) AS lat_max, min(LATITUDE) AS lat_min,
         max(HEIGHT) AS heg_max, min(HEIGHT) AS heg_min, avg(HEIGHT) AS heg_mean,
         max(SPEED) AS sp_max, avg(SPEED) AS sp_mean,
         sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) / 60.0 AS dri_time
  FROM gp GROUP BY split, TERMINALNO
),
mstep AS (
  SELECT split, TERMINALNO,
         coalesce(LATITUDE - lag(LATITUDE) OVER w, 0) AS dlat,
         coalesce(LONGITUDE - lag(LONGITUDE) OVER w, 0) AS dlon
  FROM dd WINDOW w AS (PARTITION BY split, TERMINALNO ORDER BY floor(TIME / 60), seq)
),
md AS (SELECT split, TERMINALNO, sum(sqrt(dlat * dlat + dlon * dlon)) AS dis FROM mstep GROUP BY ALL),
v2 AS (
  SELECT split, TERMINALNO, trip_max, lon_max, lon_min, lon_max - lon_min AS lon,
         lat_max, lat_min, lat_max - lat_min AS lat, heg_max, heg_min, heg_mean,
         heg_max - heg_min AS heg,
         (lon_max - lon_min) * (lat_max - lat_min) * (heg_max - heg_min) AS vol,
         sp_max, sp_mean, dis, CASE WHEN trip_max <> 0 THEN dri_time / trip_max END AS ave_dri_time,
         dri_time
  FROM st JOIN md USING (split, TERMINALNO)
)
""" + _scaled(_V2_COLUMNS, "v2")

FEATURES_EXPLORE_SQL = _with(_FIXES) + """
SELECT split, TERMINALNO, trip_max, lon_max, lon_min, lon_max - lon_min AS lon,
       lat_max, lat_min, lat_max - lat_min AS lat, heg_max, heg_min, heg_mean,
       heg_max - heg_min AS heg, (lon_max - lon_min) * (lat_max - lat_min) * (heg_max - heg_min) AS vol,
       sp_max, sp_mean,
       CASE WHEN call0 + call1 > 0 THEN call0 / (call0 + call1) END AS call_ratio_0,
       CASE WHEN call0 + call1 > 0 THEN call1 / (call0 + call1) END AS call_ratio_1
FROM (SELECT split, TERMINALNO, max(TRIP_ID) AS trip_max,
             max(LONGITUDE) AS lon_max, min(LONGITUDE) AS lon_min,
             max(LATITUDE) AS lat_max, min(LATITUDE) AS lat_min,
             max(HEIGHT) AS heg_max, min(HEIGHT) AS heg_min, avg(HEIGHT) AS heg_mean,
             max(SPEED) AS sp_max, avg(SPEED) AS sp_mean,
             count(*) FILTER (WHERE CALLSTATE = 0) AS call0, count(*) FILTER (WHERE CALLSTATE > 0) AS call1
      FROM fx GROUP BY split, TERMINALNO)"""

# Labels ------------------------------------------------------------------------

# Box-Cox log-likelihood on a grid of lambdas indexed by integers, then refined.
_LAMBDA = """
lab AS (SELECT TERMINALNO, Y, CASE WHEN Y <= 0 THEN 1e-5 ELSE Y END AS yf
        FROM (SELECT DISTINCT TERMINALNO, Y FROM fixes_train)),
g1 AS (SELECT i / 1000.0 AS lam FROM range(-5000, 5001) t(i)),
ll1 AS (
  SELECT lam, (lam - 1) * sum(ln(yf)) - count(*) / 2.0 * ln(var_pop(
           CASE WHEN lam = 0 THEN ln(yf) ELSE (exp(lam * ln(yf)) - 1) / lam END))
         AS loglik
  FROM g1, lab GROUP BY lam
),
b1 AS (SELECT lam FROM ll1 ORDER BY loglik DESC LIMIT 1),
g2 AS (SELECT b1.lam + i / 1000000.0 AS lam FROM b1, range(-1000, 1001) t(i)),
ll2 AS (
  SELECT lam, count(*) AS n, (lam - 1) * sum(ln(yf)) - count(*) / 2.0 * ln(var_pop(
           CASE WHEN lam = 0 THEN ln(yf) ELSE (exp(lam * ln(yf)) - 1) / lam END))
         AS loglik
  FROM g2, lab GROUP BY lam
),
best AS (SELECT lam, n, loglik FROM ll2 ORDER BY loglik DESC LIMIT 1)"""

BOXCOX_LAMBDA_SQL = "WITH " + _LAMBDA.strip() + \
    "\nSELECT lam AS lambda, n, loglik AS log_likelihood FROM best"

_TRANSFORMED = """
bc AS (
  SELECT TERMINALNO, Y, yf AS y_floored,
         CASE WHEN lam = 0 THEN ln(yf) ELSE (exp(lam * ln(yf)) - 1) / lam END AS y_boxcox
  FROM lab, best
),
tl AS (
  SELECT *, CASE WHEN max(y_boxcox) OVER () > min(y_boxcox) OVER ()
                 THEN (y_boxcox - min(y_boxcox) OVER ()) / (max(y_boxcox) OVER () - min(y_boxcox) OVER ())
            END AS target
  FROM bc
)"""

# DuckDB resolves names case-insensitively, so the transformed label is
# called target until the final projection, where Y and y would clash.
TRANSFORMED_LABELS_SQL = "WITH " + _LAMBDA.strip() + "," + _TRANSFORMED + \
    "SELECT TERMINALNO, Y, y_floored, y_boxcox, target AS y FROM tl"

LABEL_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT TERMINALNO, Y FROM fixes_train)
SELECT count(*) AS label_rows, count(DISTINCT TERMINALNO) AS drivers,
       (SELECT count(*) FROM (SELECT TERMINALNO FROM p GROUP BY 1 HAVING count(*) > 1)) AS revised_drivers,
       count(*) FILTER (WHERE Y <= 0) AS non_positive, min(Y) AS y_min, max(Y) AS y_max, avg(Y) AS y_mean,
       quantile_cont(Y, 0.5) AS y_50
FROM p"""

FEATURE_LABEL_CORRELATION_SQL = _FINAL_CTES.rstrip() + ", " + _LAMBDA.strip() + "," + \
    _TRANSFORMED + ", fs AS (" + _scaled(_FINAL_COLUMNS, "fu") + """),
tt AS (SELECT * FROM tl JOIN fs ON fs.split = 'train' AND fs.TERMINALNO = tl.TERMINALNO)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) FILTER (WHERE target IS NOT NULL) AS pairs, "
    f"CASE WHEN count({c}) FILTER (WHERE target IS NOT NULL) >= 2 THEN corr({c}, target) END AS correlation "
    f"FROM tt" for c in _FINAL_COLUMNS)


# Feature drift: the largest gap between the two populations' shares of values up to v.
FEATURE_DRIFT_SQL = _FINAL_CTES.rstrip() + ", fs AS (" + _scaled(_FINAL_COLUMNS, "fu") + """),
fv AS (
""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, split, round({c}, 9) AS v FROM fs"
                          for c in _FINAL_COLUMNS) + """),
fn AS (SELECT feature, count(v) FILTER (WHERE split = 'train') AS train_drivers,
              count(v) FILTER (WHERE split = 'test') AS test_drivers FROM fv GROUP BY feature),
fd AS (
  SELECT feature, v, sum(count(*) FILTER (WHERE split = 'train')) OVER w AS a,
         sum(count(*) FILTER (WHERE split = 'test')) OVER w AS b
  FROM fv WHERE v IS NOT NULL GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, any_value(train_drivers) AS train_drivers, any_value(test_drivers) AS test_drivers,
       CASE WHEN any_value(train_drivers) > 0 AND any_value(test_drivers) > 0
            THEN max(abs(a / train_drivers - b / test_drivers)) END AS drift
FROM fn LEFT JOIN fd USING (feature) GROUP BY feature"""

SIMILAR_DRIVERS_SQL = _FINAL_CTES.rstrip() + ", fs AS (" + _scaled(_FINAL_COLUMNS, "fu") + """),
ds AS (
  SELECT t.TERMINALNO AS Id, r.TERMINALNO AS similar_id, round(sqrt(
""" + " +\n".join(f"    CASE WHEN t.{c} IS NULL AND r.{c} IS NULL THEN 0 ELSE coalesce((t.{c} - r.{c}) ** 2, 1) END"
                for c in _FINAL_COLUMNS) + """), 9) AS distance
  FROM fs t, fs r WHERE t.split = 'test' AND r.split = 'train'),
ml AS (SELECT TERMINALNO AS similar_id, avg(DISTINCT Y) AS mean_label FROM fx WHERE split = 'train' GROUP BY ALL)
SELECT Id, CAST(row_number() OVER w AS INT) AS place, similar_id, distance, mean_label
FROM ds JOIN ml USING (similar_id)
WINDOW w AS (PARTITION BY Id ORDER BY distance, similar_id) QUALIFY row_number() OVER w <= 5"""

_USABLE = """
us AS (SELECT * FROM dd WHERE LONGITUDE BETWEEN -180 AND 180 AND LATITUDE BETWEEN -90 AND 90
                          AND NOT (LONGITUDE = 0 AND LATITUDE = 0))"""

UNRECORDED_TRAVEL_SQL = _with(_FIXES, _DEDUP, _USABLE) + f"""
, st AS (
  SELECT *, lag(LONGITUDE) OVER w AS plon, lag(LATITUDE) OVER w AS plat,
         TIME - lag(TIME) OVER w AS took
  FROM us WINDOW w AS (PARTITION BY split, TERMINALNO ORDER BY TIME)),
sm AS (SELECT *, 1000 * {_HAVERSINE} AS m FROM st),
tr AS (SELECT split, TERMINALNO, count(*) FILTER (WHERE took >= 1200) AS breaks,
              sum(m) FILTER (WHERE took >= 1200) AS break_metres, sum(m) AS metres
       FROM sm GROUP BY ALL)
SELECT split, TERMINALNO, coalesce(breaks, 0) AS breaks, coalesce(break_metres, 0) AS break_metres,
       coalesce(metres, 0) AS metres,
       CASE WHEN metres > 0 THEN coalesce(break_metres, 0) / metres END AS unrecorded_share
FROM (SELECT DISTINCT split, TERMINALNO FROM fx) LEFT JOIN tr USING (split, TERMINALNO)"""

TERRITORY_RISK_SQL = _with(_FIXES, _DEDUP, _USABLE) + """
, ce AS (SELECT *, CAST(floor(10 * LONGITUDE) AS INTEGER) AS cell_lon,
                CAST(floor(10 * LATITUDE) AS INTEGER) AS cell_lat FROM us WHERE split = 'train')
SELECT cell_lon, cell_lat, fixes, drivers, mean_label
FROM (SELECT cell_lon, cell_lat, count(*) AS fixes, count(DISTINCT TERMINALNO) AS drivers
      FROM ce GROUP BY ALL)
JOIN (SELECT cell_lon, cell_lat, avg(Y) AS mean_label
      FROM (SELECT DISTINCT cell_lon, cell_lat, TERMINALNO, Y FROM ce) GROUP BY ALL)
USING (cell_lon, cell_lat)"""

DRIVERS_MET_SQL = f"""
WITH cf AS (
  SELECT DISTINCT TERMINALNO, TIME, LONGITUDE, LATITUDE FROM fixes_city
  WHERE LONGITUDE BETWEEN -180 AND 180 AND LATITUDE BETWEEN -90 AND 90
    AND NOT (LONGITUDE = 0 AND LATITUDE = 0)),
cp AS (
  SELECT a.TERMINALNO, b.TERMINALNO AS other, a.LONGITUDE, a.LATITUDE,
         b.LONGITUDE AS plon, b.LATITUDE AS plat
  FROM cf a JOIN cf b ON a.TIME BETWEEN b.TIME - 60 AND b.TIME + 60
   AND abs(a.LATITUDE - b.LATITUDE) < 0.001 AND a.TERMINALNO <> b.TERMINALNO)
SELECT TERMINALNO, count(DISTINCT other) AS drivers_met
FROM (SELECT DISTINCT TERMINALNO FROM fixes_city)
LEFT JOIN (SELECT TERMINALNO, other FROM cp WHERE 1000 * {_HAVERSINE} <= 100) USING (TERMINALNO)
GROUP BY TERMINALNO"""


def _filled(column: str) -> str:
    age = f"TIME - last_value(CASE WHEN {column} IS NOT NULL THEN TIME END IGNORE NULLS) OVER w"
    value = f"last_value({column} IGNORE NULLS) OVER w"
    return (f"CASE WHEN {age} <= 300 THEN {value} END AS {column}, "
            f"CASE WHEN {age} <= 300 THEN {age} END AS {column.lower()}_age")


FILLED_READINGS_SQL = _with(_FIXES, _DEDUP) + f"""
SELECT split, TERMINALNO, TIME, {_filled("HEIGHT")}, {_filled("SPEED")}
FROM dd WINDOW w AS (PARTITION BY split, TERMINALNO ORDER BY TIME)"""

RECENT_SPEED_SQL = _with(_FIXES, _DEDUP) + """
SELECT split, TERMINALNO, TIME, count(SPEED) OVER w AS readings, avg(SPEED) OVER w AS mean_speed,
       max(SPEED) OVER w AS max_speed
FROM dd WINDOW w AS (PARTITION BY split, TERMINALNO ORDER BY TIME RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)"""

ACTIVITY_SUBTOTALS_SQL = _with(_FIXES) + f"""
, pe AS (
  SELECT unnest([split, 'all']) AS split, split AS origin, TERMINALNO, t FROM (
    SELECT *, {_LOCAL} AS t FROM fx)),
pp AS (
  SELECT split, origin, TERMINALNO, unnest(['all', strftime(t, '%Y%m'), strftime(t, '%Y%m%d'),
         strftime(t, '%Y%m%d%H')]) AS period FROM pe)
SELECT split, period, count(*) AS fixes, count(DISTINCT (origin, TERMINALNO)) AS drivers
FROM pp GROUP BY split, period"""

LONGEST_TRIPS_PER_DAY_SQL = _with(_FIXES, _DEDUP, _GAPS) + f"""
, lt AS (
  SELECT split, TERMINALNO, TRIP_ID, min(TIME) AS TIME,
         CAST(sum(CASE WHEN gap >= 1200 THEN 0 ELSE gap END) AS BIGINT) AS driven_seconds
  FROM gp GROUP BY split, TERMINALNO, TRIP_ID)
SELECT * FROM (
  SELECT date_key, rank() OVER (PARTITION BY date_key ORDER BY driven_seconds DESC) AS place,
         split, TERMINALNO, TRIP_ID, driven_seconds
  FROM (SELECT *, CAST(strftime({_LOCAL}, '%Y%m%d') AS INTEGER) AS date_key FROM lt)
  WHERE driven_seconds > 0)
WHERE place <= 10"""



def by_name() -> dict[str, str]:
    """Reference SQL keyed by the batch job it states."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
