"""Shared DuckDB CTEs and SQL fragments used to build the queries' reference statements."""

FIXES_CTE = """
fixes AS (
    SELECT *, lat_cell BETWEEN 34200 AND 34290 AND lon_cell BETWEEN 108910 AND 109000 AS in_grid,
           (lat_cell::BIGINT - 34200) * 90 + lon_cell - 108910 AS sector,
           lat_cell || ':' || lon_cell AS cell, lat_zone || ':' || lon_zone AS zone,
           row_number() OVER (PARTITION BY order_id ORDER BY ts, lat, lon) AS fix_no
    FROM (
        SELECT *, trunc(lat * 1000)::INT AS lat_cell, trunc(lon * 1000)::INT AS lon_cell,
               trunc(lat * 100)::INT AS lat_zone, trunc(lon * 100)::INT AS lon_zone
        FROM {source}
        WHERE order_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180)),
steps AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
           lag(cell) OVER w AS prev_cell, lag(zone) OVER w AS prev_zone, lag(sector) OVER w AS prev_sector,
           lag(in_grid) OVER w AS prev_in_grid, lead(fix_no) OVER w IS NULL AS is_last
    FROM fixes WINDOW w AS (PARTITION BY order_id ORDER BY fix_no)),
path AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fix_no) - 1 AS pos FROM steps WHERE cell <> prev_cell),
trips AS (
    SELECT *, CASE WHEN lot % 100 < 70 THEN 'train' WHEN lot % 100 < 90 THEN 'validation' ELSE 'holdout' END AS split
    FROM (
        SELECT order_id, count(*) AS n_fixes, count(*) FILTER (cell <> prev_cell) AS path_length,
               min(ts) AS first_ts, arg_min(lat, fix_no) AS first_lat, arg_min(lon, fix_no) AS first_lon,
               max(ts) AS last_ts, arg_max(lat, fix_no) AS last_lat, arg_max(lon, fix_no) AS last_lon,
               arg_max(cell, fix_no) AS last_cell, arg_max(zone, fix_no) AS last_zone,
               ('0x' || left(md5('6:' || order_id), 8))::BIGINT AS lot
        FROM steps GROUP BY order_id)),
long_trips AS (SELECT * FROM trips WHERE path_length >= 50),
distribution AS (
    SELECT path_length, count(order_id) AS n_trips
    FROM (SELECT unnest(range(coalesce(max(path_length), 0) + 1)) AS path_length FROM trips)
    LEFT JOIN trips USING (path_length) GROUP BY path_length)"""

CSV_FIXES_CTE = r"""
csv_fields AS (
    SELECT file_id, regexp_extract(
        raw_line,
        '^("(?:[^"]|"")+"|[^",][^,]*),("\d{1,10}"|\d{1,10}),("-?\d+(?:\.\d+)?"|-?\d+(?:\.\d+)?),'
        || '("-?\d+(?:\.\d+)?"|-?\d+(?:\.\d+)?),(?:"(?:[^"]|"")*"|[^",][^,]*)?$',
        ['id', 'seconds', 'lat', 'lon']) AS field
    FROM fix_csv_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)),
csv_fixes AS (
    SELECT * FROM (
        SELECT file_id, if(field.id LIKE '"%', replace(field.id[2:-2], '""', '"'), field.id) AS order_id,
               make_timestamp(try_cast(trim(field.seconds, '"') AS BIGINT) * 1000000) AS ts,
               try_cast(trim(field.lat, '"') AS DOUBLE) AS lat, try_cast(trim(field.lon, '"') AS DOUBLE) AS lon
        FROM csv_fields)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180)"""

COUNT_HISTOGRAM_SQL = """
SELECT bin::INT AS bin, low + (bin - 1) * (high - low) / 30 AS bin_low, low + bin * (high - low) / 30 AS bin_high,
       (SELECT count(*) FROM distribution
        WHERE bin = if(high = low, 1, least(30, 1 + 30 * (n_trips - low) // (high - low)))) AS n_lengths
FROM (SELECT unnest(range(1, 31)) AS bin, min(n_trips) AS low, max(n_trips) AS high FROM distribution)"""

TRIPS_AS_TEXT_SQL = """
SELECT order_id, n_fixes, path_length, coalesce(cells, '') AS path_text, last_lat AS label_lat, last_lon AS label_lon
FROM trips
LEFT JOIN (SELECT order_id, string_agg(cell, ',' ORDER BY pos) AS cells FROM path GROUP BY order_id) USING (order_id)"""

WITH_TRIPS = f"WITH RECURSIVE {FIXES_CTE.format(source='gps_fixes')}"
WITH_DISTINCT_TRIPS = f"WITH {FIXES_CTE.format(source='(SELECT DISTINCT order_id, ts, lat, lon FROM gps_fixes)')}"
WITH_CSV_TRIPS = f"WITH {CSV_FIXES_CTE}, {FIXES_CTE.format(source='csv_fixes')}"


def great_circle_distance_sql(start: str, end: str) -> str:
    """Return SQL for the great-circle distance in metres from `<start>lat`, `<start>lon` to `<end>lat`, `<end>lon`."""
    return (
        f"2 * 6371000 * asin(sqrt(pow(sin(radians({end}lat - {start}lat) / 2), 2) + cos(radians({start}lat))"
        f" * cos(radians({end}lat)) * pow(sin(radians({end}lon - {start}lon) / 2), 2)))"
    )
