"""Plain-SQL statements of what several jobs return, for checking them with another engine.

Each constant is standalone SQL over the tables registered as views under their
own names (``bucket_lines``, ``wx_store``, ``stats_store``, ``crop_store``,
``lookup_requests``, ``arrivals``). The SQL uses only widely supported syntax
(DuckDB dialect for regular expressions and string splitting).
"""

# Parsed station-file lines, one row per distinct line, with reject reasons.
STATION_LINES = r"""
WITH src AS (
  SELECT DISTINCT file_id, file_path, modified_at, line_no, line
  FROM bucket_lines
  WHERE starts_with(file_path, 'wx_data/') AND ends_with(file_path, '.txt')
), sp AS (
  SELECT *,
         regexp_extract(file_path, '[^/]*$') AS fname,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                      chr(9)) AS parts
  FROM src
), f AS (
  SELECT file_id, file_path, modified_at, line_no, line,
         left(fname, length(fname) - 4) AS station_id,
         len(parts) AS n,
         trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3, trim(parts[4]) AS f4
  FROM sp
), t AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, '[0-9]{8}') THEN CAST(try_strptime(f1, '%Y%m%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f2 AS DOUBLE) END AS v2,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f3 AS DOUBLE) END AS v3,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f4 AS DOUBLE) END AS v4
  FROM f
), r AS (
  SELECT *,
         CASE WHEN length(station_id) = 0 OR length(station_id) > 30 THEN 'bad_station'
              WHEN n <> 4 THEN 'field_count'
              WHEN d IS NULL THEN 'bad_date'
              WHEN v2 IS NULL OR v3 IS NULL OR v4 IS NULL THEN 'bad_number' END AS reject_reason
  FROM t
)
SELECT file_id, file_path, modified_at, line_no, line, station_id,
       CASE WHEN reject_reason IS NULL THEN d END AS date,
       CASE WHEN reject_reason IS NULL THEN v2 END AS max_temp,
       CASE WHEN reject_reason IS NULL THEN v3 END AS min_temp,
       CASE WHEN reject_reason IS NULL THEN v4 END AS precipitation,
       reject_reason
FROM r
"""


def _with(name: str, body: str) -> str:
    return f"{name} AS ({body})"


SCAN_STATION_FILES = f"""
SELECT file_id, file_path, line_no, station_id, date, max_temp, min_temp, precipitation, reject_reason
FROM ({STATION_LINES}) s
"""

# Rows a load appends: first accepted line per new key; stored keys win.
_APPENDED = f"""
SELECT station_id, date, max_temp, min_temp, precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY modified_at, file_path, line_no) AS rn
  FROM ({STATION_LINES}) s WHERE reject_reason IS NULL
) a
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM wx_store w WHERE w.station_id = a.station_id AND w.date = a.date)
"""

_COMPLETE = """
max_temp IS NOT NULL AND min_temp IS NOT NULL AND precipitation IS NOT NULL
AND NOT isnan(max_temp) AND NOT isnan(min_temp) AND NOT isnan(precipitation)
AND max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999
"""

YEARLY_STATS_LISTWISE = f"""
WITH days AS (
  SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store
  UNION ALL {_APPENDED}
)
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp,
       sum(precipitation) AS total_precipitation
FROM days WHERE {_COMPLETE}
GROUP BY station_id, year(date)
"""

YEARLY_STATS_STORED = f"""
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp,
       sum(precipitation) AS total_precipitation
FROM wx_store WHERE {_COMPLETE}
GROUP BY station_id, year(date)
"""

# Parsed yield-file lines, one row per distinct line, with reject reasons.
YIELD_LINES = r"""
WITH src AS (
  SELECT DISTINCT file_id, file_path, modified_at, line_no, line
  FROM bucket_lines
  WHERE starts_with(file_path, 'yld_data/') AND ends_with(file_path, '.txt')
), sp AS (
  SELECT *, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                         chr(9)) AS parts
  FROM src
), f AS (
  SELECT *, len(parts) AS n, trim(parts[1]) AS f1, trim(parts[2]) AS f2 FROM sp
), t AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, '[0-9]+') AND length(ltrim(f1, '0')) <= 5
                   AND CAST(f1 AS BIGINT) <= 32767 THEN CAST(f1 AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(f2 AS DOUBLE) END AS v
  FROM f
), r AS (
  SELECT *, CASE WHEN n <> 2 THEN 'field_count' WHEN y IS NULL THEN 'bad_year'
                 WHEN v IS NULL THEN 'bad_number' END AS reject_reason
  FROM t
)
SELECT file_id, file_path, modified_at, line_no, line,
       CASE WHEN reject_reason IS NULL THEN y END AS year,
       CASE WHEN reject_reason IS NULL THEN v END AS corn_yield,
       reject_reason
FROM r
"""

SCAN_YIELD_FILE = f"""
SELECT file_id, file_path, line_no, year, corn_yield, reject_reason FROM ({YIELD_LINES}) y
"""

_STATION_SRC = """
SELECT DISTINCT file_id, file_path, modified_at, line_no, line,
       string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                    chr(9)) AS parts
FROM bucket_lines
WHERE starts_with(file_path, 'wx_data/') AND ends_with(file_path, '.txt')
"""

SPLIT_FIELDS = f"""
SELECT file_id, line_no, CAST(len(parts) AS INTEGER) AS field_count,
       parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4
FROM ({_STATION_SRC}) s
"""

CAST_COLUMNS = rf"""
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(trim(parts[1]), '[0-9]{{8}}') THEN CAST(try_strptime(trim(parts[1]), '%Y%m%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(parts[2]) AS DOUBLE) END AS max_temp,
  CASE WHEN regexp_full_match(trim(parts[3]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(parts[3]) AS DOUBLE) END AS min_temp,
  CASE WHEN regexp_full_match(trim(parts[4]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(parts[4]) AS DOUBLE) END AS precipitation
FROM ({_STATION_SRC}) s
"""

PARSE_COMPACT_DATE = rf"""
SELECT file_id, line_no, raw_date,
       CASE WHEN regexp_full_match(raw_date, '[0-9]{{8}}') THEN CAST(try_strptime(raw_date, '%Y%m%d') AS DATE) END AS date
FROM (SELECT file_id, line_no, trim(parts[1], ' ' || chr(13)) AS raw_date FROM ({_STATION_SRC}) s) t
"""

STATION_FROM_PATH = """
SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)\\.txt$', 1) AS station_id
FROM bucket_lines WHERE starts_with(file_path, 'wx_data/') AND ends_with(file_path, '.txt')
"""

STATION_FROM_STEM = """
SELECT DISTINCT file_path, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS station_id
FROM bucket_lines WHERE starts_with(file_path, 'wx_data/') AND ends_with(file_path, '.txt')
"""

CHECK_ROWS = f"""
SELECT file_id, file_path, line_no, line, reject_reason FROM ({STATION_LINES}) s WHERE reject_reason IS NOT NULL
UNION ALL
SELECT file_id, file_path, line_no, line, reject_reason FROM ({YIELD_LINES}) y WHERE reject_reason IS NOT NULL
"""

CHECK_UNIQUE = f"""
SELECT station_id, date, count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM ({STATION_LINES}) s WHERE reject_reason IS NULL
GROUP BY station_id, date HAVING count(*) > 1
"""

DEDUP_KEEP_FIRST = f"""
SELECT station_id, date, file_id, line_no, max_temp, min_temp, precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY modified_at, file_path, line_no) AS rn
  FROM ({STATION_LINES}) s WHERE reject_reason IS NULL) a
WHERE rn = 1
"""

DEDUP_KEEP_LAST = f"""
SELECT station_id, date, file_id, line_no, max_temp, min_temp, precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
  FROM ({STATION_LINES}) s WHERE reject_reason IS NULL) a
WHERE rn = 1
"""

MEAN_YIELD_BY_YEAR = f"""
SELECT year, avg(corn_yield) AS corn_yield, count(*) AS line_count
FROM ({YIELD_LINES}) y WHERE reject_reason IS NULL GROUP BY year
"""

FIND_NEW_ROWS = f"""
SELECT file_id, line_no, station_id, date, max_temp, min_temp, precipitation
FROM ({STATION_LINES}) s
WHERE reject_reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM wx_store w WHERE w.station_id = s.station_id AND w.date = s.date)
"""

MATCH_EXISTING = f"""
SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store w
WHERE EXISTS (SELECT 1 FROM ({STATION_LINES}) s
              WHERE s.reject_reason IS NULL AND s.station_id = w.station_id AND s.date = w.date)
"""

UNION_ALL = f"""
SELECT 'stored' AS source, station_id, date, max_temp, min_temp, precipitation FROM wx_store
UNION ALL
SELECT 'incoming' AS source, station_id, date, max_temp, min_temp, precipitation
FROM ({STATION_LINES}) s WHERE reject_reason IS NULL
"""

SCAN_TABLE = """
SELECT station_id, date, max_temp, min_temp, precipitation, created_timestamp, updated_timestamp FROM wx_store
"""

PROJECT_COLUMNS = "SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store"

DROP_MISSING_ROWS = f"SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store WHERE {_COMPLETE}"

MASK_MISSING_VALUES = """
SELECT station_id, date,
       CASE WHEN max_temp <> -9999 THEN max_temp END AS max_temp_gated,
       CASE WHEN max_temp <> -9999 THEN min_temp END AS min_temp_gated,
       CASE WHEN precipitation <> -9999 THEN precipitation END AS precipitation_gated
FROM wx_store
"""

EXTRACT_YEAR = "SELECT station_id, date, CAST(year(date) AS INTEGER) AS year FROM wx_store"

YEAR_RANGE = """
SELECT CAST(year(min(date)) AS INTEGER) AS first_year, CAST(year(max(date)) AS INTEGER) AS last_year FROM wx_store
"""

ROW_COUNT = """
SELECT 'weather' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM wx_store
UNION ALL SELECT 'weather_stats', count(*), count(*) = 0 FROM stats_store
UNION ALL SELECT 'crop_yield', count(*), count(*) = 0 FROM crop_store
"""

DISTINCT_VALUES = "SELECT DISTINCT station_id FROM wx_store"

COUNT_DISTINCT = "SELECT count(DISTINCT station_id) AS stations, count(DISTINCT year(date)) AS years FROM wx_store"

FILTER_OPTIONAL = """
SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store WHERE station_id = 'USW00009412'
"""

FILTER_STATION_YEAR = """
SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store
WHERE station_id = 'USW00009412' AND date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
"""

GET_BY_KEY = """
SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store
WHERE station_id = 'USW00009412' AND date = DATE '2022-07-01'
"""

SORT_BY_KEY = """
SELECT row_number() OVER (ORDER BY station_id, year, avg_max_temp, avg_min_temp, total_precipitation) AS position,
       station_id, year, avg_max_temp, avg_min_temp, total_precipitation
FROM stats_store
"""

PAGINATE = """
SELECT CAST(row_number() OVER (ORDER BY station_id, date) AS INTEGER) AS position, * FROM (
  SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store
  ORDER BY station_id, date LIMIT 10 OFFSET 990) p
"""

PAGE_METADATA = """
SELECT total, pages, 100 AS page, 99 AS prev_page,
       CAST(CASE WHEN 100 < pages THEN 101 END AS INTEGER) AS next_page,
       CAST(greatest(least(total - 990, 10), 0) AS INTEGER) AS rows_on_page
FROM (SELECT count(*) AS total, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages FROM wx_store) t
"""

STATION_YEAR_GRID = """
SELECT s.station_id, CAST(y.year AS INTEGER) AS year
FROM (SELECT DISTINCT station_id FROM wx_store) s,
     (SELECT range AS year FROM range((SELECT year(min(date)) FROM wx_store),
                                      (SELECT year(max(date)) + 1 FROM wx_store))) y
"""

YEARLY_STATS_DENSE = f"""
WITH g AS ({STATION_YEAR_GRID}),
a AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year,
         avg(CASE WHEN max_temp <> -9999 THEN max_temp END) AS avg_max_temp,
         avg(CASE WHEN max_temp <> -9999 THEN min_temp END) AS avg_min_temp,
         sum(CASE WHEN precipitation <> -9999 THEN precipitation END) AS total_precipitation
  FROM wx_store GROUP BY station_id, year(date))
SELECT g.station_id, g.year, a.avg_max_temp, a.avg_min_temp, a.total_precipitation
FROM g LEFT JOIN a ON g.station_id = a.station_id AND g.year = a.year
"""

FILL_MISSING_YEARS = f"""
WITH g AS ({STATION_YEAR_GRID}), a AS ({YEARLY_STATS_STORED})
SELECT g.station_id, g.year, a.avg_max_temp, a.avg_min_temp, a.total_precipitation
FROM g LEFT JOIN a ON g.station_id = a.station_id AND g.year = a.year
"""

YEARLY_STATS_PER_MEASURE = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
  avg(CASE WHEN max_temp IS NOT NULL AND NOT isnan(max_temp) AND max_temp <> -9999 THEN max_temp END) AS avg_max_temp,
  avg(CASE WHEN min_temp IS NOT NULL AND NOT isnan(min_temp) AND min_temp <> -9999 THEN min_temp END) AS avg_min_temp,
  sum(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -9999
           THEN precipitation END) AS total_precipitation
FROM wx_store GROUP BY station_id, year(date)
"""

YEARLY_STATS_CONVERTED = f"""
SELECT station_id, year, avg_max_temp / 10 AS avg_max_temp_c, avg_min_temp / 10 AS avg_min_temp_c,
       total_precipitation / 100 AS total_precipitation_cm
FROM ({YEARLY_STATS_STORED}) s
"""

ANALYZE_WEATHER = YEARLY_STATS_STORED

NORMALIZE_KEY = """
SELECT request_id, lower(station_id) AS station_key,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year_key
FROM lookup_requests
"""

INSERT_IGNORE = f"""
SELECT station_id, date, max_temp, min_temp, precipitation FROM wx_store
UNION ALL {_APPENDED}
"""

INGEST_WEATHER = _APPENDED

_YIELD_FIRST = f"""
SELECT year, corn_yield FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY modified_at, file_path, line_no) AS rn
  FROM ({YIELD_LINES}) y WHERE reject_reason IS NULL) a
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM crop_store c WHERE c.year = a.year)
"""

INGEST_YIELD = _YIELD_FIRST

INGEST_YIELD_AVERAGED = f"""
SELECT year, avg(corn_yield) AS corn_yield FROM ({YIELD_LINES}) y
WHERE reject_reason IS NULL AND NOT EXISTS (SELECT 1 FROM crop_store c WHERE c.year = y.year)
GROUP BY year
"""

_LAST_LINES = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
  FROM ({STATION_LINES}) s WHERE reject_reason IS NULL) a
WHERE rn = 1
"""

UPSERT_COMPOSITE_KEY = f"""
SELECT coalesce(w.station_id, s.station_id) AS station_id, coalesce(w.date, s.date) AS date,
       CASE WHEN s.station_id IS NOT NULL THEN s.max_temp ELSE w.max_temp END AS max_temp,
       CASE WHEN s.station_id IS NOT NULL THEN s.min_temp ELSE w.min_temp END AS min_temp,
       CASE WHEN w.station_id IS NOT NULL THEN w.precipitation ELSE s.precipitation END AS precipitation
FROM wx_store w FULL OUTER JOIN ({_LAST_LINES}) s ON w.station_id = s.station_id AND w.date = s.date
"""

UPSERT_CHANGES = f"""
SELECT s.station_id, s.date,
       CASE WHEN EXISTS (SELECT 1 FROM wx_store w WHERE w.station_id = s.station_id AND w.date = s.date)
            THEN 'updated' ELSE 'created' END AS action
FROM (SELECT DISTINCT station_id, date FROM ({STATION_LINES}) x WHERE reject_reason IS NULL) s
"""

UPSERT_CASE_INSENSITIVE = f"""
WITH src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(station_id), date
                                 ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
    FROM ({STATION_LINES}) s WHERE reject_reason IS NULL) a
  WHERE rn = 1)
SELECT coalesce(w.station_id, s.station_id) AS station_id, coalesce(w.date, s.date) AS date,
       CASE WHEN s.station_id IS NOT NULL THEN s.max_temp ELSE w.max_temp END AS max_temp,
       CASE WHEN s.station_id IS NOT NULL THEN s.min_temp ELSE w.min_temp END AS min_temp,
       CASE WHEN w.station_id IS NOT NULL THEN w.precipitation ELSE s.precipitation END AS precipitation
FROM wx_store w FULL OUTER JOIN src s ON lower(w.station_id) = lower(s.station_id) AND w.date = s.date
"""

_YIELD_LAST = f"""
SELECT year, corn_yield FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
  FROM ({YIELD_LINES}) y WHERE reject_reason IS NULL) a
WHERE rn = 1
"""

UPSERT = f"""
SELECT coalesce(c.year, s.year) AS year,
       CASE WHEN s.year IS NOT NULL THEN s.corn_yield ELSE c.corn_yield END AS corn_yield,
       CASE WHEN c.year IS NOT NULL AND s.year IS NOT NULL THEN 'updated'
            WHEN s.year IS NOT NULL THEN 'created' END AS action
FROM crop_store c FULL OUTER JOIN ({_YIELD_LAST}) s ON c.year = s.year
"""

_STATS_MERGE = """
SELECT coalesce(t.station_id, f.station_id) AS station_id, coalesce(t.year, f.year) AS year,
       CASE WHEN f.station_id IS NOT NULL THEN f.avg_max_temp ELSE t.avg_max_temp END AS avg_max_temp,
       CASE WHEN f.station_id IS NOT NULL THEN f.avg_min_temp ELSE t.avg_min_temp END AS avg_min_temp,
       CASE WHEN f.station_id IS NOT NULL THEN f.total_precipitation ELSE t.total_precipitation END
         AS total_precipitation
FROM stats_store t FULL OUTER JOIN ({fresh}) f ON t.station_id = f.station_id AND t.year = f.year
"""

UPSERT_STATS = _STATS_MERGE.format(fresh=YEARLY_STATS_STORED)

ANALYZE_WEATHER_LOCAL = _STATS_MERGE.format(fresh=YEARLY_STATS_DENSE)

INCREMENTAL_STATS_MERGE = _STATS_MERGE.format(fresh=f"""
SELECT * FROM ({YEARLY_STATS_LISTWISE}) l
WHERE EXISTS (SELECT 1 FROM ({STATION_LINES}) s
              WHERE s.reject_reason IS NULL AND s.station_id = l.station_id AND year(s.date) = l.year)
""")

WRITE_SINGLE_CSV = YEARLY_STATS_STORED

PUBLISH_ALL = f"""
SELECT 'table' AS sink, * FROM ({YEARLY_STATS_STORED}) a
UNION ALL SELECT 'csv' AS sink, * FROM ({YEARLY_STATS_STORED}) b
"""

REPUBLISH_STATS = f"""
SELECT 'table' AS sink, * FROM ({YEARLY_STATS_LISTWISE}) a
UNION ALL SELECT 'csv' AS sink, * FROM ({YEARLY_STATS_LISTWISE}) b
"""

# Lookup requests: each request's page of its filtered rows, by brute force over every request.
_WEATHER_REQUESTS = """
SELECT request_id,
       CASE WHEN station_id IS NULL OR station_id = '' THEN NULL ELSE station_id END AS st,
       CASE WHEN date IS NULL OR date = '' THEN NULL ELSE date END AS dt,
       coalesce(CASE WHEN regexp_full_match(trim(page), '[+-]?[0-9]+') THEN TRY_CAST(trim(page) AS BIGINT) END, 1) AS p,
       coalesce(CASE WHEN regexp_full_match(trim(per_page), '[+-]?[0-9]+') THEN TRY_CAST(trim(per_page) AS BIGINT) END, 10) AS n
FROM lookup_requests WHERE endpoint = '/api/weather'
"""

LIST_WEATHER = f"""
WITH r AS ({_WEATHER_REQUESTS}),
m AS (
  SELECT r.request_id, r.p, r.n, w.station_id, w.date, w.max_temp, w.min_temp, w.precipitation,
         row_number() OVER (PARTITION BY r.request_id ORDER BY w.station_id, w.date) AS k
  FROM r JOIN wx_store w
    ON (r.st IS NULL OR w.station_id = r.st) AND (r.dt IS NULL OR strftime(w.date, '%Y-%m-%d') = r.dt)
  WHERE r.p >= 1 AND r.n >= 1)
SELECT request_id, CAST(k - (p - 1) * n AS INTEGER) AS position, station_id, date, max_temp, min_temp, precipitation
FROM m WHERE k > (p - 1) * n AND k <= p * n
"""

_STATS_REQUESTS = """
SELECT request_id,
       CASE WHEN station_id IS NULL OR station_id = '' THEN NULL ELSE station_id END AS st,
       year IS NOT NULL AND year <> '' AS has_year,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS yr,
       coalesce(CASE WHEN regexp_full_match(trim(page), '[+-]?[0-9]+') THEN TRY_CAST(trim(page) AS BIGINT) END, 1) AS p
FROM lookup_requests WHERE endpoint = '{endpoint}'
"""

LIST_STATS = f"""
WITH r AS ({_STATS_REQUESTS.format(endpoint='/api/weather/stats')}),
m AS (
  SELECT r.request_id, r.p, s.station_id, s.year, s.avg_max_temp, s.avg_min_temp, s.total_precipitation,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.station_id, s.year) AS k
  FROM r JOIN stats_store s
    ON (r.st IS NULL OR s.station_id = r.st) AND (NOT r.has_year OR s.year = r.yr)
  WHERE r.p >= 1)
SELECT request_id, CAST(k - (p - 1) * 10 AS INTEGER) AS position, station_id, year,
       avg_max_temp, avg_min_temp, total_precipitation
FROM m WHERE k > (p - 1) * 10 AND k <= p * 10
"""

LIST_YIELD = f"""
WITH r AS ({_STATS_REQUESTS.format(endpoint='/api/yield/')}),
m AS (
  SELECT r.request_id, r.p, c.year, c.corn_yield,
         row_number() OVER (PARTITION BY r.request_id ORDER BY c.year) AS k
  FROM r JOIN crop_store c ON (NOT r.has_year OR c.year = r.yr)
  WHERE r.p >= 1)
SELECT request_id, CAST(k - (p - 1) * 50 AS INTEGER) AS position, year, corn_yield
FROM m WHERE k > (p - 1) * 50 AND k <= p * 50
"""

ROUTE_BY_PREFIX = """
SELECT file_id, object_path,
       CASE WHEN starts_with(object_path, 'wx_data/') THEN 'weather'
            WHEN starts_with(object_path, 'yld_data/') THEN 'yield' ELSE 'skip' END AS target,
       first_event_time,
       starts_with(object_path, 'wx_data/') AS refresh_stats
FROM (SELECT file_id, min(url_decode(replace(object_key, '+', ' '))) AS object_path,
             min(event_time) AS first_event_time
      FROM arrivals WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY file_id) a
"""

# Ordered 100-row batches of distinct accepted lines; the replay's closed form per key.
UPSERT_IN_BATCHES = f"""
WITH s AS (
  SELECT *, (row_number() OVER (ORDER BY modified_at, file_path, line_no) - 1) // 100 AS b,
         row_number() OVER (ORDER BY modified_at, file_path, line_no) AS q
  FROM ({STATION_LINES}) x WHERE reject_reason IS NULL),
k AS (SELECT station_id, date, min(b) AS b0, max(q) AS qlast FROM s GROUP BY station_id, date),
f AS (
  SELECT k.station_id, k.date,
         (SELECT s.max_temp FROM s WHERE s.station_id = k.station_id AND s.date = k.date AND s.q = k.qlast) AS max_temp,
         (SELECT s.min_temp FROM s WHERE s.station_id = k.station_id AND s.date = k.date AND s.q = k.qlast) AS min_temp,
         (SELECT arg_max(s.precipitation, s.q) FROM s
           WHERE s.station_id = k.station_id AND s.date = k.date AND s.b = k.b0) AS precipitation
  FROM k)
SELECT coalesce(w.station_id, f.station_id) AS station_id, coalesce(w.date, f.date) AS date,
       CASE WHEN f.station_id IS NOT NULL THEN f.max_temp ELSE w.max_temp END AS max_temp,
       CASE WHEN f.station_id IS NOT NULL THEN f.min_temp ELSE w.min_temp END AS min_temp,
       CASE WHEN w.station_id IS NOT NULL THEN w.precipitation ELSE f.precipitation END AS precipitation
FROM wx_store w FULL OUTER JOIN f ON w.station_id = f.station_id AND w.date = f.date
"""

# Last accepted line per key replaces all three stored measures.
UPSERT_COMPOSITE_KEY_ALL_MEASURES = f"""
SELECT coalesce(w.station_id, s.station_id) AS station_id, coalesce(w.date, s.date) AS date,
       CASE WHEN s.station_id IS NOT NULL THEN s.max_temp ELSE w.max_temp END AS max_temp,
       CASE WHEN s.station_id IS NOT NULL THEN s.min_temp ELSE w.min_temp END AS min_temp,
       CASE WHEN s.station_id IS NOT NULL THEN s.precipitation ELSE w.precipitation END AS precipitation
FROM wx_store w FULL OUTER JOIN ({_LAST_LINES}) s ON w.station_id = s.station_id AND w.date = s.date
"""

MISSING_VALUE_REPORT = """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE max_temp IS NULL OR isnan(max_temp) OR max_temp = -9999) AS missing_max_temp,
       count(*) FILTER (WHERE min_temp IS NULL OR isnan(min_temp) OR min_temp = -9999) AS missing_min_temp,
       count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation) OR precipitation = -9999)
         AS missing_precipitation,
       count(*) FILTER (WHERE max_temp <> -9999 AND min_temp <> -9999 AND precipitation <> -9999
                          AND NOT isnan(max_temp) AND NOT isnan(min_temp) AND NOT isnan(precipitation))
         AS complete_days,
       complete_days / count(*) AS complete_share
FROM wx_store GROUP BY station_id, year(date)
"""

STATION_COVERAGE = """
WITH d AS (SELECT DISTINCT station_id, date FROM wx_store),
g AS (SELECT station_id, date,
             date_diff('day', date, lead(date) OVER (PARTITION BY station_id ORDER BY date)) - 1 AS gap
      FROM d)
SELECT station_id, min(date) AS first_day, max(date) AS last_day, count(*) AS days_present,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS days_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY station_id
"""
