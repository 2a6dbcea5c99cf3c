"""Reference SQL (DuckDB dialect) stating what the loading queries return."""

LOAD_MONTH_WINDOW = """
    SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2022-02-01'
      AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'"""

BULK_MONTHLY_BACKFILL = """
    SELECT 'yellow' AS service_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           count(*) AS row_count
    FROM yellow_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
      AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'
    GROUP BY ALL
    UNION ALL
    SELECT 'green', CAST(lpep_pickup_datetime AS DATE), count(*)
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2022-01-01'
      AND lpep_pickup_datetime < TIMESTAMP '2024-01-01'
    GROUP BY ALL"""

LAND_RAW_BY_MONTH = """
    SELECT 'yellow' AS taxi_type, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS row_count
    FROM yellow_trips GROUP BY ALL
    UNION ALL
    SELECT 'green', CAST(year(lpep_pickup_datetime) AS INTEGER),
           CAST(month(lpep_pickup_datetime) AS INTEGER), count(*)
    FROM green_trips GROUP BY ALL"""

EXPORT_TRIPS_JDBC = "SELECT * FROM yellow_trips"

_INTEGERS = ["VendorID", "passenger_count", "PULocationID", "DOLocationID", "payment_type"]
_DOUBLES = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


def _v(name: str) -> str:
    return f"nullif(vals[list_position(names, '{name}')], '')"


def _two(a: str, b: str) -> str:
    return f"coalesce({_v(a)}, {_v(b)})"


def _int(v: str) -> str:
    return f"CASE WHEN TRY_CAST({v} AS DECIMAL(38,10)) = floor(TRY_CAST({v} AS DECIMAL(38,10))) " \
           f"THEN CAST(TRY_CAST({v} AS DECIMAL(38,10)) AS BIGINT) END"


def _int_bad(v: str) -> str:
    return f"({v} IS NOT NULL AND {_int(v)} IS NULL)"


def _ts(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') " \
           f"THEN TRY_CAST({v} AS TIMESTAMP) END"


_PICKUP = _two("tpep_pickup_datetime", "lpep_pickup_datetime")
_DROPOFF = _two("tpep_dropoff_datetime", "lpep_dropoff_datetime")
_BAD = " OR ".join(
    [_int_bad(_v(n)) for n in _INTEGERS]
    + [f"({_v(n)} IS NOT NULL AND TRY_CAST({_v(n)} AS DOUBLE) IS NULL)" for n in _DOUBLES]
    + [f"({_PICKUP} IS NOT NULL AND {_ts(_PICKUP)} IS NULL)",
       f"({_DROPOFF} IS NOT NULL AND {_ts(_DROPOFF)} IS NULL)"])

PARSE_TRIP_CSV = f"""
    WITH h AS (SELECT file_name, rtrim(line) AS header,
                      string_split(rtrim(line), ',') AS names
               FROM csv_lines WHERE line_number = 1),
    b AS (SELECT c.file_name, c.line_number, h.names,
                 list_transform(string_split(rtrim(c.line), ','),
                                lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS vals
          FROM csv_lines c JOIN h ON c.file_name = h.file_name
          WHERE c.line_number > 1 AND rtrim(c.line) <> '' AND rtrim(c.line) <> h.header)
    SELECT file_name, line_number, {_int(_v('VendorID'))} AS VendorID,
           {_ts(_PICKUP)} AS pickup_datetime, {_ts(_DROPOFF)} AS dropoff_datetime,
           {_int(_v('passenger_count'))} AS passenger_count,
           TRY_CAST({_v('trip_distance')} AS DOUBLE) AS trip_distance,
           {_int(_v('PULocationID'))} AS PULocationID, {_int(_v('DOLocationID'))} AS DOLocationID,
           {_int(_v('payment_type'))} AS payment_type,
           TRY_CAST({_v('fare_amount')} AS DOUBLE) AS fare_amount,
           TRY_CAST({_v('tip_amount')} AS DOUBLE) AS tip_amount,
           TRY_CAST({_v('total_amount')} AS DOUBLE) AS total_amount
    FROM b
    WHERE len(vals) = len(names) AND NOT ({_BAD})"""

FIRST_AVAILABLE_FILES = """
    SELECT taxi_type, period, chunk,
           arg_min(file_id, mirror_rank) FILTER (WHERE http_status = 200 AND parse_ok) AS file_id,
           min(mirror_rank) FILTER (WHERE http_status = 200 AND parse_ok) AS mirror_rank,
           arg_min(file_format, mirror_rank) FILTER (WHERE http_status = 200 AND parse_ok) AS file_format,
           arg_min(uri, mirror_rank) FILTER (WHERE http_status = 200 AND parse_ok) AS uri,
           CASE WHEN count(*) FILTER (WHERE http_status = 200 AND parse_ok) > 0
                THEN 'loaded' ELSE 'missing' END AS status
    FROM trip_files GROUP BY ALL"""

FETCH_MANIFEST = """
    WITH months AS (SELECT strftime(m, '%Y-%m') AS period
                    FROM generate_series(DATE '2021-11-01', DATE '2024-02-01', INTERVAL 1 MONTH) t(m)),
    wanted AS (
        SELECT s.taxi_type, period, m.mirror_rank, m.file_format,
               m.folder || CASE m.mirror_rank WHEN 1 THEN s.taxi_type || '/' ELSE '' END
                   || s.taxi_type || '_tripdata_' || period || m.suffix AS uri
        FROM months, (VALUES ('yellow'), ('green')) s(taxi_type),
             (VALUES (1, 'csv_gz', 'https://releases.mirror-one.example/trip-data/', '.csv.gz'),
                     (2, 'csv', 'https://bucket.mirror-two.example/trip+data/', '.csv'),
                     (3, 'parquet', 'https://cdn.mirror-three.example/trip-data/', '.parquet')
             ) m(mirror_rank, file_format, folder, suffix))
    SELECT *, uri IN (SELECT uri FROM trip_files) AS listed,
           uri IN (SELECT uri FROM trip_files WHERE http_status = 200 AND parse_ok) AS fetched
    FROM wanted"""
