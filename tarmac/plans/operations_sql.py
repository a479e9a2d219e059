"""DuckDB statements of what the operations queries return."""

PUNCTUALITY_TOTALS = """
SELECT year, op_unique_carrier, origin, count(*) AS flights, count(*) FILTER (cancelled <> 1 AND arr_delay > 0) AS delayed_flights,
  coalesce(avg(arr_delay) FILTER (cancelled <> 1 AND arr_delay > 0), 0.0) AS avg_delay, 100.0::DOUBLE * count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate_pct
FROM flights_raw WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND cancelled IS NOT NULL
GROUP BY GROUPING SETS ((year, op_unique_carrier, origin), (year, op_unique_carrier), (year, origin), (op_unique_carrier, origin), (year), (op_unique_carrier), (origin), ())
HAVING count(*) > 0"""

#: Stays as pairs of an arrival and a departure, with a search for events between them.
_STAYS = """
WITH f AS (SELECT *, (fl_date::DATE - DATE '1970-01-01') * 1440 + (crs_dep_time // 100) * 60 + crs_dep_time % 100 + dep_delay AS d,
    (fl_date::DATE - DATE '1970-01-01') * 1440 + (crs_arr_time // 100) * 60 + crs_arr_time % 100 + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END + arr_delay AS a
  FROM aircraft_flights WHERE cancelled = 0 AND tail_num IS NOT NULL),
come AS (SELECT DISTINCT tail_num, dest AS airport, op_unique_carrier, a FROM f WHERE diverted = 0 AND dest IS NOT NULL AND a IS NOT NULL),
gone AS (SELECT DISTINCT tail_num, origin AS airport, d FROM f WHERE origin IS NOT NULL AND d IS NOT NULL),
event AS (SELECT tail_num, a AS t FROM come UNION SELECT tail_num, d FROM gone),
stay AS (SELECT tail_num, airport, op_unique_carrier, a, d FROM come JOIN gone USING (tail_num, airport)
  WHERE d > a AND NOT EXISTS (SELECT 1 FROM event WHERE event.tail_num = come.tail_num AND t > a AND t < d))"""

TURNAROUND_TIME_REPORT = _STAYS + """
SELECT airport, op_unique_carrier, count(*) AS turnarounds, avg(d - a) AS avg_minutes, median(d - a) AS median_minutes, max(d - a) AS max_minutes
FROM stay WHERE op_unique_carrier IS NOT NULL GROUP BY ALL"""

#: Counts the aircraft at the beginning of every stay and of every day, when the number can be greatest.
AIRCRAFT_ON_GROUND = _STAYS + """,
parked AS (SELECT DISTINCT tail_num, airport, a, d FROM stay),
moment AS (SELECT airport, a AS t FROM parked UNION SELECT airport, unnest(range(floor(a / 1440)::BIGINT + 1, floor((d - 1) / 1440)::BIGINT + 1)) * 1440.0 FROM parked)
SELECT airport, DATE '1970-01-01' + floor(t / 1440)::INT AS day, max(n)::INT AS max_on_ground
FROM (SELECT m.airport, m.t, count(DISTINCT tail_num) AS n FROM moment m JOIN parked p ON p.airport = m.airport AND a <= t AND t < d GROUP BY ALL) GROUP BY ALL"""

DELAY_ORIGINS = """
WITH RECURSIVE f AS (SELECT * FROM aircraft_flights WHERE cancelled = 0 AND tail_num IS NOT NULL AND op_unique_carrier IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tail_num, fl_date, crs_dep_time ORDER BY arr_delay DESC, dep_delay DESC, op_unique_carrier DESC, origin DESC, dest DESC) = 1),
g AS (SELECT *, row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time) AS n FROM f),
h AS (SELECT x.*, coalesce(x.dep_delay > 0 AND y.arr_delay > 0, false) AS held FROM g x LEFT JOIN g y ON y.tail_num = x.tail_num AND y.fl_date = x.fl_date AND y.n = x.n - 1),
trace AS (SELECT tail_num, fl_date, n, n AS at, held, dep_delay FROM h WHERE held
  UNION ALL SELECT t.tail_num, t.fl_date, t.n, h.n, h.held, t.dep_delay FROM trace t JOIN h ON h.tail_num = t.tail_num AND h.fl_date = t.fl_date AND h.n = t.at - 1 WHERE t.held)
SELECT h.fl_date, h.tail_num, h.crs_dep_time, h.op_unique_carrier, h.origin, h.dest, h.arr_delay, count(*) AS held_up_flights, sum(t.dep_delay) AS held_up_minutes
FROM trace t JOIN h ON h.tail_num = t.tail_num AND h.fl_date = t.fl_date AND h.n = t.at WHERE NOT t.held GROUP BY ALL"""

_STATE = """SELECT * FROM flight_deliveries
  WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND fl_date IS NOT NULL AND origin IS NOT NULL AND loaded_at < TIMESTAMPTZ '{} 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY op_unique_carrier, op_carrier_fl_num, fl_date, origin ORDER BY loaded_at DESC, dest DESC NULLS LAST, dep_delay DESC NULLS LAST,
    arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST, cancellation_code DESC NULLS LAST) = 1"""

EXPORT_CHANGES = f"""
WITH o AS ({_STATE.format('2024-07-02')}), n AS ({_STATE.format('2024-08-02')})
SELECT n.fl_date, n.op_unique_carrier, n.op_carrier_fl_num::INT AS op_carrier_fl_num, n.origin, CASE WHEN o.fl_date IS NULL THEN 'added' ELSE 'changed' END AS change,
  n.dest, n.dep_delay, n.arr_delay, n.cancelled, n.cancellation_code, o.dest AS old_dest, o.dep_delay AS old_dep_delay, o.arr_delay AS old_arr_delay, o.cancelled AS old_cancelled,
  o.cancellation_code AS old_cancellation_code
FROM n LEFT JOIN o USING (op_unique_carrier, op_carrier_fl_num, fl_date, origin)
WHERE o.fl_date IS NULL OR (n.dest, n.dep_delay, n.arr_delay, n.cancelled, n.cancellation_code) IS DISTINCT FROM (o.dest, o.dep_delay, o.arr_delay, o.cancelled, o.cancellation_code)"""

REPEATED_DELIVERY_REPORT = """
WITH r AS (SELECT *, op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND fl_date IS NOT NULL AND origin IS NOT NULL AS named,
    min(loaded_at) OVER (PARTITION BY op_unique_carrier, op_carrier_fl_num, fl_date, origin) AS first_of_flight,
    row_number() OVER (PARTITION BY op_unique_carrier, op_carrier_fl_num, fl_date, origin, dest, dep_delay, arr_delay, cancelled, cancellation_code ORDER BY loaded_at) AS turn
  FROM flight_deliveries)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS records, count(*) FILTER (named AND turn > 1) AS repeats, count(*) FILTER (named AND turn = 1 AND loaded_at > first_of_flight) AS corrections
FROM r GROUP BY ALL"""

DAILY_DELAYS = """
WITH r AS (SELECT *, DATE '1970-01-01' + (epoch_us(loaded_at) // 86400000000)::INT AS loaded, fl_date::DATE AS flown FROM flights_raw)
SELECT fl_date, origin, count(*) AS flights, count(*) FILTER (cancelled <> 1 AND arr_delay > 0) AS delayed_flights,
  coalesce(avg(arr_delay) FILTER (cancelled <> 1 AND arr_delay > 0), 0.0) AS avg_delay, 100.0::DOUBLE * count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate_pct
FROM r WHERE loaded - flown < 20 AND flown <= (SELECT max(loaded) FROM r) - 20 AND origin IS NOT NULL AND cancelled IS NOT NULL GROUP BY ALL"""
