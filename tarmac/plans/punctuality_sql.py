"""DuckDB statements of what the punctuality queries return."""

_COMPLETE = """month IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
  AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL"""

CARRIER_REPORT_BY_YEAR = f"""
SELECT year, op_unique_carrier, origin, count(*) AS flights, count(*) FILTER (cancelled <> 1 AND arr_delay > 0) AS delayed_flights,
  coalesce(min(arr_delay) FILTER (cancelled <> 1 AND arr_delay > 0), 0.0) AS min_delay,
  coalesce(max(arr_delay) FILTER (cancelled <> 1 AND arr_delay > 0), 0.0) AS max_delay,
  coalesce(avg(arr_delay) FILTER (cancelled <> 1 AND arr_delay > 0), 0.0) AS avg_delay,
  100.0::DOUBLE * count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate_pct, list_sort(list(DISTINCT month)) AS months
FROM flights_raw WHERE {_COMPLETE} GROUP BY ALL"""

LOAD_LAG_REPORT = """
SELECT loaded_at::DATE AS load_day, count(*) AS records,
  count(*) FILTER (loaded_at::DATE - try_cast(fl_date AS DATE) >= 20) AS late_records
FROM flights_raw GROUP BY ALL"""

CURRENT_FLIGHTS = """
WITH f AS (SELECT *, count(*) OVER k AS deliveries, row_number() OVER (k ORDER BY loaded_at DESC, month DESC NULLS LAST, dest DESC NULLS LAST,
    dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST, cancellation_code DESC NULLS LAST) AS n
  FROM flights_raw WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND fl_date IS NOT NULL AND origin IS NOT NULL
  WINDOW k AS (PARTITION BY op_unique_carrier, op_carrier_fl_num, fl_date, origin))
SELECT fl_date, month, op_unique_carrier, op_carrier_fl_num::INT AS op_carrier_fl_num, origin, dest, dep_delay, arr_delay, cancelled, cancellation_code, loaded_at, deliveries
FROM f WHERE n = 1"""

MISSED_CONNECTIONS = """
WITH r AS (SELECT DISTINCT * FROM flights_raw WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
t AS (SELECT *, (fl_date::DATE - DATE '1970-01-01') * 1440 + (crs_dep_time // 100) * 60 + crs_dep_time % 100 AS d,
  (fl_date::DATE - DATE '1970-01-01') * 1440 + (crs_arr_time // 100) * 60 + crs_arr_time % 100 + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS a FROM r),
c AS (SELECT x.dest AS airport, x.op_unique_carrier, CASE WHEN x.cancelled = 1 OR y.cancelled = 1 OR x.diverted = 1 THEN true
    ELSE y.d + y.dep_delay < x.a + x.arr_delay END AS missed
  FROM t x JOIN t y ON x.op_unique_carrier = y.op_unique_carrier AND x.dest = y.origin AND y.dest <> x.origin AND y.d - x.a BETWEEN 30 AND 120)
SELECT airport, op_unique_carrier, count(*) AS connections, count(*) FILTER (missed) AS missed, 100.0::DOUBLE * count(*) FILTER (missed) / count(*) AS missed_pct
FROM c WHERE missed IS NOT NULL GROUP BY ALL"""

ROUTE_CARRIER_RANKING = """
WITH s AS (SELECT origin, dest, op_unique_carrier, count(*) AS flights, count(*) FILTER (arr_delay <= 0 AND cancelled IS DISTINCT FROM 1) AS on_time_flights
  FROM flights_raw WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL),
p AS (SELECT *, 100.0::DOUBLE * on_time_flights / flights AS on_time_pct FROM s)
SELECT *, (rank() OVER (PARTITION BY origin, dest ORDER BY on_time_pct DESC))::INT AS route_rank FROM p"""

DELAY_BY_DEPARTURE_HOUR = """
SELECT origin, ((crs_dep_time // 100) % 24)::INT AS departure_hour, count(*) AS flights, 100.0::DOUBLE * count(*) FILTER (arr_delay > 0) / count(*) AS late_pct,
  quantile_disc(arr_delay, 0.5) AS median_delay, quantile_disc(arr_delay, 0.9) AS p90_delay
FROM flights_raw WHERE cancelled = 0 AND origin IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL"""

DELAY_PROPAGATION = """
WITH f AS (SELECT DISTINCT * FROM flights_raw WHERE cancelled = 0 AND tail_num IS NOT NULL AND op_unique_carrier IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
g AS (SELECT tail_num, fl_date, crs_dep_time, max(arr_delay) AS arr FROM f GROUP BY ALL),
h AS (SELECT *, lag(arr) OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time) AS before FROM g),
p AS (SELECT f.op_unique_carrier, f.dep_delay, h.before FROM f JOIN h USING (tail_num, fl_date, crs_dep_time) WHERE h.before IS NOT NULL)
SELECT op_unique_carrier, count(*) FILTER (before > 0) AS after_late, count(*) FILTER (before > 0 AND dep_delay > 0) AS late_after_late,
  coalesce(avg(dep_delay) FILTER (before > 0), 0.0) AS avg_dep_after_late, count(*) FILTER (before <= 0) AS after_on_time,
  count(*) FILTER (before <= 0 AND dep_delay > 0) AS late_after_on_time, coalesce(avg(dep_delay) FILTER (before <= 0), 0.0) AS avg_dep_after_on_time
FROM p GROUP BY ALL"""

DELAY_CAUSES_BY_AIRPORT = f"""
WITH b AS (SELECT *, cancelled <> 1 AND arr_delay > 0 AS late FROM flights_raw WHERE {_COMPLETE}),
s AS (SELECT origin, year, month, count(*) FILTER (late) AS late_flights, coalesce(sum(arr_delay) FILTER (late), 0.0) AS late_minutes,
  coalesce(sum(carrier_delay) FILTER (late), 0.0) AS carrier_minutes, coalesce(sum(weather_delay) FILTER (late), 0.0) AS weather_minutes,
  coalesce(sum(nas_delay) FILTER (late), 0.0) AS nas_minutes, coalesce(sum(security_delay) FILTER (late), 0.0) AS security_minutes,
  coalesce(sum(late_aircraft_delay) FILTER (late), 0.0) AS late_aircraft_minutes FROM b GROUP BY ALL)
SELECT *, late_minutes - carrier_minutes - weather_minutes - nas_minutes - security_minutes - late_aircraft_minutes AS unattributed_minutes FROM s"""

CLEANING_LOSS_REPORT = """
SELECT concat_ws(',', CASE WHEN month IS NULL THEN 'month' END, CASE WHEN op_unique_carrier IS NULL THEN 'op_unique_carrier' END,
    CASE WHEN op_carrier_fl_num IS NULL THEN 'op_carrier_fl_num' END, CASE WHEN origin IS NULL THEN 'origin' END, CASE WHEN dest IS NULL THEN 'dest' END,
    CASE WHEN dep_delay IS NULL THEN 'dep_delay' END, CASE WHEN arr_delay IS NULL THEN 'arr_delay' END, CASE WHEN cancelled IS NULL THEN 'cancelled' END) AS missing_columns,
  count(*) AS records, count(*) FILTER (cancelled = 1) AS cancelled_flights, count(*) FILTER (cancelled = 1 AND cancellation_code <> '') AS with_cause
FROM flights_raw GROUP BY ALL"""
