"""Reports as Spark SQL over any table of flights; ``:flights`` is the table's name."""

#: The delay-band report, row for row as the DataFrame operator returns it.
BAND_REPORT = """
WITH judged AS (
  SELECT origin, month, dep_delay, arr_delay,
    CASE WHEN cancelled = 0 AND dep_delay < 15 THEN 'low' WHEN cancelled = 0 AND dep_delay <= 60 THEN 'medium' WHEN cancelled = 0 AND dep_delay > 60 THEN 'high' END AS band,
    CASE WHEN cancelled = 1 THEN nullif(cancellation_code, '') END AS cause
  FROM IDENTIFIER(:flights)),
counted AS (
  SELECT origin, month, band, cause, count(*) AS n,
    sum(dep_delay) FILTER (WHERE dep_delay > 0) AS dep_sum, count_if(dep_delay > 0) AS dep_n,
    sum(arr_delay) FILTER (WHERE arr_delay > 0) AS arr_sum, count_if(arr_delay > 0) AS arr_n
  FROM judged GROUP BY origin, month, band, cause),
summed AS (
  SELECT origin, month, band, sum(n) AS flights,
    round(coalesce(try_divide(sum(dep_sum), sum(dep_n)), 0D), 2) AS avg_dep, round(coalesce(try_divide(sum(arr_sum), sum(arr_n)), 0D), 2) AS avg_arr,
    min_by(cause, struct(-n, cause)) FILTER (WHERE cause IS NOT NULL) AS cause
  FROM counted GROUP BY origin, month, band)
SELECT origin, month,
  coalesce(max(flights) FILTER (WHERE band = 'low'), 0L) AS flights_low, coalesce(max(avg_dep) FILTER (WHERE band = 'low'), 0D) AS avg_dep_low, coalesce(max(avg_arr) FILTER (WHERE band = 'low'), 0D) AS avg_arr_low,
  coalesce(max(flights) FILTER (WHERE band = 'medium'), 0L) AS flights_medium, coalesce(max(avg_dep) FILTER (WHERE band = 'medium'), 0D) AS avg_dep_medium, coalesce(max(avg_arr) FILTER (WHERE band = 'medium'), 0D) AS avg_arr_medium,
  coalesce(max(flights) FILTER (WHERE band = 'high'), 0L) AS flights_high, coalesce(max(avg_dep) FILTER (WHERE band = 'high'), 0D) AS avg_dep_high, coalesce(max(avg_arr) FILTER (WHERE band = 'high'), 0D) AS avg_arr_high,
  coalesce(max(cause), 'N/A') AS top_cancel_cause
FROM summed GROUP BY origin, month"""

#: Punctuality by year, carrier and origin, with every subtotal; a null stands for all.
PUNCTUALITY_TOTALS = """
SELECT year, op_unique_carrier, origin, count(*) AS flights, count_if(cancelled <> 1 AND arr_delay > 0) AS delayed_flights,
  coalesce(avg(arr_delay) FILTER (WHERE cancelled <> 1 AND arr_delay > 0), 0D) AS avg_delay, 100D * count_if(cancelled = 1) / count(*) AS cancel_rate_pct
FROM IDENTIFIER(:flights)
WHERE op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND cancelled IS NOT NULL
GROUP BY CUBE (year, op_unique_carrier, origin)
-- Without any flight there is no total either.
HAVING count(*) > 0"""
