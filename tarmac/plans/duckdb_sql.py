"""Independent statements of what the named queries return, in DuckDB SQL.

Each constant is a DuckDB query over the tables registered as views under
their names (``flights_raw``, ``flight_records``, ``flight_lines``). The
tests run them next to the Spark queries in ``tarmac.plans.queries`` and
compare the results. They are written directly from the definitions (plain
aggregates, a window for the cause rank, explicit formatting) rather than
from the Spark plans, so a shared mistake is unlikely.
"""

from __future__ import annotations

from tarmac.functions.text import EDGE_WHITESPACE
from tarmac.sinks.render import BAND_REPORT_HEADER, BAND_REPORT_HEADER_UPPER

_WS = "||".join(f"chr({ord(c)})" for c in EDGE_WHITESPACE)
_BLANKS = "' ' || chr(9)"


def _round2(x: str) -> str:
    # Half-up rounding of the shortest decimal form, as Spark's round does.
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def _mean(total: str, count: str) -> str:
    return _round2(f"coalesce({total} / nullif({count}, 0), 0.0)")


_NINE = "month, op_unique_carrier, op_carrier_fl_num, origin, dest, dep_delay, arr_delay, cancelled, cancellation_code"

RAW_FLIGHT_COLUMNS = """
SELECT month, op_unique_carrier,
       CASE WHEN op_carrier_fl_num = floor(op_carrier_fl_num) THEN TRY_CAST(op_carrier_fl_num AS INTEGER) END
         AS op_carrier_fl_num,
       origin, dest, dep_delay, arr_delay, cancelled, cancellation_code
FROM flights_raw
"""

_STRICT = (
    "month IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL "
    "AND origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL "
    "AND cancelled IS NOT NULL"
)
_KEEP_CANCELLED = (
    "month IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL "
    "AND origin IS NOT NULL AND dest IS NOT NULL AND cancelled IS NOT NULL "
    "AND (cancelled = 1 OR (dep_delay IS NOT NULL AND arr_delay IS NOT NULL))"
)

CLEAN_FLIGHTS = f"SELECT * FROM ({RAW_FLIGHT_COLUMNS}) WHERE {_STRICT}"
CLEAN_FLIGHTS_KEEP_CANCELLED = f"SELECT * FROM ({RAW_FLIGHT_COLUMNS}) WHERE {_KEEP_CANCELLED}"
CLEAN_CSV_ROUND_TRIP = f"""
SELECT month, op_unique_carrier, op_carrier_fl_num, origin, dest, dep_delay, arr_delay, cancelled,
       nullif(cancellation_code, '') AS cancellation_code
FROM ({CLEAN_FLIGHTS})
"""

# Flight lines cut into trimmed fields with the reason, if any, to reject them.
_CLASSIFIED_LINES = f"""
SELECT value, stripped, parts,
       CASE WHEN stripped = '' THEN 'blank'
            WHEN len(parts) < 9 THEN 'short'
            WHEN NOT regexp_full_match(trim(parts[1], {_BLANKS}), '[+-]?[0-9]+') THEN 'bad_month'
            WHEN NOT regexp_full_match(trim(parts[8], {_BLANKS}), '[+-]?[0-9]+') THEN 'bad_flag'
       END AS reason
FROM (SELECT value, stripped, string_split(stripped, ',') AS parts
      FROM (SELECT value, trim(value, {_WS}) AS stripped FROM flight_lines))
"""


def _int_field(i: int) -> str:
    f = f"trim(parts[{i}], {_BLANKS})"
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"


def _num_field(i: int) -> str:
    f = f"trim(parts[{i}], {_BLANKS})"
    return (
        f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END"
    )


def _text_field(i: int) -> str:
    return f"nullif(trim(parts[{i}], {_BLANKS}), '')"


PARSE_FLIGHT_LINES = f"""
SELECT {_int_field(1)} AS month, {_text_field(2)} AS op_unique_carrier, {_int_field(3)} AS op_carrier_fl_num,
       {_text_field(4)} AS origin, {_text_field(5)} AS dest, {_num_field(6)} AS dep_delay,
       {_num_field(7)} AS arr_delay, {_int_field(8)} AS cancelled, {_text_field(9)} AS cancellation_code
FROM ({_CLASSIFIED_LINES}) WHERE reason IS NULL
"""

FLIGHT_LINE_REJECTS = f"SELECT value, reason FROM ({_CLASSIFIED_LINES}) WHERE reason IS NOT NULL"

EXTERNAL_FLIGHTS_TABLE = f"SELECT {_NINE} FROM flight_records"

_LATE = "coalesce(cancelled <> 1 AND arr_delay > 0, false)"

LATE_FLIGHTS = f"SELECT {_NINE}, {_LATE} AS late FROM flight_records"

DEPARTURE_BANDS = f"""
SELECT {_NINE},
       CASE WHEN cancelled = 0 AND dep_delay < 15 THEN 'low'
            WHEN cancelled = 0 AND dep_delay >= 15 AND dep_delay <= 60 THEN 'medium'
            WHEN cancelled = 0 AND dep_delay > 60 THEN 'high' END AS band
FROM flight_records
"""

_VALID = "cancelled = 1 AND cancellation_code IS NOT NULL AND cancellation_code <> ''"

VALID_CANCELLATIONS = f"SELECT {_NINE} FROM flight_records WHERE {_VALID}"


def _records_to_lines(source: str) -> str:
    parts = []
    for name in _NINE.split(", "):
        parts.append(f"coalesce(CAST({name} AS VARCHAR), '')")
    return f"SELECT concat_ws(',', {', '.join(parts)}) AS value FROM {source}"


RECORDS_TO_LINES = _records_to_lines("flight_records")


def _carrier_report(source: str) -> str:
    late_delay = f"CASE WHEN {_LATE} THEN arr_delay END"
    return f"""
SELECT op_unique_carrier, origin,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE {_LATE}) AS BIGINT) AS delayed_flights,
       coalesce(min({late_delay}), 0.0) AS min_delay,
       coalesce(max({late_delay}), 0.0) AS max_delay,
       coalesce(sum({late_delay}) / nullif(count({late_delay}), 0), 0.0) AS avg_delay,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) * 100 AS cancel_rate_pct,
       list_sort(list(DISTINCT month) FILTER (WHERE month IS NOT NULL)) AS months
FROM ({source}) AS src
GROUP BY op_unique_carrier, origin
"""


CARRIER_REPORT = _carrier_report(PARSE_FLIGHT_LINES)
CARRIER_REPORT_TYPED = _carrier_report("SELECT * FROM flight_records")
RAW_CARRIER_REPORT = _carrier_report(CLEAN_FLIGHTS)
RAW_CARRIER_REPORT_KEEP_CANCELLED = _carrier_report(CLEAN_FLIGHTS_KEEP_CANCELLED)
REPLICATED_CARRIER_REPORT = _carrier_report(f"SELECT c.* FROM ({CLEAN_FLIGHTS}) AS c, range(2)")
CARRIER_PREVIEW = f"SELECT * FROM ({CARRIER_REPORT}) ORDER BY op_unique_carrier, origin LIMIT 10"

CARRIER_REPORT_LINES = f"""
SELECT concat_ws(chr(9),
         coalesce(op_unique_carrier, ''), coalesce(origin, ''),
         'VoliTotali:' || flights,
         'VoliInRitardo:' || delayed_flights,
         'DelayMin:' || CASE WHEN delayed_flights = 0 THEN '0' ELSE CAST(min_delay AS VARCHAR) END,
         'DelayMax:' || CASE WHEN delayed_flights = 0 THEN '0' ELSE CAST(max_delay AS VARCHAR) END,
         'DelayAvg:' || printf('%.2f', avg_delay),
         'TassoCanc:' || printf('%.2f', cancel_rate_pct) || '%',
         'Mesi:[' || array_to_string(months, ',') || ']') AS line
FROM ({CARRIER_REPORT})
"""


def _band_stats(source: str) -> str:
    cols = []
    bands = {
        "low": "dep_delay < 15",
        "medium": "dep_delay >= 15 AND dep_delay <= 60",
        "high": "dep_delay > 60",
    }
    for band, cond in bands.items():
        member = f"cancelled = 0 AND {cond}"
        dep = f"CASE WHEN {member} AND dep_delay > 0 THEN dep_delay END"
        arr = f"CASE WHEN {member} AND arr_delay > 0 THEN arr_delay END"
        cols += [
            f"CAST(count(*) FILTER (WHERE {member}) AS BIGINT) AS flights_{band}",
            f"{_mean(f'sum({dep})', f'count({dep})')} AS avg_dep_{band}",
            f"{_mean(f'sum({arr})', f'count({arr})')} AS avg_arr_{band}",
        ]
    return f"SELECT origin, month, {', '.join(cols)} FROM ({source}) AS src GROUP BY origin, month"


def _cause_counts(source: str) -> str:
    return f"""
SELECT origin, month, cancellation_code, CAST(count(*) AS BIGINT) AS flights
FROM ({source}) AS src WHERE {_VALID} GROUP BY origin, month, cancellation_code
"""


def _cause_ranking(source: str) -> str:
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY origin, month ORDER BY flights DESC, cancellation_code) AS INTEGER)
         AS rank
FROM ({_cause_counts(source)})
"""


def _band_report(source: str) -> str:
    return f"""
SELECT b.*, coalesce(c.cancellation_code, 'N/A') AS top_cancel_cause
FROM ({_band_stats(source)}) AS b
LEFT JOIN (SELECT * FROM ({_cause_ranking(source)}) WHERE rank = 1) AS c
  ON b.origin IS NOT DISTINCT FROM c.origin AND b.month IS NOT DISTINCT FROM c.month
"""


_RECORDS = "SELECT * FROM flight_records"

BAND_STATS = _band_stats(_RECORDS)
CAUSE_COUNTS = _cause_counts(_RECORDS)
CAUSE_RANKING = _cause_ranking(_RECORDS)
BAND_REPORT = _band_report(_RECORDS)
TOP_CANCEL_CAUSE = f"SELECT origin, month, top_cancel_cause FROM ({BAND_REPORT})"
BAND_PREVIEW = f"SELECT * FROM ({BAND_REPORT}) ORDER BY origin, month LIMIT 10"
BAND_REPORT_FROM_LINES = _band_report(PARSE_FLIGHT_LINES)
RAW_BAND_REPORT = _band_report(CLEAN_FLIGHTS)
RAW_BAND_REPORT_KEEP_CANCELLED = _band_report(CLEAN_FLIGHTS_KEEP_CANCELLED)
REPLICATED_BAND_REPORT = _band_report(f"SELECT c.* FROM ({CLEAN_FLIGHTS}) AS c, range(3)")
REPLICATED_FLIGHTS = f"SELECT c.* FROM ({CLEAN_FLIGHTS}) AS c, range(3)"
SCALED_FLIGHTS_200 = f"SELECT c.* FROM ({CLEAN_FLIGHTS}) AS c, range(2)"


def _report_file(header: tuple[str, ...]) -> str:
    values = ["origin", "CAST(month AS VARCHAR)"]
    for band in ("low", "medium", "high"):
        values += [
            f"CAST(flights_{band} AS VARCHAR)",
            f"CAST(avg_dep_{band} AS VARCHAR)",
            f"CAST(avg_arr_{band} AS VARCHAR)",
        ]
    values.append("top_cancel_cause")
    body = ", ".join(f"coalesce({v}, '')" for v in values)
    head = "\t".join(header)
    return f"""
SELECT 1 AS line_no, '{head}' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY origin, month) AS INTEGER) AS line_no, concat_ws(chr(9), {body}) AS line
FROM ({BAND_REPORT})
"""


BAND_REPORT_TSV = _report_file(BAND_REPORT_HEADER)
BAND_REPORT_RANKED_TSV = _report_file(BAND_REPORT_HEADER_UPPER)
