"""Streaming and merging jobs on small inputs built here: the final state
after stops and restarts, or after retried batches, equals the batch report
over everything delivered."""

from __future__ import annotations

import os
from datetime import datetime

from conftest import as_bag
from tarmac.operators.bands import band_report
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sources.lines import parse_flight_lines
from tarmac.sources.raw import select_flight_columns
from tarmac.streaming.clean_stream import read_clean_csv_store, read_clean_store, start_clean_stream
from tarmac.streaming.daily_delays import read_late, read_published, start_daily_delays_stream
from tarmac.streaming.report_stream import read_report, start_band_report_stream, start_carrier_report_stream
from tarmac.streaming.upsert import merge_band_batch, merge_carrier_batch, read_stored_report

# Two made-up delivery waves of flight records; repeats, an empty code,
# flag 2 and a tie between two causes are included on purpose.
WAVE_1 = [
    (1, "AA", 1, "JFK", "LAX", -5.0, -10.0, 0, None),
    (1, "AA", 2, "JFK", "LAX", 15.0, 20.0, 0, None),
    (1, "AA", 2, "JFK", "LAX", 15.0, 20.0, 0, None),
    (1, "AA", 3, "JFK", "LAX", None, None, 1, "B"),
    (2, "DL", 4, "ATL", "JFK", 61.0, 70.0, 2, None),
]
WAVE_2 = [
    (1, "AA", 5, "JFK", "LAX", None, None, 1, "A"),
    (1, "AA", 6, "JFK", "SFO", 60.0, 59.0, 0, None),
    (3, "DL", 7, "ATL", "JFK", None, None, 1, ""),
    (2, "DL", 8, "ATL", "JFK", 90.0, 95.0, 0, None),
]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_band_report_stream_survives_restart(spark, scratch_dir):
    landing, report, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "report", "ckpt"))
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, FLIGHT_SCHEMA).write.mode("append").parquet(landing)
        _run(start_band_report_stream(spark, landing, report, ckpt))
    expected = band_report(spark.createDataFrame(WAVE_1 + WAVE_2, FLIGHT_SCHEMA))
    got = read_report(spark, report)
    assert as_bag(got.collect()) == as_bag(expected.collect())
    jfk = {r.month: r for r in got.where("origin = 'JFK'").collect()}
    assert jfk[1].top_cancel_cause == "A"
    assert (jfk[1].flights_low, jfk[1].flights_medium) == (1, 3)


# Made-up flight lines for the text stream, some malformed on purpose.
LINE_WAVES = [
    ["1,AA,1,JFK,LAX,5,9,0,", "", "1,AA,1,JFK,LAX,5,9,0", " 2 ,AA,1,JFK,LAX,5,abc,1,B"],
    ["1,AA,1,JFK,LAX,5,9,0,", "x,AA,1,JFK,LAX,5,9,0,", "3,AA,2,JFK,LAX,1,12.5,2,"],
]


def test_carrier_report_stream_survives_restart(spark, scratch_dir):
    landing, report, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "report", "ckpt"))
    for wave in LINE_WAVES:
        spark.createDataFrame([(v,) for v in wave], "value string").write.mode("append").text(landing)
        _run(start_carrier_report_stream(spark, landing, report, ckpt))
    all_lines = spark.createDataFrame([(v,) for w in LINE_WAVES for v in w], "value string")
    expected = carrier_report(parse_flight_lines(all_lines))
    got = read_report(spark, report).collect()
    assert as_bag(got) == as_bag(expected.collect())
    (row,) = got
    assert (row.flights, row.delayed_flights, row.max_delay, row.months) == (4, 3, 12.5, [1, 2, 3])


RAW_SCHEMA = "year int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA.fields)
RAW_SCHEMA = RAW_SCHEMA.replace("op_carrier_fl_num int", "op_carrier_fl_num double") + ", loaded_at timestamp"


def _raw(rows):
    import datetime

    t = datetime.datetime(2024, 2, 1)
    return [(2024, *r[:2], float(r[2]), *r[3:], t) for r in rows]


def test_clean_stream_appends_each_row_once(spark, scratch_dir):
    landing, pq, csv, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "pq", "csv", "ckpt"))
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(_raw(wave), schema).write.mode("append").parquet(landing)
        _run(start_clean_stream(spark, landing, pq, csv, ckpt, schema=schema))
        # A second start with nothing new must not add anything.
        _run(start_clean_stream(spark, landing, pq, csv, ckpt, schema=schema))
    batch = clean(select_flight_columns(spark.createDataFrame(_raw(WAVE_1 + WAVE_2), schema)), "strict")
    assert as_bag(read_clean_store(spark, pq).collect()) == as_bag(batch.collect())
    assert read_clean_csv_store(spark, csv).count() == batch.count()


def test_merges_are_exact_and_retries_do_not_count_twice(spark, scratch_dir):
    store = os.path.join(scratch_dir, "bands")
    first = spark.createDataFrame(WAVE_1, FLIGHT_SCHEMA)
    second = spark.createDataFrame(WAVE_2, FLIGHT_SCHEMA)
    merge_band_batch(store, first, 0)
    before = {(r.origin, r.month): r for r in read_stored_report(spark, store).collect()}
    merge_band_batch(store, first, 0)
    assert {(r.origin, r.month): r for r in read_stored_report(spark, store).collect()} == before
    merge_band_batch(store, second, 1)
    merge_band_batch(store, second, 1)
    after = read_stored_report(spark, store)
    assert as_bag(after.collect()) == as_bag(band_report(first.unionByName(second)).collect())
    # ATL 3 is new; JFK 1 and ATL 2 are touched; nothing else existed.
    keys = {(r.origin, r.month) for r in after.collect()}
    assert keys == set(before) | {("ATL", 3)}

    cstore = os.path.join(scratch_dir, "carriers")
    for i, batch in enumerate((first, second, first)):
        merge_carrier_batch(cstore, batch, i)
    merge_carrier_batch(cstore, first, 2)
    expected = carrier_report(first.unionByName(second).unionByName(first))
    assert as_bag(read_stored_report(spark, cstore).collect()) == as_bag(expected.collect())


def test_untouched_rows_keep_their_values(spark, scratch_dir):
    store = os.path.join(scratch_dir, "bands")
    merge_band_batch(store, spark.createDataFrame(WAVE_1, FLIGHT_SCHEMA), 0)
    before = {(r.origin, r.month): r for r in read_stored_report(spark, store).collect()}
    touch_jfk = [(1, "AA", 9, "JFK", "LAX", 3.0, 4.0, 0, None)]
    merge_band_batch(store, spark.createDataFrame(touch_jfk, FLIGHT_SCHEMA), 1)
    after = {(r.origin, r.month): r for r in read_stored_report(spark, store).collect()}
    assert after[("ATL", 2)] == before[("ATL", 2)]
    assert after[("JFK", 1)].flights_low == before[("JFK", 1)].flights_low + 1


def test_upsert_stream_merges_each_micro_batch_once(spark, scratch_dir):
    from tarmac.streaming.upsert import start_upsert_stream

    landing, store, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "store", "ckpt"))
    for wave in (WAVE_1, WAVE_2):
        spark.createDataFrame(wave, FLIGHT_SCHEMA).write.mode("append").parquet(landing)
        _run(start_upsert_stream(spark, landing, store, ckpt, "carrier", max_files_per_trigger=1))
    expected = carrier_report(spark.createDataFrame(WAVE_1 + WAVE_2, FLIGHT_SCHEMA))
    assert as_bag(read_stored_report(spark, store).collect()) == as_bag(expected.collect())


def test_daily_figures_are_published_once_and_late_records_set_aside(spark, scratch_dir):
    """Made-up records of four load days; the third closes 1 June, and the last brings a record for it."""
    at = lambda name: os.path.join(scratch_dir, name)
    row = lambda day, loaded, delay, cancelled=0: (day, "J1K", cancelled, delay, datetime.fromisoformat(loaded + "T23:59:59+00:00"))
    waves = [
        [row("2024-06-01", "2024-06-02", 10.0), row("2024-06-01", "2024-06-02", -3.0), row("2024-06-15", "2024-06-16", 5.0)],
        [row("2024-06-01", "2024-06-20", 30.0), row("2024-06-01", "2024-06-20", None, 1), row("2024-06-02", "2024-06-20", None)],
        [row("2024-06-15", "2024-06-21", 7.0)],
        [row("2024-06-01", "2024-06-23", 99.0)],
    ]
    schema = spark.createDataFrame([], "fl_date string, origin string, cancelled int, arr_delay double, loaded_at timestamp").schema
    published = []
    for wave in waves:
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(at("landing"))
        _run(start_daily_delays_stream(spark, at("landing"), at("store"), at("ckpt"), schema=schema))
        published.append(sorted(tuple(r) for r in read_published(spark, at("store")).collect()))
    first = ("2024-06-01", "J1K", 4, 2, 20.0, 25.0)
    assert published == [[], [], [first], [first, ("2024-06-02", "J1K", 1, 0, 0.0, 0.0)]]
    assert [r.arr_delay for r in read_late(spark, at("store")).collect()] == [99.0]
