"""Values, batches and files that must never be lost without an error. All rows are made up."""

from __future__ import annotations

import os

import pytest

from tarmac.functions.predicates import is_late
from tarmac.operators.bands import band_cause_partials
from tarmac.plans.queries import flight_line_rejects, sample_flights_30
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sinks.batches import write_batch
from tarmac.sources.lines import parse_flight_lines
from tarmac.sources.raw import select_flight_columns
from tarmac.sources.records import register_external_table
from tarmac.streaming.clean_stream import read_clean_store, start_clean_stream
from tarmac.streaming.report_stream import start_band_report_stream
from tarmac.streaming.upsert import merge_band_batch, read_stored_report, start_upsert_stream


def _flight(spark, month=1):
    return spark.createDataFrame([(month, "1A", 7, "J1K", "L2X", 5.0, 9.0, 0, None)], FLIGHT_SCHEMA)


def test_large_flag_is_still_late(spark):
    lines = spark.createDataFrame([("1,AA,1,JFK,LAX,5,9,99999999999,",)], "value string")
    assert parse_flight_lines(lines).where(is_late()).count() == 1


def test_word_in_a_number_column_fails(spark):
    raw = _flight(spark)
    raw = raw.selectExpr("'abc' month", *[c for c in raw.columns if c != "month"])
    with pytest.raises(Exception, match="month holds a value"):
        select_flight_columns(raw).collect()


def test_batches_merge_in_any_order(spark, scratch_dir):
    for batch in (0, 2, 1, 2):
        merge_band_batch(scratch_dir, _flight(spark), batch)
    assert read_stored_report(spark, scratch_dir).first()["flights_low"] == 3


def test_merge_replaces_what_a_failed_attempt_left(spark, scratch_dir):
    merge_band_batch(scratch_dir, _flight(spark), 0)
    write_batch(band_cause_partials(_flight(spark).union(_flight(spark, 2))), scratch_dir, 1)
    merge_band_batch(scratch_dir, _flight(spark), 1)
    (row,) = read_stored_report(spark, scratch_dir).collect()
    assert (row.month, row.flights_low) == (1, 2)
    assert read_stored_report(spark, f"{scratch_dir}/nothing") is None


def test_streams_refuse_another_checkpoint(spark, scratch_dir):
    at = lambda name: os.path.join(scratch_dir, name)
    _flight(spark).write.parquet(at("landing"))
    starts = {
        "clean": lambda ckpt: start_clean_stream(spark, at("landing"), at("clean"), at("csv"), ckpt, schema=FLIGHT_SCHEMA),
        "report": lambda ckpt: start_band_report_stream(spark, at("landing"), at("report"), ckpt),
        "upsert": lambda ckpt: start_upsert_stream(spark, at("landing"), at("upsert"), ckpt),
    }
    for name, start in starts.items():
        start(at(f"{name}_ckpt")).awaitTermination()
        start(at(f"{name}_ckpt")).awaitTermination()
        with pytest.raises(ValueError, match="another checkpoint"):
            start(at(f"{name}_other"))
    assert read_clean_store(spark, at("clean")).count() == 1


def test_streamed_csv_with_other_column_order_is_refused(spark, scratch_dir):
    at = lambda name: os.path.join(scratch_dir, name)
    flight = _flight(spark)
    flight.select(*reversed(flight.columns)).write.option("header", True).csv(at("landing"))
    query = start_clean_stream(spark, at("landing"), at("clean"), at("csv"), at("ckpt"), schema=FLIGHT_SCHEMA, fmt="csv")
    with pytest.raises(Exception):
        query.awaitTermination()


def test_managed_table_keeps_its_rows(spark, scratch_dir):
    name = "managed_" + os.path.basename(scratch_dir).replace("-", "_")
    _flight(spark).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        register_external_table(spark, name, scratch_dir)
    assert spark.table(name).count() == 1


def test_sample_is_part_of_the_cleaned_rows(spark, data_root):
    from tarmac.plans.queries import clean_flights

    whole, sample = clean_flights(spark, f"{data_root}/sf0.01"), sample_flights_30(spark, f"{data_root}/sf0.01")
    assert 0.25 < sample.count() / whole.count() < 0.35
    assert sample.exceptAll(whole).isEmpty()


def test_null_line_is_rejected_or_skipped(spark, data_root):
    assert flight_line_rejects(spark, f"{data_root}/odd").where("reason is null").isEmpty()
