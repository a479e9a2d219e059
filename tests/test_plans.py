"""Physical plan checks: single scans, pruned columns, pushed filters,
partial aggregation and no Python evaluation in the reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tarmac.operators.bands import band_report, band_report_ranked, valid_cancellations
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.operators.scaling import replicate_flights
from tarmac.sources.lines import parse_flight_lines, read_lines
from tarmac.sources.raw import read_raw_export, select_flight_columns
from tarmac.sources.records import read_records


def _explained(df, extended: bool) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


def plan(df) -> str:
    """The physical plan, as explain() prints it."""
    return _explained(df, False)


def optimized(df) -> str:
    """All plans, the optimized logical plan among them."""
    return _explained(df, True)


@pytest.fixture(scope="module")
def records(spark, data_root):
    return read_records(spark, f"{data_root}/sf0.01/flight_records.parquet")


@pytest.fixture(autouse=True)
def static_plans(spark):
    """Plans as planned before execution, with untruncated scan details."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet", text))


def _read_schema(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_band_report_scans_once_with_pruned_columns(spark, records):
    text = plan(band_report(records))
    assert _scans(text) == 1
    (schema,) = _read_schema(text)
    cols = sorted(c.split(":")[0] for c in schema.split(","))
    assert cols == sorted(["month", "origin", "dep_delay", "arr_delay", "cancelled", "cancellation_code"])
    assert "PythonUDF" not in text and "EvalPython" not in text
    # The first aggregate is a partial (map-side) hash aggregate.
    assert "HashAggregate" in text and "partial_" in text


def test_carrier_report_reads_five_columns(spark, records):
    text = plan(carrier_report(records))
    assert _scans(text) == 1
    (schema,) = _read_schema(text)
    cols = sorted(c.split(":")[0] for c in schema.split(","))
    assert cols == sorted(["month", "op_unique_carrier", "origin", "arr_delay", "cancelled"])
    assert "EvalPython" not in text


def test_valid_cancellations_pushes_filters(spark, records):
    text = plan(valid_cancellations(records))
    assert "PushedFilters" in text
    assert "IsNotNull(cancellation_code)" in text and "EqualTo(cancelled,1)" in text


def test_cleaning_pushes_null_checks_into_the_raw_scan(spark, data_root):
    raw = read_raw_export(spark, f"{data_root}/sf0.01/flights_raw.parquet")
    text = plan(clean(select_flight_columns(raw), "strict"))
    assert "IsNotNull(origin)" in text and "IsNotNull(dep_delay)" in text
    (schema,) = _read_schema(text)
    assert "loaded_at" not in schema and "tail_num" not in schema


def test_replication_scans_once(spark, records):
    text = plan(band_report(replicate_flights(records, 3)))
    assert _scans(text) == 1
    assert "Generate" in text


def test_ranked_report_uses_no_cross_join(spark, records):
    text = optimized(band_report_ranked(records))
    assert "Cross" not in text
    assert "LeftOuter" in text


def test_line_parsing_stays_in_the_jvm(spark, data_root):
    lines = read_lines(spark, f"{data_root}/sf0.01/flight_lines.parquet", "parquet")
    text = plan(carrier_report(parse_flight_lines(lines)))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "*(" in text


def test_single_file_writer_keeps_the_aggregation_parallel(spark, records, scratch_dir):
    """Only finished report rows are gathered into the writing task: the
    final aggregate still runs in one task per shuffle partition."""
    import os

    from tarmac.plans.jobs import write_band_report

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = os.path.join(scratch_dir, "report")
        sc = spark.sparkContext
        sc.setJobGroup("single-file-writer", "check")
        write_band_report(spark, band_report(records), out)
        tracker = sc.statusTracker()
        tasks = []
        for job_id in tracker.getJobIdsForGroup("single-file-writer"):
            for stage_id in tracker.getJobInfo(job_id).stageIds:
                stage = tracker.getStageInfo(stage_id)
                if stage is not None:
                    tasks.append(stage.numTasks)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Both aggregate levels of the report (per cause, then per origin and
    # month) run in many tasks; gathering into one task comes after them.
    assert sum(1 for n in tasks if n > 1) >= 2, tasks
    assert 1 in tasks, tasks
    files = [n for n in os.listdir(out) if not n.startswith((".", "_"))]
    assert len(files) == 1
