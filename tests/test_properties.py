"""Laws of the jobs: sampling and replication, equal plans, independence
from partitioning, sink round trips and catalog behaviour."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, assert_same_bag
from tarmac.operators.bands import band_report, band_report_ranked
from tarmac.operators.carriers import carrier_report
from tarmac.operators.cleaning import clean
from tarmac.operators.scaling import check_percentage, replicate_flights, sample_flights, scale_flights
from tarmac.plans import jobs
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sinks.files import read_numbered_lines
from tarmac.sources.raw import read_raw_export, select_flight_columns
from tarmac.sources.records import read_records, register_external_table, register_view


@pytest.fixture(scope="module")
def base(spark, data_root):
    raw = read_raw_export(spark, f"{data_root}/sf0.01/flights_raw.parquet")
    return clean(select_flight_columns(raw), "strict").cache()


@pytest.mark.parametrize("pct", [10, 30, 50])
def test_sample_size_within_binomial_bound(base, pct):
    n = base.count()
    p = pct / 100
    got = sample_flights(base, pct).count()
    assert abs(got - p * n) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_sample_is_repeatable_nested_sub_bag(base):
    small = as_bag(sample_flights(base, 10).collect())
    again = as_bag(sample_flights(base, 10).collect())
    large = as_bag(sample_flights(base, 50).collect())
    whole = as_bag(base.collect())
    assert small == again
    assert not (small - large)
    assert not (large - whole)
    assert as_bag(sample_flights(base, 100).collect()) == whole


def test_sample_per_origin_bound(base):
    p = 0.3
    per_origin = Counter(r.origin for r in base.select("origin").collect())
    kept = Counter(r.origin for r in sample_flights(base, 30).select("origin").collect())
    for origin, n in per_origin.items():
        if n >= 1000:
            assert abs(kept[origin] - p * n) <= 5 * math.sqrt(n * p * (1 - p)) + 1


@pytest.mark.parametrize("copies", [2, 3])
def test_replication_multiplies_counts_only(base, copies):
    whole = as_bag(base.collect())
    rep = as_bag(replicate_flights(base, copies).collect())
    assert rep == Counter({k: v * copies for k, v in whole.items()})
    one = {(r.op_unique_carrier, r.origin): r for r in carrier_report(base).collect()}
    many = {(r.op_unique_carrier, r.origin): r for r in carrier_report(replicate_flights(base, copies)).collect()}
    assert one.keys() == many.keys()
    for k, r in one.items():
        m = many[k]
        assert (m.flights, m.delayed_flights) == (r.flights * copies, r.delayed_flights * copies)
        assert (m.min_delay, m.max_delay, m.avg_delay, m.cancel_rate_pct, m.months) == (
            r.min_delay, r.max_delay, r.avg_delay, r.cancel_rate_pct, r.months)
    b1 = {(r.origin, r.month): r for r in band_report(base).collect()}
    bk = {(r.origin, r.month): r for r in band_report(replicate_flights(base, copies)).collect()}
    for k, r in b1.items():
        m = bk[k]
        assert m.flights_low == copies * r.flights_low and m.flights_high == copies * r.flights_high
        assert (m.avg_dep_medium, m.avg_arr_high, m.top_cancel_cause) == (r.avg_dep_medium, r.avg_arr_high, r.top_cancel_cause)


def test_scale_flights_dispatches_by_size(base):
    n = base.count()
    assert as_bag(scale_flights(base, 100).collect()) == as_bag(base.collect())
    assert scale_flights(base, 200).count() == 2 * n
    assert scale_flights(base, 300).count() == 3 * n
    assert scale_flights(base, 10).count() < n


@pytest.mark.parametrize("pct", [0, 20, 150, 400, True])
def test_unsupported_sizes_are_rejected_before_reading(spark, pct, scratch_dir):
    with pytest.raises(ValueError):
        check_percentage(pct)
    with pytest.raises(ValueError):
        jobs.scale_job(spark, os.path.join(scratch_dir, "does-not-exist"), scratch_dir, pct)


def test_scale_job_writes_both_formats(spark, data_root, scratch_dir):
    out = jobs.scale_job(spark, f"{data_root}/sf0.001/flights_raw.parquet", scratch_dir, 200)
    names = sorted(os.listdir(scratch_dir))
    assert names == ["flights_sample_200_csv", "flights_sample_200_parquet"]
    from tarmac.sources.records import read_clean_csv

    csv_rows = read_clean_csv(spark, os.path.join(scratch_dir, "flights_sample_200_csv"))
    expected = [tuple(None if (i == 8 and v == "") else v for i, v in enumerate(r)) for r in out.collect()]
    assert_same_bag(csv_rows.collect(), expected)
    assert out.count() == 2 * clean(select_flight_columns(
        read_raw_export(spark, f"{data_root}/sf0.001/flights_raw.parquet")), "strict").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_three_band_plans_agree(spark, data_root, folder):
    records = read_records(spark, f"{data_root}/{folder}/flight_records.parquet")
    one = as_bag(band_report(records).collect())
    assert as_bag(band_report_ranked(records).collect()) == one
    register_view(records, "flights_for_equivalence")
    assert as_bag(band_report(spark.table("flights_for_equivalence")).collect()) == one


def test_results_do_not_depend_on_partitioning(spark, data_root):
    records = read_records(spark, f"{data_root}/odd/flight_records.parquet")
    for report in (band_report, carrier_report):
        a = as_bag(report(records.repartition(1)).collect())
        b = as_bag(report(records.repartition(13)).collect())
        assert a == b


def test_external_table_drop_keeps_files_and_reruns(spark, data_root, scratch_dir):
    location = os.path.join(scratch_dir, "records")
    read_records(spark, f"{data_root}/sf0.001/flight_records.parquet").write.parquet(location)
    before = sorted(os.listdir(location))
    first = as_bag(register_external_table(spark, "ext_flights_test", location).collect())
    second = as_bag(register_external_table(spark, "ext_flights_test", location).collect())
    assert first == second
    assert sorted(os.listdir(location)) == before
    assert [f.name for f in spark.table("ext_flights_test").schema.fields] == list(FLIGHT_COLUMNS)
    spark.sql("DROP TABLE ext_flights_test")
    assert not spark.catalog.tableExists("ext_flights_test")
    assert sorted(os.listdir(location)) == before


def test_band_report_file_is_one_sorted_file(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    report = jobs.band_report_job(spark, f"{data_root}/sf0.01/flight_records.parquet", out)
    data_files = [n for n in os.listdir(out) if not n.startswith((".", "_"))]
    assert len(data_files) == 1
    with open(os.path.join(out, data_files[0]), encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[-1] == ""
    lines = lines[:-1]
    assert lines[0].split("\t")[0] == "origin" and lines[0].endswith("causa_canc_piu_frequente")
    keys = [(ln.split("\t")[0], int(ln.split("\t")[1])) for ln in lines[1:]]
    assert keys == sorted(keys)
    assert len(keys) == report.count()
    numbered = read_numbered_lines(spark, out).orderBy("line_no").collect()
    assert [r.line for r in numbered] == lines
    # Rewriting replaces the earlier output.
    jobs.band_report_job(spark, f"{data_root}/sf0.001/flight_records.parquet", out)
    assert len([n for n in os.listdir(out) if not n.startswith((".", "_"))]) == 1


def test_clean_job_outputs_agree(spark, data_root, scratch_dir):
    prefix = os.path.join(scratch_dir, "clean")
    stored = jobs.clean_job(spark, f"{data_root}/odd/flights_raw.parquet", prefix, "keep_cancelled")
    assert stored.columns == list(FLIGHT_COLUMNS)
    from tarmac.sources.records import read_clean_csv

    csv_rows = read_clean_csv(spark, prefix + "_csv").collect()
    expected = [tuple(None if (i == 8 and v == "") else v for i, v in enumerate(r)) for r in stored.collect()]
    assert_same_bag(csv_rows, expected)
    strict = as_bag(jobs.clean_job(spark, f"{data_root}/odd/flights_raw.parquet", prefix, "strict").collect())
    kept = as_bag(read_records(spark, prefix + "_parquet").collect())
    assert kept == strict


def test_raw_csv_export_reads_like_parquet(spark, data_root, scratch_dir):
    raw = spark.read.parquet(f"{data_root}/odd/flights_raw.parquet")
    path = os.path.join(scratch_dir, "raw_csv")
    raw.drop("loaded_at").write.option("header", True).csv(path)
    from_csv = select_flight_columns(read_raw_export(spark, path, "csv"))
    from_parquet = select_flight_columns(raw)
    fix = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_bag(fix(from_csv.collect()), fix(from_parquet.collect()))


def test_preview_is_first_rows_in_key_order(spark, data_root):
    from tarmac.sinks.preview import band_preview, carrier_preview

    records = read_records(spark, f"{data_root}/sf0.01/flight_records.parquet")
    full = sorted(band_report(records).collect(), key=lambda r: (r.origin, r.month))
    assert band_preview(band_report(records)).collect() == full[:10]
    c = carrier_report(records)
    fullc = sorted(c.collect(), key=lambda r: (r.op_unique_carrier, r.origin))
    assert carrier_preview(c).collect() == fullc[:10]
    tiny = records.limit(0)
    assert band_preview(band_report(tiny)).count() == 0


def test_month_set_is_exact_for_any_integer(spark):
    from tarmac.schema import FLIGHT_SCHEMA

    rows = [(m, "AA", 1, "JFK", "LAX", 1.0, 1.0, 0, None) for m in (-3, 0, 7, 7, 100, 2147483647)]
    r = carrier_report(spark.createDataFrame(rows, FLIGHT_SCHEMA)).first()
    assert r.months == [-3, 0, 7, 100, 2147483647]
    assert r.flights == 6


def test_every_line_accounted_once(spark, data_root):
    from tarmac.sources.lines import flight_line_rejects, parse_flight_lines, read_lines

    lines = read_lines(spark, f"{data_root}/odd/flight_lines.parquet", "parquet")
    assert parse_flight_lines(lines).count() + flight_line_rejects(lines).count() == lines.count()
    reasons = {r.reason for r in flight_line_rejects(lines).select("reason").distinct().collect()}
    assert reasons <= {"blank", "short", "bad_month", "bad_flag"}
    assert lines.where(F.col("value").isNull()).count() == 0


def test_reports_agree_across_storage_formats(spark, data_root, scratch_dir):
    """The band and carrier reports of cleaned rows are the same whether the
    rows are read from Parquet, from the headerless CSV by declared schema,
    from the CSV as positional text lines, or through the external table."""
    from tarmac.sources.lines import read_flight_lines
    from tarmac.sources.records import read_clean_csv

    prefix = os.path.join(scratch_dir, "clean")
    stored = jobs.clean_job(spark, f"{data_root}/odd/flights_raw.parquet", prefix, "keep_cancelled")
    from_csv = read_clean_csv(spark, prefix + "_csv")
    from_text = read_flight_lines(spark, prefix + "_csv", "text")
    from_table = register_external_table(spark, "clean_flights_for_formats", prefix + "_parquet")
    bands = as_bag(band_report(stored).collect())
    carriers = as_bag(carrier_report(stored).collect())
    for df in (from_csv, from_text, from_table):
        assert as_bag(band_report(df).collect()) == bands
        assert as_bag(carrier_report(df).collect()) == carriers


def test_band_counts_and_cancellations_add_up(base):
    """On strictly cleaned rows with 0/1 flags every row is in exactly one
    band or cancelled."""
    zero_one = base.where(F.col("cancelled").isin(0, 1))
    totals = band_report(zero_one).agg(
        F.sum("flights_low").alias("low"), F.sum("flights_medium").alias("medium"), F.sum("flights_high").alias("high")
    ).first()
    cancelled = zero_one.where(F.col("cancelled") == 1).count()
    assert totals.low + totals.medium + totals.high + cancelled == zero_one.count()


def test_line_numbers_follow_the_file_across_many_splits(spark, scratch_dir):
    # Made-up lines for the test, in a file cut into many small read splits.
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(3000)]
    with open(os.path.join(scratch_dir, "part-00000.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 10
        numbered = read_numbered_lines(spark, scratch_dir).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.line for r in numbered] == lines
    assert [r.line_no for r in numbered] == list(range(1, len(lines) + 1))


def test_keep_cancelled_only_adds_cancelled_rows(spark, data_root):
    raw = select_flight_columns(read_raw_export(spark, f"{data_root}/odd/flights_raw.parquet"))
    strict = as_bag(clean(raw, "strict").collect())
    kept = as_bag(clean(raw, "keep_cancelled").collect())
    assert not (strict - kept)
    added = kept - strict
    assert added and all(row[7] == 1 for row in added)


def test_record_lines_parse_back_to_the_records(spark, data_root):
    from tarmac.sinks.render import records_to_lines
    from tarmac.sources.lines import parse_flight_lines

    records = read_records(spark, f"{data_root}/odd/flight_records.parquet")
    back = as_bag(parse_flight_lines(records_to_lines(records)).collect())
    expected = as_bag(tuple(None if (i == 8 and v == "") else v for i, v in enumerate(r)) for r in records.collect())
    assert back == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_report_from_stored_partials_equals_the_report(spark, data_root, folder):
    from tarmac.operators.bands import band_cause_partials, band_report_ranked_from_partials

    records = read_records(spark, f"{data_root}/{folder}/flight_records.parquet")
    partials = band_cause_partials(records).checkpoint()
    assert as_bag(band_report_ranked_from_partials(partials).collect()) == as_bag(band_report(records).collect())
