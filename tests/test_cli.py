"""The command line runs the jobs with the same results as the library."""

from __future__ import annotations

import os

from conftest import as_bag
from tarmac.__main__ import main
from tarmac.operators.bands import band_report
from tarmac.sources.records import read_records


def test_clean_then_band_report(spark, data_root, scratch_dir, capsys):
    raw = f"{data_root}/sf0.001/flights_raw.parquet"
    prefix = os.path.join(scratch_dir, "clean")
    assert main(["clean", raw, prefix, "--policy", "keep_cancelled"]) == 0
    assert os.path.isdir(prefix + "_parquet") and os.path.isdir(prefix + "_csv")
    out = os.path.join(scratch_dir, "bands")
    assert main(["band-report", prefix + "_parquet", out]) == 0
    files = [n for n in os.listdir(out) if not n.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        body = fh.read().splitlines()
    expected = band_report(read_records(spark, prefix + "_parquet")).count()
    assert len(body) == expected + 1
    assert main(["preview", "band", prefix + "_parquet", "--rows", "3"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == 3


def test_carrier_report_with_rejects(spark, data_root, scratch_dir):
    lines_parquet = f"{data_root}/odd/flight_lines.parquet"
    out = os.path.join(scratch_dir, "carriers")
    rejects = os.path.join(scratch_dir, "rejects")
    assert main(["carrier-report", lines_parquet, out, "--lines-format", "parquet", "--rejects", rejects]) == 0
    reasons = as_bag(spark.read.parquet(rejects).select("reason").collect())
    assert set(r for (r,) in reasons) <= {"blank", "short", "bad_month", "bad_flag"}
    assert spark.read.text(out).count() > 0


def test_scale_rejects_unsupported_size(scratch_dir, capsys):
    assert main(["scale", os.path.join(scratch_dir, "missing"), scratch_dir, "25"]) == 2
    assert "unsupported size" in capsys.readouterr().err


def test_remaining_commands_write_their_outputs(spark, data_root, scratch_dir):
    raw = f"{data_root}/sf0.001/flights_raw.parquet"
    records = f"{data_root}/sf0.001/flight_records.parquet"
    out = lambda name: os.path.join(scratch_dir, name)
    assert main(["band-report-ranked", records, out("ranked"), "--table", "cli_ranked"]) == 0
    with open(os.path.join(out("ranked"), [n for n in os.listdir(out("ranked")) if n.startswith("part")][0])) as fh:
        assert fh.readline().startswith("ORIGIN\tMONTH\t")
    assert main(["scale", raw, out("samples"), "300"]) == 0
    assert sorted(os.listdir(out("samples"))) == ["flights_sample_300_csv", "flights_sample_300_parquet"]
    assert main(["raw-band-report", raw, out("raw_band"), out("raw_band_tsv"), "--policy", "keep_cancelled"]) == 0
    assert os.path.isdir(out("raw_band") + "_parquet") and os.path.isdir(out("raw_band_tsv"))
    assert main(["raw-carrier-report", raw, out("raw_car"), out("raw_car_lines")]) == 0
    first = spark.read.text(out("raw_car_lines")).first().value
    assert "\tVoliTotali:" in first and first.endswith("]")
    assert main(["preview", "carrier", records]) == 0
