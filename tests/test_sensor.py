"""Probe table jobs: conversions, snapshots, views, required fields, user code."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import tables as tb
from skein.plans import sensor as plans
from skein.sources.files import read_csv, restore_snapshot, write_csv, write_snapshot
from skein.sources.tables import read_table


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_csv_conversion_is_lossless_and_stable(spark, odd_root):
    source = read_table(spark, odd_root, "sensor_readings").drop("core_freqs")
    converted = plans.sensor_csv_to_parquet(spark, odd_root)
    assert converted.schema.simpleString() == source.schema.simpleString()
    assert rows(converted) == rows(source)
    assert len(converted.inputFiles()) == 1


def test_snapshot_binds_by_name_and_refuses_missing_names(spark, odd_root, tmp_path):
    restored = plans.sensor_snapshot_roundtrip(spark, odd_root)
    assert rows(restored) == rows(read_table(spark, odd_root, "sensor_readings").select(*plans.IDENTITY_COLUMNS))
    path = str(tmp_path / "snap")
    write_snapshot(read_table(spark, odd_root, "sensor_readings").select(*plans.IDENTITY_COLUMNS), path)
    with pytest.raises(ValueError):
        restore_snapshot(spark, path, "UserId string, uuid bigint, version string, time_stemp timestamp")


def test_view_names_are_identifiers(spark, small_root):
    got = plans.sensor_sql_view(spark, small_root, view="first-case", preview=1)
    assert got.count() == read_table(spark, small_root, "sensor_readings").count()
    tricky = tb.query_view(spark, spark.range(3), "a`b; DROP")
    assert tricky.count() == 3


def test_schema_report(spark, small_root):
    got = [tuple(r) for r in plans.schema_report(spark, small_root).collect()]
    names = (
        "uuid user_id version time_stemp received_at cpu_total battery_level battery_temp "
        "memory_free screen_on traffic_rx wifi_ssid app_label core_freqs"
    ).split()
    types = (
        "bigint string string timestamp timestamp double int double bigint boolean bigint string string array<int>"
    ).split()
    assert got == [(i + 1, n, t, True) for i, (n, t) in enumerate(zip(names, types))]


def test_required_fields_split(spark, odd_root, tmp_path):
    source = read_table(spark, odd_root, "sensor_readings")
    accepted = plans.validate_required_fields(spark, odd_root, quarantine=f"{tmp_path}/rejected")
    for name in plans.REQUIRED_FIELDS:
        assert accepted.schema[name].nullable is False
    complete = tb.required_ok(plans.REQUIRED_FIELDS)
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() > 0
    assert rows(rejected) == rows(source.where(~complete))
    assert rows(accepted) == rows(source.where(complete))


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    table = spark.createDataFrame([(1, 2.5, "x"), (2, None, "y")], "a int, b double, c string")
    write_csv(table, f"{tmp_path}/csv")
    read = read_csv(spark, f"{tmp_path}/csv")
    assert read.dtypes == table.dtypes and rows(read) == rows(table)


@pytest.mark.parametrize("n", [1, 3, 10])
def test_repartition_rows_writes_n_files(spark, odd_root, n, monkeypatch, tmp_path):
    source = read_table(spark, odd_root, "sensor_readings")
    got = plans.repartition_rows(spark, odd_root, n=n)
    assert len(got.inputFiles()) == n
    assert rows(got) == rows(source)


def test_map_rows_equals_posexplode(spark, odd_root):
    want = read_table(spark, odd_root, "sensor_readings").select(
        "uuid", F.posexplode("core_freqs").alias("core", "mhz")
    )
    assert rows(plans.map_rows(spark, odd_root)) == rows(want)


def test_map_partitions_sets_up_once_per_partition(spark, small_root):
    lines = read_table(spark, small_root, "sms_lines").select("line_id", "value").repartition(4)
    calls = spark.sparkContext.accumulator(0)

    def setup():
        calls.add(1)
        return plans.compile_delimiters()

    got = tb.map_partitions(lines, setup, plans.count_tokens, "line_id bigint, tokens bigint")
    assert got.count() == lines.count()
    assert calls.value == 4


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from skein.sources.files import read_csv, write_csv

    # Values made up for the test: line breaks, quotes, separators, blanks, nulls.
    rows = [
        (1, "line one\nline two", ' "quoted", ', None),
        (2, "", "   ", "tab\there"),
        (3, None, "carriage\r\nreturn", "ünï, 名"),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    dest = str(tmp_path / "csv")
    write_csv(df, dest, files=2)
    back = read_csv(spark, dest, schema=df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
