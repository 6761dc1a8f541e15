"""Sessions, clusters and states of phone users."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from skein.operators import readings as rd
from skein.plans import sensor as plans
from skein.sources.tables import read_table


def test_sessions_end_after_more_than_the_gap(spark):
    at = [dt.datetime(2025, 3, 1, 5, 50), dt.datetime(2025, 3, 1, 6, 10), dt.datetime(2025, 3, 1, 6, 40),
          dt.datetime(2025, 3, 1, 7, 10, 0, 1), dt.datetime(2025, 3, 2, 7, 0)]
    rows = [(i, "a", t, 10, True) for i, t in enumerate(at)]
    rows += [(0, "a", at[0], 10, True), (90, "a", dt.datetime(2025, 3, 1, 6, 55), 10, False), (91, None, at[0], 10, True)]
    readings = spark.createDataFrame(rows, "uuid long, user_id string, time_stemp timestamp, traffic_rx long, screen_on boolean")
    got = sorted(map(tuple, rd.screen_sessions(readings).collect()))
    assert got == [("a", at[0], at[2], 3, 30), ("a", at[3], at[3], 1, 10), ("a", at[4], at[4], 1, 10)]
    assert rd.screen_sessions(readings.where("false")).count() == 0


def test_users_are_in_their_nearest_cluster(spark, small_root):
    profiles = {r[0]: np.array(r[1:]) for r in rd.user_profiles(read_table(spark, small_root, "sensor_readings")).collect()}
    got = plans.device_clusters(spark, small_root).collect()
    assert sorted(r.user_id for r in got) == sorted(profiles)
    members = {c: np.array([profiles[r.user_id] for r in got if r.cluster == c]) for c in range(5)}
    centres = {c: m.mean(axis=0) for c, m in members.items()}
    assert all(len(m) for m in members.values())
    for r in got:
        away = {c: np.linalg.norm(profiles[r.user_id] - centre) for c, centre in centres.items()}
        assert abs(r.distance - away[r.cluster]) <= 0.01 * away[r.cluster] + 1e-9
        assert r.distance <= 1.01 * min(away.values()) + 1e-9


def test_clusters_of_few_or_no_users(spark):
    schema = "uuid long, user_id string, cpu_total double, battery_level int, battery_temp double, memory_free long"
    rows = [(1, "a", 1.0, 5, 20.0, 7), (2, "b", 3.0, 5, 20.0, 7), (3, "c", None, 5, 20.0, 7)]
    two = rd.device_clusters(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.user_id for r in two) == ["a", "b"] and two[0].cluster != two[1].cluster
    assert rd.device_clusters(spark.createDataFrame([], schema)).count() == 0


def test_active_users_are_close_to_exact_counts(spark, small_root):
    exact: dict[tuple, set] = {}
    for r in read_table(spark, small_root, "sensor_readings").where("user_id is not null").select("user_id", "time_stemp").collect():
        hour = r.time_stemp.replace(minute=0, second=0, microsecond=0)
        for period, start in [("hour", hour), ("day", hour.replace(hour=0)), ("month", hour.replace(day=1, hour=0))]:
            exact.setdefault((period, start), set()).add(r.user_id)
    got = {(r.period, r.start): r.users for r in plans.active_users(spark, small_root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(users - len(exact[k])) <= 0.05 * len(exact[k]) for k, users in got.items())


def test_app_sets_equal_a_count_of_all_subsets(spark):
    at, apps = dt.datetime(2025, 3, 1), ["chat", "map", "mail", "Chat", None]
    rows, sessions = [], []
    for i in range(60):
        used = [apps[(i * k) % 5] for k in (1, 2, 3, 7)][: 1 + i % 4]
        sessions.append({a for a in used if a})
        rows += [(len(rows) + j, f"user{i % 7}", at + dt.timedelta(hours=2 * i, minutes=5 * j), 1, True, a) for j, a in enumerate(used)]
    schema = "uuid long, user_id string, time_stemp timestamp, traffic_rx long, screen_on boolean, app_label string"
    readings = spark.createDataFrame(rows, schema).repartition(4)
    sessions = [s for s in sessions if s]
    counts = Counter(c for s in sessions for n in range(1, 5) for c in combinations(sorted(s), n))
    share = 0.1
    expected = {
        c: (n, n / len(sessions) / math.prod(counts[(a,)] / len(sessions) for a in c))
        for c, n in counts.items() if len(c) > 1 and n >= share * len(sessions)
    }
    got = {tuple(r.apps): (r.sessions, r.lift) for r in rd.apps_used_together(readings, share).collect()}
    assert got.keys() == expected.keys() and len(got) > 2
    for c, (n, lift) in got.items():
        assert n == expected[c][0] and math.isclose(lift, expected[c][1])
    assert rd.apps_used_together(readings.where("false")).count() == 0


def test_a_batch_loaded_again_or_half_before_changes_nothing(spark, small_root, tmp_path):
    readings = read_table(spark, small_root, "sensor_readings")
    path = f"{tmp_path}/table"
    rd.load_readings(readings.where("uuid % 3 = 0"), path)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        rd.load_readings(readings, path)
    table = spark.read.parquet(path)
    assert table.count() == table.select("uuid").distinct().count() == readings.select("uuid").distinct().count()
    assert {f: f.stat().st_mtime_ns for f in before} == before


def test_each_month_is_read_by_a_range_of_the_upload_time(spark, tmp_path, monkeypatch):
    received = ["2025-03-31 23:59:59.999999", "2025-04-01", "2025-04-30 12:00", "2025-12-31 23:59", "2026-01-01", "2026-01-01"]
    rows = spark.createDataFrame(list(enumerate(received)), "uuid long, received_at string")
    rows.withColumn("received_at", F.col("received_at").cast("timestamp")).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    batches, scans = [], []

    def load(batch, path):
        batches.append(sorted(r.uuid for r in batch.collect()))
        scans.append(batch._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(rd, "load_readings", load)
    plans.sensor_incremental_load(spark, str(tmp_path))
    assert batches == [[0], [1, 2], [3], [4, 5]]
    assert all("GreaterThanOrEqual(received_at," in scan.partition("PushedFilters")[2] for scan in scans)


def test_a_long_day_is_cut_into_files_without_a_pass_to_sample_it(spark, tmp_path, monkeypatch):
    schema = "uuid long, time_stemp timestamp, note string"
    rows = spark.range(40_000, numPartitions=4).selectExpr(
        "id as uuid", "timestamp'2025-03-01' + make_dt_interval(greatest(0, id - 39970)) as time_stemp", "sha2(string(id), 256) as note"
    )
    written, write = [], type(rows).write

    def noted(df):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        return write.fget(df)

    monkeypatch.setattr(type(rows), "write", property(noted))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        for part in ["uuid % 2 = 0", "true"]:
            rd.load_readings(rows.where(part), f"{tmp_path}/table")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    assert len(written) == 2 and not any("rangepartitioning" in plan for plan in written)
    assert len([*tmp_path.glob("table/measured_on=2025-03-01/*.parquet")]) > 4
    assert len([*tmp_path.rglob("*.parquet")]) < 100
    table = spark.read.schema(f"{schema}, measured_on date").parquet(f"{tmp_path}/table")
    assert table.count() == table.select("uuid").distinct().count() == 40_000
    assert table.select("measured_on").distinct().count() == 30


def test_readings_without_a_network_are_left_out_in_the_scan(spark, small_root):
    plan = plans.wifi_encounters(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    filters = [line.partition("DataFilters")[2] for line in plan.splitlines() if "FileScan" in line]
    assert filters and all("trim(wifi_ssid" in f for f in filters)


def generated_rows(df) -> int:
    """Rows that the explode steps of ``df`` made when it was last collected."""
    rows, nodes = 0, [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Generate":
            rows += node.metrics().apply("numOutputRows").value()
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    start, rng = dt.datetime(2025, 3, 1), np.random.default_rng(5)
    minute, window = dt.timedelta(minutes=1), dt.timedelta(minutes=10)
    rows = [
        (i, f"user{rng.integers(6)}", f"net{rng.integers(2)}", start + int(m) * minute) for i, m in enumerate(rng.integers(2000, size=400))
    ]
    # Just the window apart and one microsecond more, at a moment on a slice's border and before it.
    for i, at in enumerate([start, start + window, start + 2 * window - dt.timedelta(microseconds=1), start - window]):
        rows += [(1000 + 3 * i, "é", f"x{i}", at), (1001 + 3 * i, "z", f"x{i}", at + window),
                 (1002 + 3 * i, "Z", f"x{i}", at + window + dt.timedelta(microseconds=1))]
    odd = [rows[0], (2000, None, "net0", start), (2001, "user0", None, start), (2002, "user0", "", start), (2003, "user1", "  ", start), (2004, "user1", "net0", None)]
    readings = spark.createDataFrame(rows + odd, "uuid long, user_id string, wifi_ssid string, time_stemp timestamp")
    for most in [window, dt.timedelta(0)]:
        met: dict[tuple, list] = {}
        for (_, a, net, at), (_, b, other, then) in combinations(rows, 2):
            if a != b and net == other and abs(at - then) <= most:
                met.setdefault((min(a, b), max(a, b)), []).append((net, min(at, then), max(at, then)))
        expected = {
            pair: (len(m), len({net for net, _, _ in m}), min(first for _, first, _ in m), max(last for _, _, last in m)) for pair, m in met.items()
        }
        found = rd.wifi_encounters(readings, most)
        assert {(r.user_a, r.user_b): tuple(r)[2:] for r in found.collect()} == expected and expected
        assert generated_rows(found) < 1.8 * len(rows)
    assert rd.wifi_encounters(readings.where("false")).count() == 0
