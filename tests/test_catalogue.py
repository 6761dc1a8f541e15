"""Catalogue parsing and reports: exact cases, laws and plan shape."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import catalogue as cat
from skein.plans import catalogue as plans
from skein.sources.tables import read_table


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_quote_blind_parser_cases(spark):
    # Catalogue lines made up for the test, one per parsing rule.
    cases = {
        "1,A,x,y,G,P,9": (1, "A", "P", "G"),
        "Rank,Name,x,y,Genre,Publisher": None,
        "2,A,x,y,G": None,
        "3,A,x,y,G,,": None,
        "4,A,x,y,G,,9": (4, "A", "", "G"),
        '5,"A, B",x,y,G,P': (5, '"A', "G", "y"),
        "6 ,A,x,y,G,P": None,
        "+7,A,x,y,G,P": (7, "A", "P", "G"),
        "8.0,A,x,y,G,P": None,
        "2147483648,A,x,y,G,P": None,
        "-2147483648,A,x,y,G,P": (-2147483648, "A", "P", "G"),
        "": None,
        ",,,,,,": None,
    }
    got = [tuple(r) for r in cat.parse_game_lines(lines_df(spark, list(cases))).collect()]
    assert Counter(got) == Counter(v for v in cases.values() if v is not None)


def test_repeated_lines_give_repeated_rows(spark):
    got = cat.parse_game_lines(lines_df(spark, ["1,A,x,y,G,P"] * 3)).count()
    assert got == 3


def test_explode_fields_keeps_inner_empties_and_drops_trailing(spark):
    got = [r.field for r in cat.explode_fields(lines_df(spark, ["a,,b,,", ",,,", "", "x"])).collect()]
    assert Counter(got) == Counter(["a", "", "b", "x"])


def test_games_by_publisher_fixture(spark):
    # Game rows made up for the test.
    games = spark.createDataFrame(
        [
            (1, "AAA", "EA", "Sport"),
            (1, "BBB", "EA", "Sport"),
            (1, "CCC", "EA", "Sport"),
            (1, "DDD", "Cybercraft", "Sport"),
        ],
        "rank int, name string, publisher string, genre string",
    )
    got = {r.publisher: r.games for r in cat.games_by_publisher(games).collect()}
    assert got == {"EA": 3, "Cybercraft": 1}


def test_genres_per_publisher_laws(spark, odd_root):
    games = read_table(spark, odd_root, "game_catalogue")
    report = cat.genres_per_publisher(cat.games_by_publisher_genre(games))
    doubled = cat.genres_per_publisher(cat.games_by_publisher_genre(games.unionAll(games)))
    assert Counter(map(tuple, report.collect())) == Counter(map(tuple, doubled.collect()))
    pairs = games.where(F.col("genre").isNotNull()).select("publisher", "genre").distinct().count()
    assert report.agg(F.sum("genres")).first()[0] == pairs
    nulls = [r for r in report.collect() if r.publisher is None]
    assert len(nulls) <= 1


def test_publisher_genre_report_order(spark, odd_root):
    rows = plans.games_by_publisher_genre(spark, odd_root).collect()

    def key(r):
        return (r.publisher is not None, r.publisher or "", r.games, r.genre is not None, r.genre or "")

    assert [tuple(r) for r in rows] == [tuple(r) for r in sorted(rows, key=key)]
    assert sum(r.games for r in rows) == read_table(spark, odd_root, "game_catalogue").where("name is not null").count()


def test_flagship_matches_direct_count(spark, odd_root):
    got = Counter(map(tuple, plans.genres_per_publisher(spark, odd_root).collect()))
    games = read_table(spark, odd_root, "game_catalogue")
    want = Counter(map(tuple, games.groupBy("publisher").agg(F.count_distinct("genre").alias("genres")).collect()))
    assert got == want


def _python_csv_games(lines_by_file):
    """Brute-force reading of the catalogue files with the standard csv module."""
    header = cat.CATALOGUE_HEADER
    out = []
    for lines in lines_by_file.values():
        for i, line in enumerate(lines):
            if i == 0 or line == "" or line == header:
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != 11:
                continue
            rank, name, platform, year, genre, publisher, *sales = fields
            import re

            if not re.fullmatch(r"[+-]?[0-9]+", rank) or not -(2**31) <= int(rank) < 2**31:
                continue
            if year != "N/A" and not re.fullmatch(r"[0-9]+", year):
                continue
            if not all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) for s in sales):
                continue
            out.append(
                (
                    int(rank),
                    name or None,
                    platform,
                    None if year == "N/A" else int(year),
                    genre or None,
                    publisher or None,
                    *[float(s) for s in sales],
                )
            )
    return out


def test_csv_scan_matches_python_csv(spark, odd_root):
    raw = read_table(spark, odd_root, "catalogue_lines").orderBy("file_name", "line_no").collect()
    by_file: dict[str, list[str]] = {}
    for r in raw:
        by_file.setdefault(r.file_name, []).append(r.value)
    got = plans.csv_scan(spark, odd_root)
    assert got.columns == cat.CATALOGUE_COLUMNS
    assert Counter(map(tuple, got.collect())) == Counter(_python_csv_games(by_file))


def test_csv_to_parquet_keeps_rows_names_and_types(spark, odd_root):
    scanned = plans.csv_scan(spark, odd_root)
    converted = plans.catalogue_csv_to_parquet(spark, odd_root)
    assert converted.schema.simpleString() == cat.GAME_SCHEMA.simpleString()
    assert len(converted.inputFiles()) == 1
    assert Counter(map(tuple, converted.collect())) == Counter(map(tuple, scanned.collect()))


def test_line_reconciliation_laws(spark, odd_root):
    rec = plans.catalogue_line_reconciliation(spark, odd_root).collect()
    assert all(r.parsed + r.rejected == r.lines and r.clean == (r.rejected == 1) for r in rec)
    report = plans.catalogue_line_report(spark, odd_root)
    assert sum(r.parsed for r in rec) == report.agg(F.sum("games")).first()[0]


def test_line_parsing_has_no_shuffle(spark, small_root):
    plan = plans.parse_games(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_inferred_types_equal_a_plain_reading(spark, root, request):
    root = request.getfixturevalue(root)
    header = cat.CATALOGUE_HEADER.split(",")
    lines = [r.value for r in read_table(spark, root, "catalogue_lines").select("value").collect()]
    records = [next(csv.reader([line])) for line in lines if line and line != cat.CATALOGUE_HEADER]
    expected = []
    for i, name in enumerate(header):
        values = [r[i] for r in records if len(r) > i and r[i]]
        whole = [int(v) if re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")) else None for v in values]
        decimal = all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v.strip(" ")) for v in values)
        fits = [all(n is not None and -(2**b) <= n < 2**b for n in whole) for b in (31, 63)] + [decimal]
        kind = next((t for t, ok in zip(["int", "bigint", "double"], fits) if ok and values), "string")
        expected.append((i + 1, name, kind, len(values)))
    assert [tuple(r) for r in plans.catalogue_inferred_types(spark, root).collect()] == expected


def test_latest_change_of_a_rank_wins(spark):
    at = dt.datetime(2025, 3, 1)
    changes = [("rank=1;op=delete", 0), ("rank=01;op=upsert", 1), ("rank=2;op=upsert", 0), ("rank=2;op=delete", 1),
               ("rank=3;op=delete ", 2), (f"rank={10**30};op=delete", 3)]
    records = spark.createDataFrame(
        [(v.encode(), at, 0, o) for v, o in changes], "value binary, timestamp timestamp, partition int, offset long"
    )
    sound, malformed = cat.split_changes(records)
    games = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "rank int, name string")
    assert sorted(r.name for r in cat.apply_changes(games, sound).collect()) == ["a", "d"]
    assert [bytes(r.value) for r in malformed.collect()] == [b"rank=3;op=delete "]


def test_a_line_of_blanks_is_a_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{cat.CATALOGUE_HEADER}\n12,a\n\n \t \n7,b\n")
    records = cat.read_catalogue_csv(spark, str(tmp_path), malformed=True)
    assert sorted(r.rank for r in records.collect()) == [" \t ", "12", "7"]
    assert cat.infer_types(records)["rank"] == "string"
    assert cat.infer_types(records.where("name is not null"))["rank"] == "int"


def test_spellings_of_a_publisher_share_the_usual_one(spark):
    names = ["Ubi", "ubi", "ubi", " UBI", "Ｕbi ", "Übi", "Strasse", "Straße", "A  B", "A B", "ﬁt", "FIT", None]
    games = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "publisher string, rank int")
    got = {r.publisher: (r.main_name, r.games) for r in cat.merge_publisher_names(games).collect()}
    assert got == {
        "Ubi": ("ubi", 1), "ubi": ("ubi", 2), " UBI": ("ubi", 1), "Ｕbi ": ("ubi", 1), "Übi": ("Übi", 1),
        "Strasse": ("Strasse", 1), "Straße": ("Strasse", 1), "A  B": ("A  B", 1), "A B": ("A B", 1), "ﬁt": ("FIT", 1), "FIT": ("FIT", 1),
    }
