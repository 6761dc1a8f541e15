"""Tokens, stop words, counters and line operators: fixtures, laws, plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.functions import sizing
from skein.operators import text as tx
from skein.plans import text as plans

# Lines made up for the test: tags, an empty and a blank line, a contraction.
FIXTURE_LINES = ["<dependency>a-b--c</dependency>", "", " ", "Dependency it's x;y"]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def words_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "word string")


def test_tokenize_example(spark):
    got = [r.word for r in tx.tokenize(lines_df(spark, ["<dependency>a-b--c</dependency>", "x;y"])).collect()]
    assert Counter(got) == Counter(["dependency", "a-b", "c", "dependency", "x;y"])


def test_delimiters_and_non_delimiters(spark):
    line = 'a=b<c>d"e\'f.g/h?i!j{k}l$m,n|o:p q--r\ts;t[u]v\\w x-y'
    got = [r.word for r in tx.tokenize(lines_df(spark, [line])).collect()]
    assert got == list("abcdefghijklmnopq") + ["r\ts;t[u]v\\w x-y"]


def test_word_job_fixture(spark):
    lines, stops = lines_df(spark, FIXTURE_LINES), words_df(spark, ["dependency"])
    got = [r.word for r in tx.extract_words(lines, stops).collect()]
    assert Counter(got) == Counter(["a-b", "c", "Dependency", "it", "s", "x;y"])
    assert tuple(tx.text_counters(lines, stops).first()) == (4, 1, 8, 2)


def test_large_stop_list_takes_the_join_path(spark, monkeypatch, small_root):
    monkeypatch.setattr(sizing, "MAX_INLINE_VALUES", 1)
    lines, stops = lines_df(spark, FIXTURE_LINES), words_df(spark, ["dependency", "it", "it"])
    got = [r.word for r in tx.extract_words(lines, stops).collect()]
    assert Counter(got) == Counter(["a-b", "c", "Dependency", "s", "x;y"])
    assert tuple(tx.text_counters(lines, stops).first()) == (4, 1, 8, 3)
    empty = tx.text_counters(lines_df(spark, []), stops).first()
    assert tuple(empty) == (0, 0, 0, 0)


def test_counters_on_no_lines(spark):
    assert tuple(tx.text_counters(lines_df(spark, []), words_df(spark, ["a"])).first()) == (0, 0, 0, 0)


def test_kept_plus_removed_is_all_tokens(spark, odd_root):
    counters = plans.text_counters(spark, odd_root).first()
    assert counters.tokens == plans.tokenize(spark, odd_root).count()
    kept = plans.extract_words(spark, odd_root).count()
    assert kept + counters.removed == counters.tokens
    freq = plans.word_frequencies(spark, odd_root)
    assert freq.agg(F.sum("count")).first()[0] == kept


def test_initials_use_code_points(spark):
    lines = lines_df(spark, ["\U0001F600 smile", "", "Hello", "hello", " x"])
    got = {r.initial: r.lines for r in tx.lines_by_initial(tx.lowercase_lines(lines)).collect()}
    assert got == {"\U0001F600": 1, "": 1, "h": 2, " ": 1}


def test_prefix_is_literal_and_case_sensitive(spark):
    lines = lines_df(spark, ["Hello a", "hello b", " Hello c", "Hello", "He.lo"])
    assert [r.value for r in tx.filter_prefix(lines, "Hello").collect()] == ["Hello a", "Hello"]
    assert tx.filter_prefix(lines, "He.").count() == 1
    assert tx.filter_prefix(lines, "").count() == 5


def test_non_empty_keeps_blank_lines(spark):
    got = [r.value for r in tx.filter_non_empty(lines_df(spark, ["", " ", "\t", "a"])).collect()]
    assert got == [" ", "\t", "a"]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_distinct_lines_do_not_depend_on_partitions(spark, small_root, parts):
    lines = plans.sms_lines(spark, small_root).repartition(parts)
    assert sorted(r.value for r in tx.distinct_lines(lines).collect()) == sorted(
        {r.value for r in plans.sms_lines(spark, small_root).collect()}
    )


def test_word_job_has_no_shuffle(spark, small_root):
    words = tx.extract_words(plans.sms_lines(spark, small_root), plans.stop_words(spark, small_root))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_text_files_round_trip(spark, odd_root):
    source = Counter(r.value for r in plans.sms_lines(spark, odd_root).collect())
    assert Counter(r.value for r in plans.text_scan(spark, odd_root).collect()) == source
    assert Counter(r.value for r in plans.text_copy(spark, odd_root).collect()) == source


def test_text_copy_refuses_existing_destination(spark, small_root, tmp_path):
    from skein.sources.files import copy_text

    source = plans.export_sms_files(spark, small_root)
    dest = tmp_path / "copy"
    dest.mkdir()
    (dest / "keep.txt").write_text("untouched\n")
    with pytest.raises(Exception):
        copy_text(spark, source, str(dest))
    assert sorted(p.name for p in dest.iterdir()) == ["keep.txt"]


def test_sensor_line_words_drop_only_the_probe_stop_words(spark, small_root):
    words = plans.sensor_line_words(spark, small_root)
    assert words.where(F.col("word").isin("dependency", "dependencies")).count() == 0
    assert words.where(F.col("word") == "").count() == 0
    assert words.where(F.col("word") == "uuid").count() == 0


def test_exported_files_keep_line_order(spark, small_root):
    import glob
    import os
    from urllib.parse import unquote

    from skein.sources.tables import read_table

    dest = plans.export_sms_files(spark, small_root)
    local = dest.removeprefix("file:")
    stored = read_table(spark, small_root, "sms_lines").orderBy("file_name", "line_no").collect()
    want: dict[str, list[str]] = {}
    for r in stored:
        want.setdefault(r.file_name, []).append(r.value)
    got = {}
    for folder in glob.glob(os.path.join(local, "file_name=*")):
        lines: list[str] = []
        parts = sorted(f for f in glob.glob(os.path.join(folder, "part-*")) if not f.endswith(".crc"))
        assert len(parts) == 1
        for part in parts:
            with open(part, encoding="utf-8", newline="") as fh:
                lines += fh.read().split("\n")[:-1]
        got[unquote(os.path.basename(folder).split("=", 1)[1])] = lines
    assert got == want


def test_a_large_file_is_split_into_ordered_parts(spark, tmp_path):
    import glob

    from skein.sources.files import read_lines, write_grouped_lines

    # One large and two small files of numbered lines, made up for the test.
    rows = [("big", i, f"b{i}") for i in range(3000)] + [("s1", i, f"x{i}") for i in range(5)] + [("s2", 0, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    dest = str(tmp_path / "files")
    write_grouped_lines(df, dest, lines_per_part=500, slices=6)
    parts = sorted(f for f in glob.glob(dest + "/file_name=big/part-*") if not f.endswith(".crc"))
    assert len(parts) > 1
    for small in ("s1", "s2"):
        assert len([f for f in glob.glob(f"{dest}/file_name={small}/part-*") if not f.endswith(".crc")]) == 1
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert text.split("\n")[:-1] == [f"b{i}" for i in range(3000)]
    assert Counter(r.value for r in read_lines(spark, dest).collect()) == Counter(r[2] for r in rows)


def test_probe_csv_words_match_python(spark, tmp_path):
    import glob
    import re

    from skein.functions.text import TOKEN_DELIMITERS
    from skein.sources.files import read_lines, write_csv

    # Probe rows made up for the test: a stop word, a null, blanks and a quote.
    rows = [
        (1, "ab12", "dependency check", None),
        (2, None, "  spaced  ", 'say "hi", dependencies'),
        (3, "cd34", "", "Dependency x;y"),
    ]
    probes = spark.createDataFrame(rows, "uuid bigint, user_id string, version string, app_label string")
    dest = str(tmp_path / "csv")
    write_csv(probes, dest)
    stops = words_df(spark, plans.PROBE_STOP_WORDS)
    got = Counter(r.word for r in tx.extract_words(read_lines(spark, dest), stops).collect())
    text_lines = []
    for part in glob.glob(dest + "/part-*.csv"):
        with open(part, encoding="utf-8", newline="") as fh:
            text_lines += fh.read().split("\n")[:-1]
    tokens = [t for line in text_lines if line for t in re.split(TOKEN_DELIMITERS, line) if t]
    want = Counter(t for t in tokens if t not in plans.PROBE_STOP_WORDS)
    assert got == want and got["Dependency"] == 1 and "dependency" not in got


def test_lowercase_ignores_locale_sensitive_rules(spark):
    got = tx.lowercase_lines(lines_df(spark, ["TITLE İ I JĮÌÍĨ É"])).first().value
    assert got == "title i i jįìíĩ é"
