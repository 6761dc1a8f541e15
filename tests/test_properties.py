"""Generated lines: Spark column functions agree with plain-Python statements of the rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skein.functions.text import TOKEN_DELIMITERS
from skein.operators import catalogue as cat
from skein.operators import text as tx

# Characters that matter to the rules (delimiters, near-delimiters, digits,
# signs, quotes, non-ASCII letters and an astral-plane symbol) plus plain letters.
ALPHABET = list(" =<>\"'./?!{}$,|:-;\t[]\\ +09aZéßİ\U0001F600")
lines = st.lists(st.text(alphabet=ALPHABET, max_size=24), max_size=25)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(line: str) -> list[str]:
    return [t for t in re.split(TOKEN_DELIMITERS, line) if t]


def python_fields(line: str) -> list[str]:
    """Comma split with trailing empty fields removed; '' and all-comma lines give []."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def python_game(line: str):
    f = python_fields(line)
    if len(f) < 6 or not re.fullmatch(r"[+-]?[0-9]+", f[0]) or not -(2**31) <= int(f[0]) < 2**31:
        return None
    return (int(f[0]), f[1], f[5], f[4])


@SETTINGS
@given(values=lines)
def test_tokens_match_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = Counter(r.word for r in tx.tokenize(df).collect())
    assert got == Counter(t for v in values for t in python_tokens(v))


@SETTINGS
@given(values=lines)
def test_fields_and_games_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert Counter(r.field for r in cat.explode_fields(df).collect()) == Counter(
        f for v in values for f in python_fields(v)
    )
    assert Counter(tuple(r) for r in cat.parse_game_lines(df).collect()) == Counter(
        g for g in map(python_game, values) if g is not None
    )


@SETTINGS
@given(values=lines, stops=st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=4), max_size=6))
def test_counters_match_python(spark, values, stops):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    stop_df = spark.createDataFrame([(w,) for w in stops], "word string")
    tokens = [t for v in values if v for t in python_tokens(v)]
    removed = sum(t in set(stops) for t in tokens)
    assert tuple(tx.text_counters(df, stop_df).first()) == (
        len(values),
        sum(v == "" for v in values),
        len(tokens),
        removed,
    )


NAME_CHARS = list("ab Z,\"'éß名-")
record = st.tuples(
    st.one_of(st.integers(-(2**31), 2**31 - 1).map(str), st.sampled_from(["+7", " 12", "8.0", "2147483648", "x"])),
    st.text(alphabet=NAME_CHARS, max_size=8),
    st.sampled_from(["PCX", "NX2", ""]),
    st.sampled_from(["1999", "N/A", "19x9", ""]),
    st.text(alphabet=NAME_CHARS, max_size=5),
    st.text(alphabet=NAME_CHARS, max_size=5),
    st.lists(st.sampled_from(["0.10", "1", ".5", "2.", "x", ""]), min_size=5, max_size=5),
)


@SETTINGS
@given(
    records=st.lists(record, max_size=15),
    extra=st.lists(st.sampled_from(["", "1,a,b", "header"]), max_size=3),
)
def test_catalogue_csv_matches_python_csv(spark, tmp_path_factory, records, extra):
    import csv
    import io

    from test_catalogue import _python_csv_games

    from skein.sources.files import write_grouped_lines

    def line(fields):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        return buf.getvalue()

    # Catalogue records made up for the test, with stray lines mixed in.
    body = [line([r[0], r[1], r[2], r[3], r[4], r[5], *r[6]]) for r in records]
    body += [cat.CATALOGUE_HEADER if e == "header" else e for e in extra]
    values = [cat.CATALOGUE_HEADER, *body]
    lines_ddl = "file_name string, line_no int, value string"
    df = spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(values)], lines_ddl)
    dest = str(tmp_path_factory.mktemp("csv") / "files")
    write_grouped_lines(df, dest)
    got = Counter(tuple(r) for r in cat.parse_catalogue_csv(spark, dest).collect())
    assert got == Counter(_python_csv_games({"f.csv": values}))


def model_runs(records, commits, runs, policy):
    """Plain-Python model of consecutive resumable reads of one topic by one group."""
    first, end = {}, {}
    for p, o in records:
        first[p] = min(first.get(p, o), o)
        end[p] = max(end.get(p, o + 1), o + 1)
    latest = {}
    for p, o, t in commits:
        if p not in latest or (t, o) > latest[p]:
            latest[p] = (t, o)
    position = {p: o for p, (t, o) in latest.items()}
    out = []
    for n in runs:
        if policy == "none" and any(p not in position for p in first):
            out.append(None)
            break
        start = {p: position[p] if p in position else (first[p] if policy == "earliest" else end[p]) for p in first}
        taken = sorted((o, p) for p, o in records if o >= start[p])[:n]
        out.append(sorted((p, o) for o, p in taken))
        moved = {}
        for o, p in taken:
            moved[p] = max(moved.get(p, -1), o + 1)
        if policy == "latest":
            for p in first:
                if p not in position and p not in moved:
                    moved[p] = end[p]
        position.update(moved)
    return out


offsets = st.lists(st.integers(0, 40), min_size=1, max_size=12, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    part0=offsets,
    part1=offsets,
    commits=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 45), st.integers(0, 3)), max_size=4),
    runs=st.lists(st.integers(0, 6), min_size=1, max_size=3),
    policy=st.sampled_from(["earliest", "latest", "none"]),
)
def test_resume_matches_model(spark, tmp_path_factory, part0, part1, commits, runs, policy):
    import datetime as dt

    from skein.operators import positions as pos
    from skein.sources.stores import CommitLog

    # Records and commits made up for the test: two partitions with offset gaps.
    records = [(0, o) for o in part0] + [(1, o) for o in part1]
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rec_df = spark.createDataFrame(
        [("t", p, o, None, b"v", t0, 0) for p, o in records],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int",
    )
    base = spark.createDataFrame(
        [("g", "t", p, o, t0 + dt.timedelta(hours=t), None) for p, o, t in commits],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, metadata string",
    )
    folder = tmp_path_factory.mktemp("resume")
    log = CommitLog(spark, str(folder / "commits"), base=base)
    got = []
    for i, n in enumerate(runs):
        try:
            taken = pos.consume_resume(rec_df, log, "g", "t", n, policy, str(folder / f"run{i}"))
        except pos.NoPositionError:
            got.append(None)
            break
        got.append(sorted((r.partition, r.offset) for r in taken.collect()))
    assert got == model_runs(records, commits, runs, policy)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    existing=st.dictionaries(st.sampled_from([("a", 0), ("a", 1), ("b", 0)]), st.integers(0, 30), max_size=3),
    outbox=st.lists(
        st.tuples(st.integers(1, 10_000), st.sampled_from([("a", 0), ("a", 1), ("b", 0), ("c", 2)])),
        max_size=40,
        unique_by=lambda m: m[0],
    ),
)
def test_publish_offsets_match_model(spark, tmp_path_factory, existing, outbox):
    import datetime as dt

    from skein.operators.publish import publish
    from skein.sources.stores import TopicStore

    # Topics, partitions and message ids made up for the test.
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame(
        [(t, p, last, None, b"x", t0, 0) for (t, p), last in existing.items()],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int",
    )
    messages = spark.createDataFrame(
        [(m, t, p, None, f"m{m}", t0) for m, (t, p) in outbox],
        "msg_id bigint, topic string, partition int, key string, value string, created_at timestamp",
    )
    store = TopicStore(spark, str(tmp_path_factory.mktemp("publish") / "store"), base=base)
    added = publish(store, messages)
    got = {(r.topic, r.partition, r.offset): r.value.decode() for r in added.collect()}
    want = {}
    for (t, p) in {target for _, target in outbox}:
        ids = sorted(m for m, target in outbox if target == (t, p))
        start = existing[(t, p)] + 1 if (t, p) in existing else 0
        want.update({(t, p, start + i): f"m{m}" for i, m in enumerate(ids)})
    assert got == want
