"""SMS probe lines as CSV records."""

from __future__ import annotations

import numpy as np
import pytest

from skein.operators import contacts
from skein.operators.contacts import contact_ranks
from skein.operators.sms import SMS_HEADER, csv_fields
from skein.plans import sms as plans
from skein.sources.tables import read_table

LINES = {
    "a,b": ["a", "b"],
    "": [""],
    '"a,b","c""d",': ["a,b", 'c"d', ""],
    '"",""""': ["", '"'],
    'a,"",b': ["a", "", "b"],
    ' "a"': None,
    'a"b,c': None,
    '"a"b,c': None,
    '"a,b': None,
    'x\x01s,"\x01"': ["x\x01s", "\x01"],
    ",,": ["", "", ""],
}


def test_fields_of_a_csv_line(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert {r.line: r.fields for r in rows.select("line", csv_fields("line").alias("fields")).collect()} == LINES


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_every_line_is_a_record_a_header_or_set_aside(spark, root, request, tmp_path):
    root = request.getfixturevalue(root)
    lines = read_table(spark, root, "sms_lines")
    records = plans.parse_sms_records(spark, root, quarantine=f"{tmp_path}/rejected")
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    headers = lines.where(lines.value == SMS_HEADER)
    assert records.count() + rejected.count() + headers.count() == lines.count()
    assert rejected.exceptAll(lines).count() == 0 and rejected.columns == lines.columns
    assert plans.sms_device_context(spark, root).count() == records.count()


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_contact_ranks_solve_their_equations(spark, root, request):
    root = request.getfixturevalue(root)
    records = plans.parse_sms_records(spark, root).where("contact_id is not null").drop("line_id").distinct()
    pairs = [(("user", r.user_id), ("contact", r.contact_id)) for r in records.collect()]
    persons = sorted({p for pair in pairs for p in pair})
    place = {p: i for i, p in enumerate(persons)}
    links = np.zeros((len(persons), len(persons)))
    for a, b in pairs:
        links[place[a], place[b]] += 1
        links[place[b], place[a]] += 1
    messages = links.sum(axis=0)
    exact = np.linalg.solve(np.eye(len(persons)) - 0.85 * links / messages, np.full(len(persons), 0.15 / len(persons)))
    got = {(r.kind, r.id): r for r in plans.central_contacts(spark, root).collect()}
    assert sorted(got) == persons and [got[p].messages for p in persons] == messages.tolist()
    assert np.allclose([got[p]["rank"] for p in persons], exact, rtol=0.005, atol=0)


def test_contact_ranks_of_no_records(spark, odd_root):
    records = plans.parse_sms_records(spark, odd_root).where("false")
    assert contact_ranks(records).count() == 0


@pytest.mark.parametrize("most", [contacts.MAX_BROADCAST_ROWS, 0])
def test_links_between_contacts_are_never_broadcast(spark, small_root, monkeypatch, most):
    plans_written, write = [], contacts._written

    def written(df, label):
        plans_written.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    records = plans.parse_sms_records(spark, small_root)
    want = {(r.kind, r.id): r["rank"] for r in contact_ranks(records).collect()}
    monkeypatch.setattr(contacts, "_written", written)
    monkeypatch.setattr(contacts, "MAX_BROADCAST_ROWS", most)
    ranks = contact_ranks(records)
    plans_written.append(ranks._jdf.queryExecution().executedPlan().toString())
    # The links, or what was summed from them, are the left side of every join.
    joins = "\n".join(plans_written)
    assert "BuildLeft" not in joins and ("BroadcastHashJoin" in joins) == (most > 0)
    assert {(r.kind, r.id): r["rank"] for r in ranks.collect()} == pytest.approx(want, rel=1e-9)
