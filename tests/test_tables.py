"""Table basics on small frames built here: rows and schemas, joins, SQL functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators import tables as tb


def test_rows_under_a_non_null_schema_reject_nulls(spark):
    schema = "Name string not null, Age int not null"
    # Names and ages made up for the test.
    people = spark.createDataFrame([("A", 32), ("F G", 58), ("B", 35), ("H", 34), ("HI", 34)], schema)
    assert people.count() == 5 and not people.schema["Name"].nullable
    with pytest.raises(Exception):
        spark.createDataFrame([("A", None)], schema).collect()


def test_sql_function_adds_one_and_passes_null(spark):
    tb.register_increment(spark, "my_inc")
    got = spark.sql("SELECT x FROM (SELECT my_inc(id) AS x FROM range(1, 10)) WHERE x % 2 = 0 ORDER BY x").collect()
    assert [r.x for r in got] == [2, 4, 6, 8, 10]
    assert spark.sql("SELECT my_inc(CAST(NULL AS BIGINT)) AS x").first().x is None
    with pytest.raises(Exception):
        spark.sql("SELECT my_inc(9223372036854775807) AS x").collect()


def test_view_query_uses_a_quoted_name(spark):
    assert tb.quote_identifier("a`b") == "`a``b`"
    with pytest.raises(ValueError):
        tb.query_view(spark, spark.range(1), "")


def test_persisted_releases_the_cache(spark):
    df = spark.range(100)
    with tb.persisted(df) as kept:
        assert kept.count() == 100
        assert kept.storageLevel.useMemory
    assert not df.storageLevel.useMemory and not df.storageLevel.useDisk


def test_rows_from_typed_records(spark):
    from dataclasses import astuple, dataclass

    @dataclass
    class Person:
        name: str
        age: int

    # People made up for the test, with a repeated name.
    people = [Person("A", 32), Person("B", 35), Person("A", 31), Person("F G", 58)]
    df = spark.createDataFrame([astuple(p) for p in people], "name string, age int")
    assert [tuple(r) for r in df.collect()] == [astuple(p) for p in people]
    assert df.schema.simpleString() == "struct<name:string,age:int>"
