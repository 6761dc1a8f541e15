"""Plan shape of every job: Python only where Spark has no function for the work, no pairwise joins."""

from __future__ import annotations

import inspect

import pytest
from helpers import data_root

from skein.plans import catalogue, sensor, sms, streams, text, topics

# Jobs that run user code, and one that needs Unicode normal forms, which Spark SQL lacks.
IN_PYTHON = {"map_rows", "map_partitions", "merge_publisher_names"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def jobs():
    for module in (catalogue, sensor, sms, streams, text, topics):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_have_defaults = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and rest_have_defaults:
                if name in ("records", "commits", "sensor", "sms_lines", "stop_words"):
                    continue
                yield pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


@pytest.mark.parametrize("job", list(jobs()))
def test_plan_shape(spark, job):
    result = job(spark, data_root("sf0.001"))
    if not hasattr(result, "_jdf"):
        return
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in FORBIDDEN)
    if job.__name__ not in IN_PYTHON:
        assert not any(op in plan for op in PYTHON)
