"""Plan guards for every job: no nested-loop or Cartesian join, no Python."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from newsprism import jobs

JOB_NAMES = sorted(name for name, fn in vars(jobs).items()
                   if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                   and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_plan_has_no_quadratic_join_or_stray_python(spark, smallest, name):
    plan = getattr(jobs, name)(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan)
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|PythonUDF", plan)
