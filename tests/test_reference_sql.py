"""Every query that has reference SQL must return exactly the rows DuckDB computes."""

import importlib
import os

import pytest

from lotflow.reference_sql import reference_sql
from tests.compare import same_rows
from tests.conftest import data_root

_MODULES = ["trace_jobs", "planning_jobs", "demand_jobs", "geo_jobs", "telemetry_jobs"]
_SQL = reference_sql()


def _job(name):
    for m in _MODULES:
        mod = importlib.import_module(f"lotflow.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _folders():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(_SQL))
def test_matches_reference_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    ok, msg = same_rows(_job(name)(spark, d), _SQL[name], d)
    assert ok, msg

