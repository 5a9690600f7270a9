"""Every job that has expected-result SQL must return the same bag of rows as DuckDB, on the
sf0.01 tables and on the small tables full of nulls, repeats and repeated keys."""

import os

import pytest

from flowlens.plans import calls, cars, ingest, mail, measures, points, rides_state, taxi
from flowlens.plans.expected import expected_sql

from .compare import assert_same_bag, duck_rows, duck_views, spark_rows

PLAN_MODULES = (taxi, mail, measures, cars, calls, rides_state, ingest, points)
SQL = expected_sql()
DATASETS = ("sf0.01", "odd")


def job(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


_CONNECTIONS = {}


def duck_for(data_dir):
    if data_dir not in _CONNECTIONS:
        _CONNECTIONS[data_dir] = duck_views(data_dir)
    return _CONNECTIONS[data_dir]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(name, dataset, spark, data_root):
    data_dir = os.path.join(data_root, dataset)
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(duck_for(data_dir), SQL[name])
    assert_same_bag(got, want, rel=1e-6, abs_tol=1e-6, label=f"{name}@{dataset}")
