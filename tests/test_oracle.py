"""Every job that has reference SQL beside it returns the same rows as that SQL run on DuckDB.

A job ``name`` in a plan module is paired with the module constant ``NAME_SQL``. Both
run on the same tables: a small scale and the table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from kestrel.plans import matches, places, ratings, reviews, trips
from tests.conftest import as_bag, duck, tables_dir

MODULES = [ratings, matches, trips, places, reviews]
FOLDERS = ["sf0.001", "odd"]


def _pairs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_checked_jobs():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = tables_dir(folder)
    got = as_bag(job(spark, path).collect())
    expected = as_bag(duck(path).execute(sql).fetchall())
    assert got == expected
