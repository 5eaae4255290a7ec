"""Every job that has a DuckDB statement beside it must return the same rows.

Runs on the smallest generated tables and on the small tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import oracle
import pytest

from pulseframe.plans import activity, erasure, figures, habits, incremental, landing, overlaps, refresh, summary, vitals
from pulseframe.streaming import jobs as streams
from pulseframe.streaming import silences

MODULES = (summary, landing, activity, vitals, overlaps, incremental, erasure, refresh, streams, habits, figures, silences)


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            sql = getattr(mod, name.upper() + "_SQL", None)
            if callable(fn) and isinstance(sql, str):
                yield pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}")


PAIRS = list(_pairs())


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_statement(spark, dataset, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    con = oracle.duck(tables_dir)
    problem = oracle.diff(job(spark, tables_dir), con, sql)
    assert not problem, problem
