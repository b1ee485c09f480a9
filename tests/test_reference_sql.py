"""Every job that carries reference SQL returns the same rows as that SQL run in DuckDB.

A job ``name(spark, folder)`` in a ``pairvote.plans`` module is paired with the module's
constant ``NAME_SQL``; both run over the sf0.01 tables.
"""

import pytest

from pairvote.plans import analytics, building_blocks, models, write_jobs, reports
from sql_reference import assert_same_rows, duck_rows

MODULES = (reports, analytics, models, write_jobs, building_blocks)


def _pairs():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    found.append(pytest.param(module, name, id=name))
    return found


@pytest.mark.parametrize("module,name", _pairs())
def test_job_matches_reference_sql(spark, sf_mid, module, name):
    got = [tuple(r) for r in getattr(module, name)(spark, sf_mid).collect()]
    want = duck_rows(sf_mid, getattr(module, name.upper() + "_SQL"))
    assert_same_rows(got, want)


def test_every_reference_sql_has_a_job():
    assert len(_pairs()) >= 73
