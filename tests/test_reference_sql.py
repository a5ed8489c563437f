"""Every query that has reference SQL returns the same rows as DuckDB does on the
same files, on regular data and on the table copy with nulls and repeats."""

import inspect

import pytest

from shopledger.plans import (accounts, analytics, customers, forecast, integrity, jobs, sales,
                              streams, trust)
from tests.compare import assert_same_rows

MODULES = [sales, trust, forecast, integrity, customers, analytics, jobs, streams, accounts]


def _cases():
    out = []
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append(pytest.param(fn, value, id=name[:-4].lower()))
    return out


CASES = _cases()


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_reference_sf001(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_reference_odd(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
