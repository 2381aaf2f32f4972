"""Every named query with independent SQL gives the same rows as DuckDB running
that SQL over the same raw tables."""

import importlib

import pytest

from tests.compare import assert_same

MODULES = ["analysis", "silver", "archive", "feeds", "followup", "movement", "erasure", "streams"]


def _cases():
    cases = []
    for name in MODULES:
        mod = importlib.import_module(f"motionlake.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                query = attr[: -len("_SQL")].lower()
                fn = getattr(mod, query, None)
                if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
                    cases.append((name, query))
    return cases


CASES = _cases()


def test_every_module_has_independent_sql():
    assert len(CASES) >= 50


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", CASES)
def test_query_matches_independent_sql(spark, data_root, table_set, module, query):
    mod = importlib.import_module(f"motionlake.plans.{module}")
    tables_dir = f"{data_root}/{table_set}"
    assert_same(getattr(mod, query)(spark, tables_dir), getattr(mod, f"{query.upper()}_SQL"), tables_dir)
