"""Every query with a SQL statement of its result, compared in DuckDB."""

import pytest

from offerlens.plans import attribution_queries, customer_queries, report_queries, segment_queries, split_queries
from tests.oracle import duck, same_rows

MODULES = [split_queries, attribution_queries, customer_queries, segment_queries, report_queries]
NAMED_SQL = {
    "load_offer_catalog": "CLEANED_CATALOG_SQL",
    "load_customer_profiles": "CLEANED_PROFILE_SQL",
    "load_event_log": "PARSED_LOG_SQL",
    "quarantine_bad_events": "QUARANTINE_SQL",
}


def pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != mod.__name__:
                continue
            sql_name = NAMED_SQL.get(name, name.upper() + "_SQL")
            if hasattr(mod, sql_name):
                out.append(pytest.param(fn, getattr(mod, sql_name), id=name))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", pairs())
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = query(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    ok, why = same_rows(got, expected)
    assert ok, why


def test_every_sql_has_a_query():
    assert len(pairs()) >= 66
