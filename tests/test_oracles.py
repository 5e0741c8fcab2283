"""Every query that has a DuckDB statement gives the same rows as that statement."""

import importlib

import pytest

from conftest import assert_same_rows

MODULES = ["coord_reports", "zone_reports", "feed_checks", "purchases", "geocoding", "loading",
           "places", "unify", "demandkit.streaming.daily_counts"]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(name if "." in name else f"demandkit.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                query = attr[:-4].lower()
                if callable(getattr(mod, query, None)):
                    yield pytest.param(mod, query, getattr(mod, attr), id=query)


@pytest.mark.parametrize("mod,query,sql", list(_cases()))
def test_query_matches_sql(spark, sf001, mod, query, sql):
    assert_same_rows(getattr(mod, query)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("mod,query,sql", [c for c in _cases() if c.id in {
    "trips_per_day", "trips_by_month_hour", "duplicate_trip_rows", "feed_file_quality",
    "unmatched_zone_ids", "purchase_describe", "purchase_value_counts", "unseen_key_rates",
    "cache_conflicts", "load_coord_feed", "parse_trip_dates", "normalize_clock_times"}])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, mod, query, sql):
    assert_same_rows(getattr(mod, query)(spark, odd_dir), odd_dir, sql)
