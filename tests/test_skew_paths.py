"""With broadcasting turned off, the hot-key split join gives the same rows on real data."""

import pytest

from demandkit.operators import joins
from demandkit.plans import places, purchases


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("query", [places.coord_trips_with_places, purchases.purchase_in_sample_means,
                                   purchases.test_with_training_means])
def test_split_join_matches_broadcast(spark, sf001, monkeypatch, query):
    want = _rows(query(spark, sf001))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    got = _rows(query(spark, sf001))
    assert got == want
