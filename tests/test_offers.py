"""Offers of new products, and slices of the shuffled purchases."""

from collections import Counter, defaultdict

from demandkit.operators.ordering import number_rows, slice_rows
from demandkit.plans import sampling
from demandkit.plans.offers import new_product_offers, offers_beyond
from demandkit.sources.tables import read_table


def test_offers_are_new_and_complete(spark, sf001):
    train = read_table(spark, sf001, "purchase_train").select("user_id", "product_id", "purchase").collect()
    owned = defaultdict(set)
    for r in train + read_table(spark, sf001, "purchase_test").select("user_id", "product_id").collect():
        owned[r["user_id"]].add(r["product_id"])
    amounts = defaultdict(list)
    for r in train:
        amounts[r["product_id"]].append(r["purchase"])
    offers = defaultdict(list)
    for r in new_product_offers(spark, sf001).collect():
        offers[r["user_id"]].append((r["rank"], -r["predicted_purchase"], r["product_id"]))
    for user, has in owned.items():
        got = sorted(offers.pop(user, []))
        assert len(got) == min(5, len(amounts.keys() - has)) == len({p for *_, p in got})
        assert [g[1:] for g in got] == sorted(g[1:] for g in got) and [g[0] for g in got] == list(range(1, len(got) + 1))
        assert not has & {p for *_, p in got}
    assert not offers


def test_offers_follow_a_customers_taste(spark):
    # two kinds of customers and products; each kind spends ten times as much on its own kind, and one product of it is left
    bought = [(u, f"{'ab'[p % 2]}{p:02}", 1000 if u % 2 == p % 2 else 100) for u in range(40) for p in range(40) if (u // 2 + p // 2) % 8]
    rows = spark.createDataFrame(bought, "user_id long, product_id string, purchase long")
    # customer 99 has no labelled purchase and gets offers all the same
    seen = rows.select("user_id", "product_id").union(spark.createDataFrame([(99, "a00")], "user_id long, product_id string"))
    best = {r["user_id"]: r for r in offers_beyond(rows, seen, k=2, tastes=2).where("rank = 1").collect()}
    assert len(best) == 41
    assert all(best[u]["product_id"][0] == "ab"[u % 2] and best[u]["predicted_purchase"] > 500 for u in range(40))
    assert offers_beyond(rows.limit(0), seen).count() == 0


def test_slices_cover_the_purchases_once(spark, sf0001):
    rows = read_table(spark, sf0001, "purchase_train")
    n = rows.count()
    sliced = sampling.slice_purchase_rows(spark, sf0001, seed=3)
    got = sliced.collect()
    assert sorted(r["row_idx"] for r in got) == list(range(n))
    assert all((r["slice"] - 1) * n // 5 <= r["row_idx"] < r["slice"] * n // 5 for r in got)
    assert Counter(tuple(r)[2:] for r in got) == Counter(map(tuple, rows.collect()))
    second = slice_rows(sampling.shuffle_purchase_rows(spark, sf0001, seed=3), n // 5, 2 * n // 5)
    assert sorted(map(tuple, second.collect()), key=repr) == sorted((tuple(r)[1:] for r in got if r["slice"] == 2), key=repr)


def test_rows_are_numbered_in_order(spark):
    values = [(i * 37 % 101,) for i in range(101)]
    got = number_rows(spark.createDataFrame(values, "v int").repartition(7), "v").collect()
    assert {r["v"]: r["row_no"] for r in got} == {v: v + 1 for v in range(101)}
