"""Recommendations: only new products, whole lists, and a hit share near that of best sellers."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from shopledger.operators.recommend import first_unbought, product_recommendations, ranked_products
from shopledger.plans import models
from shopledger.sources.tables import read_tables

CUTOFF = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_lists_hold_ten_new_products(spark, request, tmp_path, tables):
    location = request.getfixturevalue(tables)
    found = models.product_recommendations(spark, location, str(tmp_path / "model")).collect()
    t = read_tables(spark, location)
    catalog = {r.product_id for r in t["catalog_product"].collect()}
    bought = defaultdict(set)
    for r in (t["order_line"].join(t["purchase_order"], "order_id")
              .select("customer_id", "product_id", "order_date").collect()):
        if r.order_date < CUTOFF and r.product_id in catalog:
            bought[r.customer_id].add(r.product_id)
    lists = defaultdict(dict)
    for r in found:
        lists[r.customer_id][r.rank] = r.product_id
    assert len(found) == sum(map(len, lists.values())) and lists.keys() == bought.keys()
    for customer, products in lists.items():
        assert sorted(products) == list(range(1, 11))
        new = set(products.values())
        assert len(new) == 10 and new <= catalog - bought[customer]
    metrics = json.loads(spark.read.json(str(tmp_path / "model/metrics")).first()[0])
    assert metrics["hit_share"] >= 0.8 * metrics["best_sellers_hit_share"] > 0


def test_groups_rank_by_their_own_buyers(spark):
    bought = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 3), (4, 3), (4, 4)],
                                   "customer_id bigint, product_id bigint")
    members = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)],
                                    "customer_id bigint, group int")
    catalog = spark.createDataFrame([(i,) for i in range(1, 6)], "product_id bigint")
    ranking = ranked_products(bought, members, catalog, groups=2, steadying=1)
    found = first_unbought(ranking, members, bought, count=4).orderBy("customer_id", "rank")
    lists = defaultdict(list)
    for r in found.collect():
        lists[r.customer_id].append(r.product_id)
    # Customers 2 and 4 lack only three of the five products.
    assert lists == {1: [2, 3, 4, 5], 2: [3, 4, 5], 3: [4, 1, 2, 5], 4: [1, 2, 5]}


def test_new_products_are_the_same_however_deep_the_first_look(spark):
    """Customer 1 has bought the first 30 products, customer 2 only one."""
    ranking = spark.range(1, 61).selectExpr("0 as group", "id as position", "100 - id as product_id")
    bought = spark.createDataFrame([(1, 100 - i) for i in range(1, 31)] + [(2, 98)],
                                   "customer_id bigint, product_id bigint")
    members = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, group int")
    for top in (1, 20, 35, 60):
        found = first_unbought(ranking, members, bought, count=3, top=top)
        assert sorted(map(tuple, found.collect())) == [
            (1, 1, 69), (1, 2, 68), (1, 3, 67), (2, 1, 99), (2, 2, 97), (2, 3, 96)]


def test_no_purchases_give_no_lists(spark, odd, tmp_path):
    t = read_tables(spark, odd)
    assert product_recommendations(spark, t["purchase_order"].limit(0), t["order_line"],
                                   t["catalog_product"], str(tmp_path / "model"),
                                   CUTOFF).count() == 0
