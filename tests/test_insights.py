"""Insight queries where one order, one seller or one chain of links is much larger than the others."""

import random
from itertools import combinations

from bazaar.functions.graphs import linked_groups
from bazaar.operators import insights
from bazaar.sources.tables import Shop


def test_pairs_of_one_huge_order(spark):
    rng = random.Random(1)
    orders = {f"O{i}": rng.sample(range(90), rng.randint(1, 4)) for i in range(40)} | {"huge": list(range(90))}
    rows = [(order, f"P{product:02}") for order, held in orders.items() for product in held for _ in range(rng.choice([1, 2]))]
    shop = Shop.of(order_items=spark.createDataFrame(rows, "order_id string, product_id string"))
    expected = {}
    for held in orders.values():
        for a, b in combinations(sorted(f"P{product:02}" for product in held), 2):
            expected[a, b] = expected.get((a, b), 0) + 1
    for chunk in (7, 1000):
        found = insights.bought_together(shop, chunk).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in found} == expected and len(found) == len(expected)


def test_long_chains_are_one_group(spark):
    names = [f"n{i:04}" for i in range(400)]
    random.Random(2).shuffle(names)
    links = [(a, b) for a, b in zip(names, names[1:])] + [("x", "y"), ("y", "x"), ("z", "z"), ("n0005", "hub")]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {name: min([*names, "hub"]) for name in [*names, "hub"]} | {"x": "x", "y": "x"}


def test_percentiles_of_one_dominant_seller(spark):
    rng = random.Random(3)
    minutes = {f"O{i}": rng.choice([-30, 0, 7, rng.randint(1, 90_000)]) for i in range(500)}
    ids = spark.createDataFrame([(order, "S2" if i < 3 else "S1", gap) for i, (order, gap) in enumerate(minutes.items())],
                                "order_id string, shopkeeper_id string, gap int")
    placed = "timestamp_ntz'2024-03-30 12:00:00'"
    shop = Shop.of(
        order_headers=ids.selectExpr("order_id", f"{placed} AS created_at"), shopkeeper_orders=ids.drop("gap"),
        order_status_history=ids.selectExpr("order_id", "shopkeeper_id", "'shipped' AS status", "'shopkeeper' AS updated_by",
                                            f"{placed} + make_dt_interval(0, 0, gap) AS created_at"))
    found = {r.shopkeeper_id: tuple(r)[2:] for r in insights.fulfilment_times(shop).collect()}
    for seller, gaps in (("S2", list(minutes.values())[:3]), ("S1", list(minutes.values())[3:])):
        gaps.sort()
        at = lambda share: gaps[-(-len(gaps) * share // 100) - 1] / 60
        assert found[seller] == (len(gaps), at(50), at(90), gaps[-1] / 60)
