"""Product sets against all subsets of small carts, on carts made up for the test."""

import random
from collections import Counter
from itertools import combinations

from salesflow.plans import carts


def test_sets_are_counted_in_more_tasks_as_carts_hold_more_items(spark, monkeypatch):
    rng = random.Random(3)
    held = [rng.sample(range(8), rng.randint(0, 6)) for _ in range(60)]
    rows = [([(i, [(p,) for p in products])],) for i, products in enumerate(held)]
    pages = spark.createDataFrame(rows, "carts array<struct<id: bigint, products: array<struct<id: bigint>>>>")
    counts = Counter(s for products in held for n in range(3, 7) for s in combinations(sorted(products), n))
    wanted = {(",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= 3}
    monkeypatch.setattr(carts, "_ITEMS_PER_TASK", 20)
    found = carts.frequent_product_sets(pages)
    assert {tuple(r) for r in found.collect()} == wanted and wanted
    items = sum(len(products) for products in held if len(products) >= 3)
    assert found.rdd.getNumPartitions() == items // 20 + 1
