"""Recommended products, on made-up customers with a taste."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starmart.plans import recommendations
from starmart.plans.recommendations import best_products, product_recommendations

SALES = "customer_id string, product_id string, sale_id int"


def test_recommendations_beat_the_best_sellers(spark, monkeypatch):
    draw = random.Random(5)
    # Ten groups of products; a customer buys from one of them, and now and then a best seller.
    sales, held = [], {}
    for c in range(400):
        group = [f"p{c % 10}-{i}" for i in range(12)]
        chosen = draw.sample(group, 7)
        held[f"c{c}"] = chosen.pop()
        sales += [(f"c{c}", p, 1) for p in chosen for _ in range(draw.randint(1, 3))]
        sales += [(f"c{c}", f"top{i}", 1) for i in range(5) if draw.random() < 0.5]
    sales += [(None, "p0-1", 1), ("c1", None, 1), *(("wholesale", p, 1) for p in sorted({p for _, p, _ in sales}))]
    bought = defaultdict(set)
    for customer, product, _ in sales:
        bought[customer].add(product)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 50)
    rows = product_recommendations(spark.createDataFrame(sales, SALES), best=5).collect()
    got = defaultdict(dict)
    for r in rows:
        assert r.product_id not in bought[r.customer_id]
        got[r.customer_id][r.rank] = r.product_id
    assert set(got) == set(held) and all(sorted(found) == [1, 2, 3, 4, 5] for found in got.values())
    ranked = [p for p, _ in Counter(p for _, p, _ in sales if p).most_common()]
    best = {c: [p for p in ranked if p not in bought[c]][:5] for c in held}
    hits = sum(held[c] in got[c].values() for c in held)
    assert hits > 3 * sum(held[c] in best[c] for c in held) and hits > 0.5 * len(held)


def test_no_sales_give_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([(None, "p", 1)], SALES)).collect() == []


def test_many_products_take_little_memory():
    draw, products = np.random.default_rng(3), 100_000
    vectors = draw.normal(size=(products, 4)).astype(np.float32)
    customers = pa.RecordBatch.from_pydict({"customer": pa.array(range(200), pa.int32()), "features": vectors[:200].tolist(),
                                            "bought": pa.array([[i, 7] for i in range(200)], pa.list_(pa.int32()))})
    tracemalloc.start()
    found = pa.Table.from_batches(best_products(customers, np.arange(products), vectors, best=3)).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 and len(found) == 600
    scores = vectors[:200] @ vectors.T
    for customer, own in found.groupby("customer"):
        scores[customer, [customer, 7]] = -np.inf
        assert set(own["product"]) == set(np.argsort(-scores[customer])[:3])
