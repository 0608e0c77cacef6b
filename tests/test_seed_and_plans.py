"""Generated orders, serial-id defaults and the plan-tree operator."""

import datetime as dt

from pyspark.sql import functions as F
from dbvitals.operators import seed
from dbvitals.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 12, 1)


def test_seed_orders_independent_of_split(spark):
    products = read_table(spark, data_dir("sf0.01"), "shop_products")
    a = seed.seed_orders(spark, products, n=3000, n_customers=50, as_of=AS_OF, seed=3)
    b = seed.seed_orders(spark, products.repartition(3), n=3000, n_customers=50, as_of=AS_OF, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_seed_orders_ranges_and_shape(spark):
    products = read_table(spark, data_dir("sf0.01"), "shop_products")
    prices = {r["product_id"]: r["price"] for r in products.collect()}
    rows = seed.seed_orders(spark, products, n=20000, n_customers=100, as_of=AS_OF, seed=1).collect()
    assert sorted(r["order_id"] for r in rows) == list(range(1, 20001))
    lo = AS_OF - dt.timedelta(days=180, seconds=86400)
    status = {}
    for r in rows:
        assert 1 <= r["customer_id"] <= 100 and 1 <= r["quantity"] <= 5
        assert r["unit_price"] == prices[r["product_id"]]
        assert r["total_amount"] == r["unit_price"] * r["quantity"]
        assert lo <= r["order_date"] <= AS_OF
        status[r["status"]] = status.get(r["status"], 0) + 1
    assert set(status) == set(seed.SEED_STATUSES)
    assert 0.10 < status["PENDING"] / len(rows) < 0.15 and 0.22 < status["SHIPPED"] / len(rows) < 0.28


def test_apply_defaults_dense_ids(spark):
    customers = read_table(spark, data_dir("odd"), "shop_customers").drop("customer_id", "created_at",
                                                                           "is_premium")
    out = seed.apply_defaults(customers.repartition(4), as_of=AS_OF, start_id=10)
    ids = sorted(r["customer_id"] for r in out.collect())
    n = customers.count()
    assert ids == list(range(10, 10 + n))
    assert out.where(F.col("is_premium") | (F.col("created_at") != F.lit(AS_OF))).count() == 0


def test_seed_customers_and_products(spark):
    a = seed.seed_customers(spark, n=1000, as_of=AS_OF, seed=5, partitions=2).collect()
    b = seed.seed_customers(spark, n=1000, as_of=AS_OF, seed=5, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_id = {r["customer_id"]: r for r in a}
    assert by_id[1]["country"] == "USA" and by_id[2]["country"] == "India" and by_id[6]["country"] == "USA"
    assert by_id[7]["email"] == "customer7@example.com" and by_id[7]["full_name"] == "Customer 7"
    premium = sum(r["is_premium"] for r in a) / len(a)
    assert 0.17 < premium < 0.27
    assert all(AS_OF - dt.timedelta(days=365) <= r["created_at"] <= AS_OF for r in a)
    products = seed.seed_products(spark, n=400, as_of=AS_OF, seed=5).collect()
    cats = {r["product_id"]: r["category"] for r in products}
    assert cats[1] == "Electronics" and cats[8] == "Grocery" and cats[9] == "Electronics"
    assert all(5 <= r["price"] <= 1000 and 10 <= r["stock_qty"] <= 500 for r in products)


def test_apply_defaults_fills_only_missing_columns(spark):
    rows = spark.createDataFrame([("P", "Books", None), ("Q", "Toys", None)],
                                 "name string, category string, price decimal(10,2)")
    out = seed.apply_defaults(rows, as_of=AS_OF, start_id=100, table="shop_products").collect()
    assert sorted(r["product_id"] for r in out) == [100, 101]
    assert all(r["stock_qty"] == 0 and r["created_at"] == AS_OF and r["price"] is None for r in out)


def test_generated_tables_pass_every_constraint(spark):
    from dbvitals.operators import quality

    customers = seed.seed_customers(spark, n=300, as_of=AS_OF, seed=9)
    products = seed.seed_products(spark, n=40, as_of=AS_OF, seed=9)
    orders = seed.seed_orders(spark, products, n=2000, n_customers=300, as_of=AS_OF, seed=9)
    found = quality.check_constraints(customers, products, orders).where(F.col("violations") > 0)
    assert found.count() == 0
