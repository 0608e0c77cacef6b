"""Typed scans in every supported format give exactly the stored rows."""

import pytest

from dbvitals import schemas
from dbvitals.sources.tables import load_table, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_load_table_round_trip(spark, tmp_path, fmt):
    orders = read_table(spark, data_dir("odd"), "shop_orders")
    target = str(tmp_path / fmt)
    writer = orders.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(target)
    loaded = load_table(spark, target, schemas.SHOP_ORDERS, fmt)
    assert loaded.schema == schemas.SHOP_ORDERS
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, orders.collect()), key=repr)


def test_load_table_rejects_unknown_format(spark):
    with pytest.raises(ValueError):
        load_table(spark, "/nowhere", schemas.SHOP_ORDERS, "avro")
