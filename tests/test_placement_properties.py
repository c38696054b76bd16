"""Random small batches: parallel placement equals the serial loop and stock is never
over-allocated."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import serial_model
from seed import requests as make_requests
from shopkeep.operators import allocation, placement
from shopkeep.sources.schema import CUSTOMERS, PRODUCTS

NOW = dt.datetime(2025, 8, 1)

line = st.tuples(st.sampled_from([1, 2, 3, 4, 9]), st.one_of(st.none(), st.integers(-1, 4)))
request = st.tuples(st.sampled_from([1, 1, 1, 2, 7]), st.lists(line, min_size=0, max_size=4))
batch = st.lists(request, min_size=1, max_size=14)
stocks = st.lists(st.integers(0, 6), min_size=4, max_size=4)


def _tables(spark, stock):
    products = spark.createDataFrame([(i + 1, f"p{i + 1}", "c", Decimal("2.50"), s) for i, s in enumerate(stock)], PRODUCTS)
    customers = spark.createDataFrame([(1, "A", None, None, None, None), (2, "B", None, None, None, None)], CUSTOMERS)
    return customers, products


@pytest.mark.parametrize("stretch", [allocation.STRETCH, 3])
@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=batch, stock=stocks)
def test_parallel_equals_serial(spark, tmp_path_factory, monkeypatch, stretch, batch, stock):
    monkeypatch.setattr(allocation, "STRETCH", stretch)
    customers, products = _tables(spark, stock)
    rows = [(i + 1, c, [p for p, _ in ls], [q for _, q in ls]) for i, (c, ls) in enumerate(batch)]
    reqs = make_requests(spark, rows)
    prods = {i + 1: (Decimal("2.50"), s) for i, s in enumerate(stock)}
    tmp = tmp_path_factory.mktemp("prop")
    for mode, model in (("complete", serial_model.complete), ("partial", serial_model.partial)):
        res = placement.place(reqs, customers, products, mode=mode, max_order_id=0, max_line_id=0, now=NOW,
                              state_dir=str(tmp / uuid.uuid4().hex))
        got = {r["request_id"]: r["status"] for r in res.outcomes.collect()}
        expected, _, left = model(rows, {1, 2}, prods)
        assert got == {k: v[0] for k, v in expected.items()}
        after = dict(placement.stock_after(products, res.used).select("product_id", "stock").collect())
        assert after == left
        assert all(after[p] >= 0 for p in after)
