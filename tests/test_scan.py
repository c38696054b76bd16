"""Ordered scans against pandas brute force, with a hot key and NULL keys."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopkeep.functions.scan import dense_sequence, neighbors, running_sum


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    # Key 1 holds about half of the rows, key None a sixth.
    return [(rnd.choice([1, 1, 1, 2, 3, None]), i * 3 + rnd.randint(0, 2), rnd.randint(0, 9)) for i in range(n)]


def test_running_sum_matches_grouped_cumsum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = running_sum(df, ["k"], ["o"], {"s": F.col("v"), "t": F.when(F.col("v") > 4, F.col("v"))},
                      num_parts=7).toPandas()
    p = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    p["s"] = p.groupby("k", dropna=False)["v"].cumsum() - p["v"]
    big = p["v"].where(p["v"] > 4, 0)
    p["t"] = big.groupby(p["k"], dropna=False).cumsum() - big
    m = got.merge(p, on="o", suffixes=("", "_e"))
    assert len(m) == len(rows)
    assert (m["s"] == m["s_e"]).all()
    assert (m["t"] == m["t_e"]).all()


def test_running_sum_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(_rows(500), "k long, o long, v long")
    a = running_sum(df, ["k"], ["o"], {"s": F.col("v")}, num_parts=2).select("o", "s").toPandas()
    b = running_sum(df.repartition(5), ["k"], ["o"], {"s": F.col("v")}, num_parts=11).select("o", "s").toPandas()
    assert a.sort_values("o").values.tolist() == b.sort_values("o").values.tolist()


def test_dense_sequence_numbers_in_order(spark):
    rows = _rows(2000)
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = dense_sequence(df, [F.col("v").desc(), F.col("o").asc()], num_parts=5).toPandas()
    expected = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["v", "o"], ascending=[False, True])
    got = got.sort_values("seq")
    assert got["seq"].tolist() == list(range(1, len(rows) + 1))
    assert got["o"].tolist() == expected["o"].tolist()


def test_neighbors_match_shift(spark):
    rows = _rows(2500)
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = neighbors(df, ["k"], ["o"], ["v", "o"], num_parts=6).toPandas()
    p = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    p["prev_v"] = p.groupby("k", dropna=False)["v"].shift(1)
    p["next_o"] = p.groupby("k", dropna=False)["o"].shift(-1)
    m = got.merge(p, on="o", suffixes=("", "_e"))
    assert len(m) == len(rows)
    assert np.allclose(m["prev_v"].astype(float), m["prev_v_e"].astype(float), equal_nan=True)
    assert np.allclose(m["next_o"].astype(float), m["next_o_e"].astype(float), equal_nan=True)


def test_scans_with_adaptive_partition_count(spark):
    rows = _rows(4000, seed=11)
    df = spark.createDataFrame(rows, "k long, o long, v long")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = running_sum(df, ["k"], ["o"], {"s": F.col("v")}).toPandas()
        seq = dense_sequence(df, ["o"]).toPandas().sort_values("o")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    p = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    p["s"] = p.groupby("k", dropna=False)["v"].cumsum() - p["v"]
    m = got.merge(p, on="o", suffixes=("", "_e"))
    assert (m["s"] == m["s_e"]).all() and len(m) == len(rows)
    assert seq["seq"].tolist() == list(range(1, len(rows) + 1))



@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=1, max_size=300),
       parts=st.integers(1, 9))
def test_running_sum_random(spark, keys, parts):
    rows = [(k, i, (i * 7) % 5) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = dict(running_sum(df, ["k"], ["o"], {"s": F.col("v")}, num_parts=parts).select("o", "s").collect())
    seen: dict = {}
    for k, o, v in rows:
        assert got[o] == seen.get(k, 0)
        seen[k] = seen.get(k, 0) + v
