"""Next month's demand per product, to plan stock.

Monthly units sold per product over the ``history`` whole months before the forecast
month are combined in a weighted moving average (recent months weigh more, weights
``history, history - 1, ..., 1``); months without sales count as zero. The plan compares
the forecast with stock on hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.exprs import ntz
from shopkeep.sources.tables import drop_repeats


def product_demand_forecast(products: DataFrame, lines: DataFrame, orders: DataFrame,
                            month: dt.date = dt.date(2025, 7, 1), history: int = 6) -> DataFrame:
    """Per product: units forecast for ``month`` and the units to reorder. ``orders`` and
    ``lines`` may hold repeated deliveries; the date window is applied first."""
    start = month.year * 12 + month.month - 1 - history
    first = dt.date(start // 12, start % 12 + 1, 1)
    o = drop_repeats(orders.where((F.col("order_date") >= ntz(first)) & (F.col("order_date") < ntz(month)))
                     .select("order_id", "order_date"), "shop_orders")
    base = month.year * 12 + month.month
    age = F.lit(base) - (F.year("order_date") * 12 + F.month("order_date"))
    weight = (F.lit(history) + 1 - age).cast("double")
    total_weight = history * (history + 1) / 2
    mine = drop_repeats(lines.select("order_detail_id", "order_id", "product_id", "quantity")
                        .join(o.select("order_id"), "order_id", "left_semi"), "shop_order_details")
    sold = (
        mine.join(o, "order_id")
        .groupBy("product_id")
        .agg((F.sum(weight * F.coalesce(F.col("quantity"), F.lit(0))) / F.lit(total_weight)).alias("units_forecast"),
             F.count_distinct(F.trunc(F.to_date("order_date"), "month")).alias("months_with_sales"))
    )
    return products.select("product_id", "product_name", "stock").join(sold, "product_id", "left").select(
        "product_id", "product_name", F.lit(month).alias("forecast_month"),
        F.round(F.coalesce(F.col("units_forecast"), F.lit(0.0)), 2).alias("units_forecast"),
        F.coalesce(F.col("months_with_sales"), F.lit(0)).alias("months_with_sales"), "stock",
        F.greatest(F.ceil(F.coalesce(F.col("units_forecast"), F.lit(0.0))) - F.coalesce(F.col("stock"), F.lit(0)),
                   F.lit(0)).cast("bigint").alias("reorder_units"),
    )
