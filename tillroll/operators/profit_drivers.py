"""Why a product's yearly profit rose or fell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import safe_ratio
from tillroll.functions.numeric import money_sum
from tillroll.operators.common import not_null, with_scalars


def profit_change_drivers(lines: DataFrame) -> DataFrame:
    """Each product's profit of a year and of the year before, and the change
    split into four effects that add up to it: units sold, list price, rebates
    and cost.

    A line's list value is what it would have sold for without its discount. The
    last three effects compare amounts per unit, so they need lines in both
    years; otherwise all of the change counts as volume. Lines without a
    product, year, sales or profit, without units, or given away whole are left
    out. Lines are summed per product and year first, and each sum then meets
    the next year's in one grouping.
    """
    usable = lines.where(not_null("product_id", "order_year", "sales", "profit") & (F.col("quantity") > 0) & (F.col("discount") < 1))
    yearly = usable.groupBy("product_id", "order_year").agg(
        F.sum("quantity").cast("double").alias("units"), money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
        money_sum(safe_ratio("sales", 1 - F.col("discount"))).alias("listed"))
    bounds = yearly.agg((F.min("order_year") + 1).alias("_second"), F.max("order_year").alias("_last"))

    totals = F.struct("units", "sales", "profit", "listed")
    both = yearly.select("product_id", totals.alias("t"), F.col("order_year").alias("of"), F.explode(F.array("order_year", F.col("order_year") + 1)).alias("order_year"))
    both = both.groupBy("product_id", "order_year").agg(
        F.max(F.when(F.col("of") < F.col("order_year"), F.col("t"))).alias("old"), F.max(F.when(F.col("of") == F.col("order_year"), F.col("t"))).alias("new"))
    both = with_scalars(both, bounds).where(F.col("order_year").between(F.col("_second"), F.col("_last")))

    before, after = (F.coalesce(f"{side}.profit", F.lit(0.0)) for side in ("old", "new"))
    units = F.col("new.units")
    rise = {name: units * (value("new") / units - value("old") / F.col("old.units")) for name, value in {
        "price": lambda s: F.col(f"{s}.listed"),
        "rebate": lambda s: F.col(f"{s}.listed") - F.col(f"{s}.sales"),
        "cost": lambda s: F.col(f"{s}.sales") - F.col(f"{s}.profit"),
    }.items()}
    compared = F.col("old").isNotNull() & F.col("new").isNotNull()
    volume = (units - F.col("old.units")) * before / F.col("old.units")
    return both.select(
        "product_id", "order_year", before.alias("profit_before"), after.alias("profit_after"),
        F.when(compared, volume).otherwise(after - before).alias("volume_effect"),
        F.when(compared, rise["price"]).otherwise(0.0).alias("price_effect"),
        F.when(compared, -rise["rebate"]).otherwise(0.0).alias("discount_effect"),
        F.when(compared, -rise["cost"]).otherwise(0.0).alias("cost_effect"))
