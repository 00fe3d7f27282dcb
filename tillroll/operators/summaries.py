"""Grouped summaries of clean lines.

All are hash aggregates with partial (map-side) aggregation, so a hot key
such as one account holding a third of all lines costs one row per task in
the shuffle. Rows with a null group key are left out; sums skip nulls and are
0 when every value is null; money is summed exactly (see ``money_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, money_sum, round_half_even, safe_ratio
from tillroll.operators.common import not_null, with_scalars


def _round(df: DataFrame, cols: Sequence[str], digits: int) -> DataFrame:
    return df.withColumns({c: round_half_even(c, digits) for c in cols})


def monthly_totals(lines: DataFrame, orders: bool = True, customers: bool = False) -> DataFrame:
    """Per non-null ``order_month``: sales, profit and optionally the distinct
    order and customer counts. At most one row per calendar month."""
    aggs = [money_sum("sales").alias("sales"), money_sum("profit").alias("profit")]
    if orders:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    if customers:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    return lines.where(not_null("order_month")).groupBy("order_month").agg(*aggs)


def month_window(rows_back: int = 2):
    """An ordered window over month rows. Month tables hold at most one row per
    calendar month, so running it in one partition is cheap at any scale."""
    return Window.orderBy("order_month").rowsBetween(-rows_back, 0)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per month: sales, profit, distinct orders and ``sales_3m_avg``, the mean
    of this month's and the up to two previous observed months' sales."""
    m = monthly_totals(lines)
    return (m.withColumn("sales_3m_avg", F.avg("sales").over(month_window(2)))
             .select("order_month", "sales", "profit", "orders", "sales_3m_avg"))


def category_summary(lines: DataFrame) -> DataFrame:
    """Per category: sales, profit, distinct orders, ``avg_margin`` (mean line
    margin) and ``margin_pct`` (total profit over total sales, a fraction);
    floats rounded half-to-even to 4 places."""
    g = (lines.where(not_null("category")).groupBy("category")
              .agg(money_sum("sales").alias("sales"),
                   money_sum("profit").alias("profit"),
                   F.count_distinct("order_id").alias("orders"),
                   F.avg(safe_ratio("profit", "sales")).alias("avg_margin")))
    g = g.withColumn("margin_pct", safe_ratio("profit", "sales"))
    return _round(g, ["sales", "profit", "avg_margin", "margin_pct"], 4).select(
        "category", "sales", "profit", "orders", "avg_margin", "margin_pct")


def region_summary(lines: DataFrame) -> DataFrame:
    """Per region: sales, profit, distinct orders and customers and
    ``margin_pct`` in percent; rounded to 2 places; highest sales first."""
    g = (lines.where(not_null("region")).groupBy("region")
              .agg(money_sum("sales").alias("sales"),
                   money_sum("profit").alias("profit"),
                   F.count_distinct("order_id").alias("orders"),
                   F.count_distinct("customer_id").alias("customers")))
    g = g.withColumn("margin_pct", safe_ratio("profit", "sales") * 100)
    g = _round(g, ["sales", "profit", "margin_pct"], 2)
    return (g.select("region", "sales", "profit", "orders", "customers", "margin_pct")
             .orderBy(F.desc_nulls_last("sales"), F.asc("region")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: total sales, total profit and the number of lines with a
    row id."""
    return (lines.where(not_null("order_id")).groupBy("order_id")
                 .agg(money_sum("sales").alias("order_total_sales"),
                      money_sum("profit").alias("order_total_profit"),
                      F.count("row_id").alias("order_line_items")))


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Per (month, category): sales, profit, distinct orders and margin."""
    g = (lines.where(not_null("order_month", "category")).groupBy("order_month", "category")
              .agg(money_sum("sales").alias("sales"),
                   money_sum("profit").alias("profit"),
                   F.count_distinct("order_id").alias("orders")))
    return g.withColumn("margin_pct", safe_ratio("profit", "sales"))


def margin_by_discount(lines: DataFrame) -> DataFrame:
    """Per discount level: lines, sales, profit, total margin and mean line
    margin, showing how discounting erodes margin."""
    g = (lines.where(not_null("discount")).groupBy("discount")
              .agg(F.count(F.lit(1)).alias("lines"),
                   money_sum("sales").alias("sales"),
                   money_sum("profit").alias("profit"),
                   F.avg(safe_ratio("profit", "sales")).alias("avg_margin")))
    return g.select("discount", "lines", "sales", "profit",
                    safe_ratio("profit", "sales").alias("margin_pct"), "avg_margin")


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer id (names and segments merged): sales, profit, orders."""
    return (lines.where(not_null("customer_id")).groupBy("customer_id")
                 .agg(money_sum("sales").alias("sales"),
                      money_sum("profit").alias("profit"),
                      F.count_distinct("order_id").alias("orders")))


def top_customers_by_sales(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest total sales, ties by id.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its own
    k best), so only ``k`` rows per task reach the final merge.
    """
    top = customer_totals(lines).orderBy(F.desc("sales"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("sales"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "customer_id", "sales", "profit", "orders")


def loss_making_products(lines: DataFrame) -> DataFrame:
    """Every product whose lines lose money in total."""
    g = (lines.where(not_null("product_id")).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                   money_sum("sales").alias("sales"),
                   money_sum("profit").alias("profit")))
    return g.where(F.col("profit") < 0)


def ship_days_by_mode(lines: DataFrame) -> DataFrame:
    """Per ship mode: lines with known shipping days, their mean, minimum and
    maximum, and how many shipped before they were ordered."""
    return (lines.where(not_null("ship_mode", "ship_days")).groupBy("ship_mode")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.avg("ship_days").alias("avg_ship_days"),
                      F.min("ship_days").alias("min_ship_days"),
                      F.max("ship_days").alias("max_ship_days"),
                      F.count_if(F.col("ship_days") < 0).alias("early_lines")))


def customer_order_intervals(lines: DataFrame) -> DataFrame:
    """Per customer: distinct order days, first and last order, mean and
    longest gap in days between consecutive order days.

    Lines are first reduced to distinct (customer, day) pairs, so the ordered
    window per customer holds at most one row per calendar day however many
    lines the customer has.
    """
    days = lines.where(not_null("customer_id", "order_date")).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    g = (gaps.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("order_days"),
                  F.min("order_date").alias("first_order"),
                  F.max("order_date").alias("last_order"),
                  F.max("gap").cast("bigint").alias("max_gap_days")))
    return g.select(
        "customer_id", "order_days", "first_order", "last_order",
        F.when(F.col("order_days") > 1,
               F.datediff("last_order", "first_order") / (F.col("order_days") - 1)).alias("mean_gap_days"),
        "max_gap_days")


def subcategory_region_profit(lines: DataFrame) -> DataFrame:
    """Profit by sub-category and region in long form, every combination of
    occurring values present (0 where no line has both), with
    ``row_position``: sub-categories by profit summed over the regions, highest
    first.

    Lines are aggregated to (sub-category, region) cells once; the list of
    regions, the totals and the missing cells all come from those few rows.
    """
    cells = lines.where(not_null("sub_category")).groupBy("sub_category", "region").agg(
        F.coalesce(F.sum(money("profit")), F.lit(0)).alias("profit"))
    known = F.col("region").isNotNull()
    regions = lines.where(not_null("region")).agg(F.sort_array(F.collect_set("region")).alias("_regions"))
    rows = cells.groupBy("sub_category").agg(
        F.coalesce(F.sum(F.when(known, F.col("profit"))), F.lit(0)).alias("_total"),
        F.map_from_entries(F.collect_list(F.when(known, F.struct("region", "profit")))).alias("_cells"))
    w = Window.orderBy(F.desc("_total"), F.asc("sub_category"))
    rows = with_scalars(rows.withColumn("row_position", F.row_number().over(w).cast("bigint")), regions)
    rows = rows.select("sub_category", "row_position", "_cells", F.explode("_regions").alias("region"))
    profit = F.coalesce(F.try_element_at("_cells", F.col("region")).cast("double"), F.lit(0.0))
    return rows.select("sub_category", "region", profit.alias("profit"), "row_position")
