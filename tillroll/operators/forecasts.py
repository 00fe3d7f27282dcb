"""Sales forecasts by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_number
from tillroll.functions.numeric import money_sum
from tillroll.operators.common import not_null, with_scalars


def product_sales_forecast(lines: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Each product's monthly sales for the ``months_ahead`` months after the last
    month with an order: a straight trend plus a level for each calendar month,
    fitted to all months since the first; never below 0.

    All products share the same months, so the fit needs no solver. Within one
    calendar month, the times 12 months apart have a known mean and spread. The
    slope is the sum of sales times the distance from that mean, over the total
    spread; a level is the mean of the sales less the trend at the mean time.
    Months without sales add nothing to either sum, so they are never made up as
    rows. There is no forecast for fewer than 13 months of history.
    """
    dated = lines.where(not_null("order_month"))
    span = dated.agg(F.min(month_number("order_month")).alias("_first"), F.max(month_number("order_month")).alias("_last"))
    sold = dated.where(not_null("product_id")).groupBy("product_id", "order_month").agg(money_sum("sales").alias("sales"))
    sold = with_scalars(sold, span)
    months = F.col("_last") - F.col("_first") + 1

    def times(season):
        """How many months share the calendar month of month ``season`` (0 to
        11), and the mean of their numbers."""
        n = F.floor((months - 1 - season) / 12) + 1
        return n, season + 6.0 * (n - 1)

    t = month_number("order_month") - F.col("_first")
    sold = sold.where(months >= 13).withColumns({"season": t % 12, "off": t - times(t % 12)[1]})
    seasons = [F.sum(F.when(F.col("season") == s, F.col("sales")).otherwise(0.0)) for s in range(12)]
    fits = sold.groupBy("product_id", "_first", "_last").agg(
        F.sum(F.col("sales") * F.col("off")).alias("trend"), F.array(*seasons).alias("seasons"))
    # n times 12 apart spread by 12 n (n^2 - 1) around their mean.
    counts = [times(F.lit(s))[0] for s in range(12)]
    spread = sum((12.0 * n * (n * n - 1) for n in counts[1:]), 12.0 * counts[0] * (counts[0] * counts[0] - 1))
    fits = fits.withColumn("slope", F.col("trend") / spread)
    ahead = fits.select("*", F.explode(F.sequence(F.lit(0), F.lit(months_ahead - 1))).alias("ahead"))
    t = months + F.col("ahead")
    n, mean = times(t % 12)
    forecast = F.get("seasons", (t % 12).cast("int")) / n + F.col("slope") * (t - mean)
    number = F.col("_first") + t - 1
    month = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    return ahead.select("product_id", month.alias("forecast_month"), F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"))
