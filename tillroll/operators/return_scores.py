"""How likely customers are to order again soon."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import not_null, with_scalars
from tillroll.session import ensure_checkpoint_dir

#: Snapshots before each scored date that the model learns from.
HISTORY = 4


def _steps(value: Column) -> Column:
    """Half steps of the base-2 logarithm: few distinct values, fine where small."""
    return F.floor(F.log2(value + 1.0) * 2) / 2


def order_snapshots(lines: DataFrame, days: int, count: int) -> DataFrame:
    """What was known of each customer at ``count`` dates, ``days`` apart, back
    from the latest order date, and whether they ``returned`` within ``days``.

    ``age`` is 0 for the latest date, where ``returned`` is null. Customers appear
    from their first order on. The features are stepped, so that many customers
    share the same ones: days since the last and since the first order, and order
    days in all, in the last year and in the last ``days``.
    """
    visits = lines.where(not_null("customer_id", "order_date")).select("customer_id", "order_date").distinct()
    visits = with_scalars(visits, lines.agg(F.max("order_date").alias("_latest")))
    visits = visits.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("age"))
    visits = visits.withColumn("as_of", F.date_sub("_latest", (F.col("age") * days).cast("int")))
    ago = F.datediff("as_of", "order_date")
    visits = visits.withColumn("ago", ago).where(F.col("ago") >= -days)
    known = F.col("ago") >= 0
    found = visits.groupBy("age", "as_of", "customer_id").agg(
        F.min(F.when(known, F.col("ago"))).alias("last"), F.max("ago").alias("first"), F.count_if(known).alias("all"),
        F.count_if(known & (F.col("ago") < 365)).alias("year"), F.count_if(known & (F.col("ago") < days)).alias("recent"),
        F.max(~known).alias("returned"))
    features = {c: _steps(F.col(c)) for c in ("last", "first", "all", "year", "recent")}
    found = found.where("first >= 0").withColumns(features)
    pace = _steps(365 * F.col("all") / (F.col("first") + 1))
    return found.withColumns({"pace": pace, "returned": F.when(F.col("age") > 0, F.col("returned"))})


FEATURES = ["last", "first", "all", "year", "recent", "pace"]


def fit_returns(known: DataFrame) -> Column:
    """A logistic model of ``returned``, as an expression over ``FEATURES``.

    Customers with equal features are counted together first, so the rows that
    the fit passes over don't grow with the number of customers. Without both
    outcomes to learn from, the expression is the share that returned, drawn
    towards a half.
    """
    counted = known.groupBy("returned", *FEATURES).agg(F.count("*").cast("double").alias("n")).checkpoint()
    outcomes = {r.returned: r.n for r in counted.groupBy("returned").agg(F.sum("n").alias("n")).collect()}
    back, gone = outcomes.get(True, 0.0), outcomes.get(False, 0.0)
    if not back or not gone:
        return F.lit((back + 1) / (back + gone + 2))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted)
    rows = rows.select("features", "n", F.col("returned").cast("double").alias("label"))
    model = LogisticRegression(weightCol="n", regParam=1e-4, maxIter=60).fit(rows)
    score = reduce(lambda s, x: s + F.col(x[0]) * x[1], zip(FEATURES, map(float, model.coefficients), strict=True), F.lit(model.intercept))
    return 1 / (1 + F.exp(-score))


def customer_return_scores(lines: DataFrame, days: int = 90) -> DataFrame:
    """``return_probability`` of every customer: the chance of an order within
    ``days`` after ``as_of``, for the latest order date and for ``days`` before
    it, where ``returned`` tells what happened.

    Each date has its own model, which learns from earlier dates only, so the
    scores of the earlier date show how good those of the latest are.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    snapshots = order_snapshots(lines, days, HISTORY + 2).checkpoint()
    scored = []
    for age in (0, 1):
        chance = fit_returns(snapshots.where(F.col("age").between(age + 1, age + HISTORY)))
        scored.append(snapshots.where(F.col("age") == age).withColumn("return_probability", chance))
    return scored[0].union(scored[1]).select("as_of", "customer_id", "return_probability", "returned")
