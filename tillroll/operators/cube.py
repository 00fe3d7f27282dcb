"""Sales with every subtotal, for dashboards that drill down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.numeric import MONEY_TYPE
from tillroll.session import shuffle_partitions

#: Each key with the flag that says that a row is a subtotal over all its values.
CUBE_KEYS = {"order_month": "all_months", "region": "all_regions", "category": "all_categories", "segment": "all_segments"}

#: The columns of the lines that the cube needs.
CUBE_LINE_COLUMNS = [*CUBE_KEYS, "order_id", "customer_id", "sales"]


def _subtotal(level: Column) -> Column:
    """A hash that names the subtotal to which a row's keys belong. ``level`` has one
    bit per key, the first key's highest, set if the subtotal is over all its values."""
    bits = [1 << i for i in reversed(range(len(CUBE_KEYS)))]
    return F.xxhash64(level, *[F.when(level.bitwiseAND(F.lit(b)) == 0, F.col(f"_{k}")) for k, b in zip(CUBE_KEYS, bits)])


def _key_hashes() -> dict[str, Column]:
    """Each key as a number. Hashes skip nulls, so whether it is missing is hashed too."""
    return {f"_{k}": F.xxhash64(F.col(k).isNull(), k) for k in CUBE_KEYS}


def _counts(lines: DataFrame, id_col: str) -> DataFrame:
    """Distinct ids per subtotal. All combinations in which an id occurs are brought
    together once, so that the up to sixteen subtotals of each are found and reduced
    to distinct ones where they are, and only counts leave the task."""
    # Distinct rows first: an account with a large share of all lines has few combinations.
    found = lines.where(F.col(id_col).isNotNull()).select(*CUBE_KEYS, id_col).distinct()
    # More tasks than usual, since rows multiply within them.
    found = found.repartition(4 * shuffle_partitions(lines.sparkSession), id_col)
    levels = F.array(*[F.lit(i).cast("bigint") for i in range(1 << len(CUBE_KEYS))])
    subtotals = found.select(id_col, *[h.alias(k) for k, h in _key_hashes().items()]).withColumn("_level", F.explode(levels))
    subtotals = subtotals.select(id_col, _subtotal(F.col("_level")).alias("_subtotal")).distinct()
    return subtotals.groupBy("_subtotal").agg(F.count(F.lit(1)).alias("_ids"))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Sales, distinct orders and distinct customers for every combination of
    month, region, category and segment, and for every subtotal.

    A key that a row sums over is null and its flag true; null with a false flag
    stands for lines that lack the value. Sales are summed per combination and
    only those sums are added up further. Orders and customers can recur in
    several combinations, so each is counted once for every subtotal it is in.
    """
    keys = list(CUBE_KEYS)
    sums = lines.groupBy(*keys).agg(F.sum(money("sales")).alias("sales"))
    flags = [F.grouping(k).cast("boolean").alias(f) for k, f in CUBE_KEYS.items()]
    total = F.coalesce(F.sum("sales").cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).cast("double")
    cube = sums.cube(*keys).agg(*flags, F.grouping_id(*keys).alias("_level"), total.alias("sales"))
    cube = cube.withColumns(_key_hashes()).withColumn("_subtotal", _subtotal(F.col("_level")))
    for id_col, name in [("order_id", "orders"), ("customer_id", "customers")]:
        counts = _counts(lines, id_col).withColumnRenamed("_ids", name)
        cube = cube.join(counts, "_subtotal", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return cube.select(*keys, *CUBE_KEYS.values(), "sales", "orders", "customers")
