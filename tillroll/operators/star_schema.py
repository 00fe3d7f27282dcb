"""The clean lines as a warehouse keeps them: one fact table and three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import broadcast_if_few, null_safe_join, row_hashes

#: The columns that make up a row of each dimension.
DIMENSIONS = {
    "customer": ["customer_id", "customer_name", "segment"],
    "product": ["product_id", "product_name", "category", "sub_category"],
    "place": ["country", "region", "state", "city", "postal_code"],
}
FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_key", "product_key", "place_key",
    "sales", "quantity", "discount", "profit",
]


def add_to_dimension(path: str, lines: DataFrame, name: str) -> DataFrame:
    """Give every combination of the dimension's values that is new in ``lines`` a
    key, and return the table stored at ``path`` (none at first).

    Known rows are never written again, so they keep their keys, and a second run
    over the same lines adds nothing. Null counts as a value like any other. New
    keys follow the largest one; they are unique but not without gaps.
    """
    spark, columns, key = lines.sparkSession, DIMENSIONS[name], f"{name}_key"
    rows = lines.select(*columns).distinct()
    new = rows.select((F.monotonically_increasing_id() + 1).alias(key), *columns)
    spark.createDataFrame([], new.schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(new.schema).parquet(path)
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = null_safe_join(rows, known.select(*columns), columns, "left_anti")
    new.select((F.monotonically_increasing_id() + last + 1).alias(key), *columns).write.mode("append").parquet(path)
    return spark.read.schema(known.schema).parquet(path)


def fact_rows(lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The lines with the keys of their dimension rows. Lines meet the dimensions by
    hashes, so that the joins move no texts."""
    hashes = {name: [h.alias(f"{name}_{n}") for n, h in row_hashes(columns).items()] for name, columns in DIMENSIONS.items()}
    own = [c for c in FACT_COLUMNS if c in lines.columns]
    facts = lines.select(*own, *[h for both in hashes.values() for h in both])
    for name, dimension in dimensions.items():
        keyed = dimension.select(f"{name}_key", *hashes[name])
        facts = facts.join(broadcast_if_few(keyed), [f"{name}_hash_1", f"{name}_hash_2"])
    return facts.select(*FACT_COLUMNS)


def load_star_schema(path: str, lines: DataFrame) -> DataFrame:
    """Bring the dimensions below ``path`` up to date with ``lines``, replace the
    fact table there and return it: one row per line with the keys of its customer,
    product and place. Joining the dimensions back gives the lines again."""
    dimensions = {name: add_to_dimension(f"{path}/{name}", lines, name) for name in DIMENSIONS}
    fact_rows(lines, dimensions).write.mode("overwrite").parquet(f"{path}/sales")
    return lines.sparkSession.read.parquet(f"{path}/sales")
