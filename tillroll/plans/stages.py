"""The four batch stages and the pipeline that runs them on one clean table.

Each stage writes its tables under ``out_dir/<table>`` (replacing earlier
output, so a re-run never appends) and returns one row per written table
with its row count, observed during the write itself. Tables that feed
several writes (month features, the customer table, cohort counts) are
materialized once with a reliable checkpoint, so an executor lost mid-stage
costs a task retry, not a recomputation of the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, cohorts, enrich, quality, rfm, summaries, trends
from tillroll.operators.common import with_order_share
from tillroll.schema import ORDER_SHARE
from tillroll.session import ensure_checkpoint_dir, shuffle_partitions
from tillroll.sources import write_table

STAGE_TABLES: dict[str, list[str]] = {
    "explore": ["monthly_sales", "category_summary", "region_summary"],
    "features": ["orders_enriched", "monthly_features"],
    "customers": ["customer_rfm", "rfm_segment_summary", "cohort_counts", "cohort_retention"],
    "export": ["dashboard_data"],
}


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _write_counted(df: DataFrame, path: str, fmt: str) -> int:
    """Write ``df`` and return how many rows were written, counted by an
    observation during the write itself (no second pass over the data)."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    return int(obs.get["rows"])


def _kept(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a table that feeds several writes."""
    ensure_checkpoint_dir(_spark(df))
    return df.checkpoint(eager=True)


def materialize_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the clean lines once (Parquet) and read them back, so every
    stage shares one copy and the cleaning lineage is cut."""
    lines.write.mode("overwrite").parquet(path)
    return _spark(lines).read.parquet(path)


def store_by_order(lines: DataFrame, path: str) -> DataFrame:
    """Write lines (Parquet) in buckets by order and read them back. Copies of a
    line and the lines of an order then lie together, so that finding copies and
    summing orders shuffles no whole lines. Lines without an order id are dealt
    by row id."""
    spark = _spark(lines)
    name = f"lines_{uuid.uuid4().hex}"
    writer = with_order_share(lines).write.mode("overwrite").option("path", path).option("compression", "zstd")
    writer.bucketBy(shuffle_partitions(spark), "order_id", ORDER_SHARE).saveAsTable(name)
    # Spark reads buckets only by a table's name. The name isn't needed after
    # that, and dropping it leaves the files.
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def clean_lines_by_order(landed: DataFrame, path: str) -> DataFrame:
    """The clean line table over a copy of the landed lines stored by order."""
    return cleaning.distinct_lines(store_by_order(cleaning.typed_lines(landed), path))


def quality_report(lines: DataFrame) -> dict[str, DataFrame]:
    """The data-quality report of a clean line table."""
    return {
        "dataset_overview": quality.dataset_overview(lines),
        "null_counts": quality.null_counts(lines),
        "numeric_summary": quality.numeric_summary(lines),
        "duplicate_row_count": quality.duplicate_row_count(lines, list(lines.columns)),
    }


def explore_stage(lines: DataFrame, out_dir: str, fmt: str = "csv") -> DataFrame:
    """Write monthly_sales, category_summary and region_summary, plus the
    quality report under ``out_dir/quality_report``."""
    counts = []
    for name, table in [("monthly_sales", summaries.monthly_sales(lines)),
                        ("category_summary", summaries.category_summary(lines)),
                        ("region_summary", summaries.region_summary(lines))]:
        counts.append((name, _write_counted(table, f"{out_dir}/{name}", fmt)))
    for name, table in quality_report(lines).items():
        write_table(table, f"{out_dir}/quality_report/{name}", fmt)
    return _summary(_spark(lines), counts)


def check_months(lines: DataFrame) -> None:
    """Raise before anything is written when a calendar month between the
    first and last order month has no line."""
    missing = trends.month_gaps(lines).orderBy("missing_month").limit(3).collect()
    if missing:
        months = ", ".join(str(r[0]) for r in missing)
        raise ValueError(f"order months are not contiguous; missing: {months}")


def feature_stage(lines: DataFrame, out_dir: str, fmt: str = "csv", monthly: DataFrame | None = None,
                  enriched: DataFrame | None = None) -> DataFrame:
    """Write orders_enriched and monthly_features; fails before writing
    either when a month is missing. A given ``monthly`` has been checked."""
    if monthly is None:
        check_months(lines)
        monthly = _kept(trends.monthly_features(lines))
    n_months = _write_counted(monthly, f"{out_dir}/monthly_features", fmt)
    enriched = enriched if enriched is not None else enrich.orders_enriched(lines, monthly)
    n_lines = _write_counted(enriched, f"{out_dir}/orders_enriched", fmt)
    return _summary(_spark(lines), [("orders_enriched", n_lines), ("monthly_features", n_months)])


def customer_stage(lines: DataFrame, out_dir: str, fmt: str = "csv",
                   customer_table: DataFrame | None = None) -> DataFrame:
    """Write customer_rfm, rfm_segment_summary, cohort_counts and the wide
    cohort_retention matrix; report segment counts and the month-1
    retention under ``out_dir/customer_report``."""
    table = customer_table if customer_table is not None else _kept(rfm.customer_rfm(lines))
    n_rfm = _write_counted(table, f"{out_dir}/customer_rfm", fmt)
    n_summary = _write_counted(rfm.rfm_segment_summary(table), f"{out_dir}/rfm_segment_summary", fmt)
    counts = _kept(cohorts.cohort_counts(lines))
    n_counts = _write_counted(counts, f"{out_dir}/cohort_counts", fmt)
    n_cohorts = _write_counted(cohorts.cohort_retention_matrix(counts), f"{out_dir}/cohort_retention", fmt)
    write_table(rfm.segment_distribution(table), f"{out_dir}/customer_report/segment_distribution", fmt)
    write_table(cohorts.retention_kpi(counts), f"{out_dir}/customer_report/retention_kpi", fmt)
    return _summary(_spark(lines), [("customer_rfm", n_rfm), ("rfm_segment_summary", n_summary),
                                    ("cohort_counts", n_counts), ("cohort_retention", n_cohorts)])


def dashboard_stage(lines: DataFrame, out_dir: str, customer_table: DataFrame | None = None,
                    monthly: DataFrame | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """Write the flat dashboard extract as CSV with a header
    (``out_dir/dashboard_data``)."""
    extract = enrich.dashboard_extract(lines, customer_table, monthly, enriched)
    n = _write_counted(extract, f"{out_dir}/dashboard_data", "csv")
    return _summary(_spark(lines), [("dashboard_data", n)])


def run_all_stages(lines: DataFrame, out_dir: str, fmt: str = "csv",
                   stages: tuple[str, ...] = ("explore", "features", "customers", "export")) -> DataFrame:
    """Clean lines once, then run the chosen stages on that copy, sharing the
    month and customer tables; returns the written tables' row counts (ten
    tables when all four stages run)."""
    unknown = set(stages) - set(STAGE_TABLES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    spark = _spark(lines)
    shared = store_by_order(lines, f"{out_dir}/_clean_lines")
    ensure_checkpoint_dir(spark)
    parts = []
    if "explore" in stages:
        parts.append(explore_stage(shared.drop(ORDER_SHARE), out_dir, fmt))
    monthly = table = enriched = None
    if "features" in stages or "export" in stages:
        check_months(shared)
        monthly = trends.monthly_features(shared).checkpoint(eager=True)
    if "customers" in stages or "export" in stages:
        table = rfm.customer_rfm(shared).checkpoint(eager=True)
    if "features" in stages and "export" in stages:
        enriched = materialize_lines(enrich.orders_enriched(shared, monthly), f"{out_dir}/_orders_enriched")
    if "features" in stages:
        parts.append(feature_stage(shared, out_dir, fmt, monthly, enriched))
    if "customers" in stages:
        parts.append(customer_stage(shared, out_dir, fmt, table))
    if "export" in stages:
        parts.append(dashboard_stage(shared, out_dir, table, monthly, enriched))
    out = _summary(spark, [])
    for p in parts:
        out = out.unionByName(p)
    return out
