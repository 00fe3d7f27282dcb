"""One entry point per published result: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the landed tables as Parquet
(``order_lines.parquet``, ``csv_exports.parquet``, ``line_corrections.parquet``).
Each job reads what it needs and returns a lazy DataFrame; jobs that write
tables (the stages, loads and streams) write under a fresh folder inside the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import plans
from tillroll.functions import clip, parse_us_date, round_half_even, safe_ratio, strip_white_space
from tillroll.operators import (
    as_reported,
    baskets,
    cleaning,
    cohorts,
    corrections,
    cube,
    customer_dimension,
    distributions,
    enrich,
    forecasts,
    level_shifts,
    profit_drivers,
    public_extract,
    quality,
    ranking,
    reach,
    return_scores,
    rfm,
    star_schema,
    summaries,
    trends,
)
from tillroll.schema import CLEAN_COLUMNS, CORRECTIONS_SCHEMA, CSV_EXPORTS_SCHEMA, TEXT_COLUMNS
from tillroll.session import ensure_checkpoint_dir, new_run_dir, work_root
from tillroll.sources import (
    csv_exports,
    read_csv_exports,
    read_line_corrections,
    read_order_lines,
    table_path,
    write_csv,
)
from tillroll.streaming import LineStream, SalesHistory, landed_stream


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where job ``name`` writes its output for ``data_dir``: always the same
    folder under the session's work folder, so a re-run replaces or resumes it."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/output/{source}/{name}"


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet, replacing earlier output."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table over the landed order lines (lazy, not written)."""
    return cleaning.clean_lines(read_order_lines(spark, data_dir))


def shared_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table written once as Parquet, for jobs whose plan reads
    some columns of the lines in many branches around eager steps (the enrichment
    joins around customer scoring). Other jobs recompute the lines instead."""
    return plans.materialize_lines(clean_order_lines(spark, data_dir), new_run_dir(spark, "clean-lines"))


def clean_lines_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table over a copy stored by order, for jobs that put order
    totals on whole lines."""
    return plans.clean_lines_by_order(read_order_lines(spark, data_dir), new_run_dir(spark, "lines-by-order"))


# --- summaries ------------------------------------------------------------

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_sales(clean_order_lines(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_summary(clean_order_lines(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.region_summary(clean_order_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.order_totals(clean_order_lines(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_category_sales(clean_order_lines(spark, data_dir))


def margin_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.margin_by_discount(clean_order_lines(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_customers_by_sales(clean_order_lines(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.loss_making_products(clean_order_lines(spark, data_dir))


def ship_days_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.ship_days_by_mode(clean_order_lines(spark, data_dir))


def customer_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customer_order_intervals(clean_order_lines(spark, data_dir))


def subcategory_region_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.subcategory_region_profit(clean_order_lines(spark, data_dir))


# --- trends ---------------------------------------------------------------

def monthly_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_rolling_means(clean_order_lines(spark, data_dir))


def monthly_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_yoy_growth(clean_order_lines(spark, data_dir))


def months_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_months_since_start(clean_order_lines(spark, data_dir))


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_gaps(clean_order_lines(spark, data_dir))


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_features(clean_order_lines(spark, data_dir))


def regional_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.regional_monthly_trend(clean_order_lines(spark, data_dir))


# --- ranking, RFM and cohorts --------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(clean_order_lines(spark, data_dir))


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rfm.frequency_rank(rfm.rfm_metrics(clean_order_lines(spark, data_dir)))
    return ranked.select("customer_id", "customer_name", "segment", "frequency", "frequency_rank")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rfm.rfm_scores(rfm.rfm_metrics(clean_order_lines(spark, data_dir)))
    return scored.select("customer_id", "customer_name", "segment", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", "rfm_score", "rfm_sum")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rfm.rfm_scores(rfm.rfm_metrics(clean_order_lines(spark, data_dir)))
    return rfm.rfm_segments(scored).select("customer_id", "customer_name", "segment",
                                           "r_score", "f_score", "m_score", "segment_rfm")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_rfm(clean_order_lines(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm.customer_rfm(clean_order_lines(spark, data_dir)))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_distribution(rfm.customer_rfm(clean_order_lines(spark, data_dir)))


def order_value_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    totals = summaries.order_totals(clean_order_lines(spark, data_dir)).checkpoint(eager=True)
    binned = ranking.quantile_bins(totals, "order_total_sales", "value_bin")
    return binned.select("order_id", "order_total_sales", "value_bin")


def cohort_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_fields(clean_order_lines(spark, data_dir)).select(
        "row_id", "customer_id", "order_month", "cohort_month", "cohort_index")


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(clean_order_lines(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohorts.cohort_counts(clean_order_lines(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.cohort_counts(clean_order_lines(spark, data_dir)))


def cohort_retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_pct(cohorts.cohort_counts(clean_order_lines(spark, data_dir)))


def retention_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_kpi(cohorts.cohort_counts(clean_order_lines(spark, data_dir)))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(clean_order_lines(spark, data_dir))


# --- line-level cleaning steps over landed lines --------------------------

def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir)
    return landed.select("row_id", parse_us_date("order_date").alias("order_date"),
                         parse_us_date("ship_date").alias("ship_date"))


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir)
    return landed.select("row_id", *[strip_white_space(c).alias(c) for c in TEXT_COLUMNS])


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.business_columns(read_order_lines(spark, data_dir))
    return cleaning.drop_duplicate_lines(cleaning.trim_text(cleaning.parse_dates(df)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir).select("row_id", parse_us_date("order_date").alias("order_date"))
    return cleaning.calendar_features(landed)


def ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = cleaning.parse_dates(read_order_lines(spark, data_dir).select("row_id", "order_date", "ship_date"))
    return cleaning.ship_days(landed).select("row_id", "ship_days")


def line_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir)
    return landed.select("row_id", safe_ratio("profit", "sales").alias("profit_margin"))


def discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir).select("row_id", "discount")
    return cleaning.with_discount_flag(landed).select("row_id", "discounted")


def clipped_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir)
    return landed.select("row_id", clip(safe_ratio("profit", "sales"), -1.0, 1.0).alias("clipped_margin"))


def round_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_order_lines(spark, data_dir)
    return landed.select("row_id", *[round_half_even(c, 2).alias(c) for c in ("sales", "discount", "profit")])


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed lines and write the clean table (Parquet) to their
    output folder; returns the written table."""
    path = output_dir(spark, data_dir, "clean_lines")
    clean_order_lines(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- quality ----------------------------------------------------------------

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_overview(clean_order_lines(spark, data_dir))


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_overview(clean_order_lines(spark, data_dir), approximate=True)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_count(read_order_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(clean_order_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return quality.numeric_summary(
        clean_order_lines(spark, data_dir).select("sales", "quantity", "discount", "profit").checkpoint())


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_summary(clean_order_lines(spark, data_dir), approximate=True)


def repeated_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_landings(read_order_lines(spark, data_dir))


def customer_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_identity_conflicts(clean_order_lines(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_name_conflicts(clean_order_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that fail a check, with reasons, and return that table."""
    bad = quality.quarantine_bad_lines(read_order_lines(spark, data_dir))
    return _written(bad, output_dir(spark, data_dir, "quarantine"))


# --- distributions ----------------------------------------------------------

def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.margin_histogram(clean_order_lines(spark, data_dir))


def margin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.margin_density(clean_order_lines(spark, data_dir))


def binned_margin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.binned_margin_density(clean_order_lines(spark, data_dir))


def margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    lines = clean_order_lines(spark, data_dir).select("category", "sales", "profit").checkpoint()
    return distributions.margin_box_stats(lines)


def approx_margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.margin_box_stats(clean_order_lines(spark, data_dir), approximate=True)


# --- ordering and previews --------------------------------------------------

def sorted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.sorted_positions(clean_order_lines(spark, data_dir))


def monthly_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    m = trends.monthly_features(clean_order_lines(spark, data_dir))
    return ranking.head_tail(m, "order_month", 6,
                             ["order_month", "sales", "profit", "sales_yoy_growth", "months_since_start"])


# --- enrichment -------------------------------------------------------------

def attach_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean_order_lines(spark, data_dir)
    return enrich.attach_order_totals(lines.select("row_id", "order_id"), lines).select(
        "row_id", "order_id", *enrich.ORDER_TOTAL_COLUMNS)


def attach_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean_order_lines(spark, data_dir)
    rows = enrich.attach_monthly_features(lines.select("row_id", "order_month"), trends.monthly_features(lines))
    return rows.select("row_id", "order_month", *enrich.MONTH_FEATURE_COLUMNS)


def attach_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = shared_clean_lines(spark, data_dir)
    rows = enrich.attach_rfm(lines.select("row_id", "customer_id"), rfm.customer_rfm(lines))
    return rows.select("row_id", "customer_id", *enrich.RFM_LINE_COLUMNS)


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.orders_enriched(clean_lines_by_order(spark, data_dir))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat dashboard extract, write it as CSV with a header to its
    output folder, and return the extract."""
    return _exported(clean_lines_by_order(spark, data_dir), output_dir(spark, data_dir, "dashboard_data"))


def _exported(lines: DataFrame, path: str) -> DataFrame:
    """The extract of ``lines``, computed once into a typed table beside the CSV
    folder at ``path`` and copied there from it."""
    extract = _written(enrich.dashboard_extract(lines), f"{path}_table")
    write_csv(extract, path)
    return extract


def corrected_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard extract of the corrected lines, in an output folder of its
    own, so dashboards show restated revenue."""
    lines = corrections.apply_line_corrections(clean_lines_by_order(spark, data_dir),
                                               read_line_corrections(spark, data_dir))
    lines = plans.store_by_order(lines, new_run_dir(spark, "corrected-lines"))
    return _exported(lines, output_dir(spark, data_dir, "corrected_dashboard_data"))


def segment_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.segment_revenue_by_region(enrich.dashboard_extract(shared_clean_lines(spark, data_dir)))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard extract as a lazy DataFrame, without writing it."""
    return enrich.dashboard_extract(clean_lines_by_order(spark, data_dir))


# --- restatements -----------------------------------------------------------

def corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines with all restatements merged (lazy, not written)."""
    return corrections.apply_line_corrections(clean_order_lines(spark, data_dir),
                                              read_line_corrections(spark, data_dir))


def apply_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line table with all restatements merged, and beside it the
    restatements whose line id never landed; return the lines."""
    _written(orphan_corrections(spark, data_dir), output_dir(spark, data_dir, "orphan_corrections"))
    return _written(corrected_lines(spark, data_dir), output_dir(spark, data_dir, "corrected_lines"))


def corrected_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_sales(corrected_lines(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean line a restatement deletes or changes, with its measures
    before and after the merge."""
    return corrections.restatement_audit(clean_order_lines(spark, data_dir),
                                         read_line_corrections(spark, data_dir))


def orphan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.orphan_corrections(read_line_corrections(spark, data_dir),
                                          read_order_lines(spark, data_dir))


# --- legacy CSV exports -----------------------------------------------------

def csv_field_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_exports.csv_field_count_mismatches(read_csv_exports(spark, data_dir))


def csv_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy CSV records that fail the date, order id or customer id checks."""
    return csv_exports.csv_export_quarantine(read_csv_exports(spark, data_dir))


def csv_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines from the legacy CSV exports (lazy, not written)."""
    return cleaning.clean_lines(csv_exports.parse_csv_exports(read_csv_exports(spark, data_dir)))


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into clean lines, write them (Parquet) to their
    output folder, and beside them the records with a wrong number of fields;
    return the lines."""
    _written(csv_field_count_mismatches(spark, data_dir), output_dir(spark, data_dir, "csv_field_count_mismatches"))
    path = output_dir(spark, data_dir, "csv_export_lines")
    csv_export_lines(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- stages -----------------------------------------------------------------

def _stage_input(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, str]:
    out_dir = output_dir(spark, data_dir, label)
    lines = plans.store_by_order(clean_lines_by_order(spark, data_dir), f"{out_dir}/_clean_lines")
    return lines.select(*CLEAN_COLUMNS), out_dir


def explore_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, out_dir = _stage_input(spark, data_dir, "explore_stage")
    return plans.explore_stage(lines, out_dir)


def feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = output_dir(spark, data_dir, "feature_stage")
    lines = plans.clean_lines_by_order(read_order_lines(spark, data_dir), f"{out_dir}/_clean_lines")
    return plans.feature_stage(lines, out_dir)


def customer_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, out_dir = _stage_input(spark, data_dir, "customer_stage")
    return plans.customer_stage(lines, out_dir)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.run_all_stages(clean_lines_by_order(spark, data_dir), output_dir(spark, data_dir, "all_stages"))


# --- streams ----------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, label: str, aggregates: tuple[str, ...],
            after_batch: Callable[[LineStream], None] | None = None) -> LineStream:
    """Run a line stream over the landed order lines until everything landed
    so far is processed, in the job's output folder; a second
    call resumes where the first ended."""
    stream = LineStream(spark, output_dir(spark, data_dir, label), aggregates, after_batch)
    stream.run(landed_stream(spark, table_path(data_dir, "order_lines")))
    return stream


def incremental_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "incremental_line_load", ()).clean_lines()


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "streaming_monthly_sales", ("monthly",)).monthly_sales()


def streaming_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "streaming_order_totals", ("orders",)).order_totals()


def streaming_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "streaming_rfm_metrics", ("customers",)).rfm_metrics()


def streaming_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label all customers anew after every load, since one line can
    move everybody's quintiles, and keep the current customer table. While too few
    customers have landed to be scored, loading goes on without a table."""
    path, current = output_dir(spark, data_dir, "current_customer_rfm"), {}

    def rescore(stream: LineStream) -> None:
        current.clear()
        try:
            current["table"] = _written(rfm.scored_customers(stream.rfm_metrics()), path)
        except ranking.DuplicateEdgesError:
            return

    stream = _stream(spark, data_dir, "streaming_customer_rfm", ("customers",), rescore)
    # Nothing new, or no scores for all that has landed: the latter fails here.
    if "table" not in current:
        current["table"] = _written(rfm.scored_customers(stream.rfm_metrics()), path)
    return current["table"]


def streaming_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "streaming_cohort_counts", ("cohorts",)).cohort_counts()


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "late_arriving_lines", ("late",)).late_lines()


def unified_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in what has landed of all three feeds since the last call, and return
    the corrected history of store and export lines."""
    feeds = {
        "store_lines": landed_stream(spark, table_path(data_dir, "order_lines")),
        "export_lines": landed_stream(spark, table_path(data_dir, "csv_exports"), schema=CSV_EXPORTS_SCHEMA),
        "restatements": landed_stream(spark, table_path(data_dir, "line_corrections"), schema=CORRECTIONS_SCHEMA),
    }
    return SalesHistory(spark, output_dir(spark, data_dir, "sales_history")).run(**feeds)


def yearly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.yearly_rfm_snapshots(clean_order_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_migration(rfm.yearly_rfm_snapshots(clean_order_lines(spark, data_dir)))


# --- products and customers -------------------------------------------------

def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(clean_order_lines(spark, data_dir))


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.next_product_offers(shared_clean_lines(spark, data_dir))


def profit_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_drivers.profit_change_drivers(clean_order_lines(spark, data_dir))


def product_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.product_sales_forecast(clean_order_lines(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_dimension.customer_history(clean_order_lines(spark, data_dir))


def customer_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_scores.customer_return_scores(clean_order_lines(spark, data_dir))


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.sales_level_shifts(clean_order_lines(spark, data_dir))


# --- dashboards and past reports --------------------------------------------

def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.sales_cube(cleaning.clean_line_columns(read_order_lines(spark, data_dir), cube.CUBE_LINE_COLUMNS))


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored daily summaries up to date and answer every span of
    months from them."""
    lines = clean_order_lines(spark, data_dir)
    return reach.monthly_reach(reach.add_to_reach(spark, output_dir(spark, data_dir, "daily_reach"), lines))


def public_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that can be shown outside the company as CSV with a header,
    and return them."""
    extract = public_extract.public_extract(shared_clean_lines(spark, data_dir))
    extract = plans.materialize_lines(extract, new_run_dir(spark, "public-extract"))
    write_csv(extract, output_dir(spark, data_dir, "public_dashboard_data"))
    return extract


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean lines into the stored fact table and dimensions, and return
    the fact table."""
    return star_schema.load_star_schema(output_dir(spark, data_dir, "warehouse"), shared_clean_lines(spark, data_dir))


def sales_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_reported.sales_as_reported(read_order_lines(spark, data_dir), read_line_corrections(spark, data_dir))


def gap_filled_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-grain trend table where missing months count as months without sales."""
    return trends.monthly_features(clean_order_lines(spark, data_dir), on_gap="fill")
