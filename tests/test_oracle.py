"""Each job against its DuckDB statement over the same landed tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from tillroll import jobs
from tillroll.operators import (
    baskets_sql,
    cleaning_sql,
    cohorts_sql,
    corrections_sql,
    cube_sql,
    customer_dimension_sql,
    distributions_sql,
    enrich_sql,
    forecasts_sql,
    profit_drivers_sql,
    public_extract_sql,
    quality_sql,
    rfm_sql,
    summaries_sql,
    trends_sql,
)
from tillroll.streaming import line_stream_sql

CASES = {
    "products_bought_together": (jobs.products_bought_together, baskets_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "next_product_offers": (jobs.next_product_offers, baskets_sql.NEXT_PRODUCT_OFFERS_SQL),
    "profit_change_drivers": (jobs.profit_change_drivers, profit_drivers_sql.PROFIT_CHANGE_DRIVERS_SQL),
    "public_dashboard_extract": (jobs.public_dashboard_extract, public_extract_sql.PUBLIC_EXTRACT_SQL),
    "product_sales_forecast": (jobs.product_sales_forecast, forecasts_sql.PRODUCT_SALES_FORECAST_SQL),
    "customer_history": (jobs.customer_history, customer_dimension_sql.CUSTOMER_HISTORY_SQL),
    "sales_cube": (jobs.sales_cube, cube_sql.SALES_CUBE_SQL),
    "streaming_customer_rfm": (jobs.streaming_customer_rfm, rfm_sql.CUSTOMER_RFM_SQL),
    "parse_order_dates": (jobs.parse_order_dates, cleaning_sql.PARSE_ORDER_DATES_SQL),
    "trim_text_columns": (jobs.trim_text_columns, cleaning_sql.TRIM_TEXT_COLUMNS_SQL),
    "drop_duplicate_lines": (jobs.drop_duplicate_lines, cleaning_sql.DROP_DUPLICATE_LINES_SQL),
    "calendar_features": (jobs.calendar_features, cleaning_sql.CALENDAR_FEATURES_SQL),
    "ship_days": (jobs.ship_days, cleaning_sql.SHIP_DAYS_SQL),
    "line_profit_margin": (jobs.line_profit_margin, cleaning_sql.LINE_PROFIT_MARGIN_SQL),
    "discount_flag": (jobs.discount_flag, cleaning_sql.DISCOUNT_FLAG_SQL),
    "clipped_margin": (jobs.clipped_margin, cleaning_sql.CLIPPED_MARGIN_SQL),
    "round_line_measures": (jobs.round_line_measures, cleaning_sql.ROUND_LINE_MEASURES_SQL),
    "load_clean_lines": (jobs.load_clean_lines, cleaning_sql.LOAD_CLEAN_LINES_SQL),
    "monthly_sales": (jobs.monthly_sales, summaries_sql.MONTHLY_SALES_SQL),
    "category_summary": (jobs.category_summary, summaries_sql.CATEGORY_SUMMARY_SQL),
    "region_summary": (jobs.region_summary, summaries_sql.REGION_SUMMARY_SQL),
    "order_totals": (jobs.order_totals, summaries_sql.ORDER_TOTALS_SQL),
    "monthly_category_sales": (jobs.monthly_category_sales, summaries_sql.MONTHLY_CATEGORY_SALES_SQL),
    "margin_by_discount": (jobs.margin_by_discount, summaries_sql.MARGIN_BY_DISCOUNT_SQL),
    "top_customers_by_sales": (jobs.top_customers_by_sales, summaries_sql.TOP_CUSTOMERS_BY_SALES_SQL),
    "loss_making_products": (jobs.loss_making_products, summaries_sql.LOSS_MAKING_PRODUCTS_SQL),
    "ship_days_by_mode": (jobs.ship_days_by_mode, summaries_sql.SHIP_DAYS_BY_MODE_SQL),
    "customer_order_intervals": (jobs.customer_order_intervals, summaries_sql.CUSTOMER_ORDER_INTERVALS_SQL),
    "subcategory_region_profit": (jobs.subcategory_region_profit, summaries_sql.SUBCATEGORY_REGION_PROFIT_SQL),
    "monthly_rolling_means": (jobs.monthly_rolling_means, trends_sql.MONTHLY_ROLLING_MEANS_SQL),
    "monthly_yoy_growth": (jobs.monthly_yoy_growth, trends_sql.MONTHLY_YOY_GROWTH_SQL),
    "months_since_start": (jobs.months_since_start, trends_sql.MONTHS_SINCE_START_SQL),
    "month_gaps": (jobs.month_gaps, trends_sql.MONTH_GAPS_SQL),
    "monthly_features": (jobs.monthly_features, trends_sql.MONTHLY_FEATURES_SQL),
    "regional_monthly_trend": (jobs.regional_monthly_trend, trends_sql.REGIONAL_MONTHLY_TREND_SQL),
    "monthly_head_tail": (jobs.monthly_head_tail, enrich_sql.MONTHLY_HEAD_TAIL_SQL),
    "sorted_lines": (jobs.sorted_lines, enrich_sql.SORTED_LINES_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm_sql.RFM_METRICS_SQL),
    "frequency_rank": (jobs.frequency_rank, rfm_sql.FREQUENCY_RANK_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm_sql.RFM_SCORES_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm_sql.RFM_SEGMENTS_SQL),
    "customer_rfm": (jobs.customer_rfm, rfm_sql.CUSTOMER_RFM_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary, rfm_sql.RFM_SEGMENT_SUMMARY_SQL),
    "segment_distribution": (jobs.segment_distribution, rfm_sql.SEGMENT_DISTRIBUTION_SQL),
    "yearly_rfm_snapshots": (jobs.yearly_rfm_snapshots, rfm_sql.YEARLY_RFM_SNAPSHOTS_SQL),
    "segment_migration": (jobs.segment_migration, rfm_sql.SEGMENT_MIGRATION_SQL),
    "order_value_quintiles": (jobs.order_value_quintiles, cohorts_sql.ORDER_VALUE_QUINTILES_SQL),
    "cohort_fields": (jobs.cohort_fields, cohorts_sql.COHORT_FIELDS_SQL),
    "cohort_counts": (jobs.cohort_counts, cohorts_sql.COHORT_COUNTS_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts_sql.COHORT_RETENTION_SQL),
    "cohort_retention_pct": (jobs.cohort_retention_pct, cohorts_sql.COHORT_RETENTION_PCT_SQL),
    "retention_kpi": (jobs.retention_kpi, cohorts_sql.RETENTION_KPI_SQL),
    "cohort_revenue": (jobs.cohort_revenue, cohorts_sql.COHORT_REVENUE_SQL),
    "dataset_overview": (jobs.dataset_overview, quality_sql.DATASET_OVERVIEW_SQL),
    "duplicate_row_count": (jobs.duplicate_row_count, quality_sql.DUPLICATE_ROW_COUNT_SQL),
    "null_counts": (jobs.null_counts, quality_sql.NULL_COUNTS_SQL),
    "numeric_summary": (jobs.numeric_summary, quality_sql.NUMERIC_SUMMARY_SQL),
    "repeated_landings": (jobs.repeated_landings, quality_sql.REPEATED_LANDINGS_SQL),
    "customer_identity_conflicts": (jobs.customer_identity_conflicts, quality_sql.CUSTOMER_IDENTITY_CONFLICTS_SQL),
    "product_name_conflicts": (jobs.product_name_conflicts, quality_sql.PRODUCT_NAME_CONFLICTS_SQL),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, quality_sql.QUARANTINE_BAD_LINES_SQL),
    "margin_histogram": (jobs.margin_histogram, distributions_sql.MARGIN_HISTOGRAM_SQL),
    "margin_density": (jobs.margin_density, distributions_sql.MARGIN_DENSITY_SQL),
    "margin_box_stats": (jobs.margin_box_stats, distributions_sql.MARGIN_BOX_STATS_SQL),
    "attach_order_totals": (jobs.attach_order_totals, enrich_sql.ATTACH_ORDER_TOTALS_SQL),
    "attach_monthly_features": (jobs.attach_monthly_features, enrich_sql.ATTACH_MONTHLY_FEATURES_SQL),
    "attach_rfm": (jobs.attach_rfm, enrich_sql.ATTACH_RFM_SQL),
    "orders_enriched": (jobs.orders_enriched, enrich_sql.ORDERS_ENRICHED_SQL),
    "dashboard_export": (jobs.dashboard_export, enrich_sql.DASHBOARD_EXPORT_SQL),
    "segment_revenue_by_region": (jobs.segment_revenue_by_region, enrich_sql.SEGMENT_REVENUE_BY_REGION_SQL),
    "apply_line_corrections": (jobs.apply_line_corrections, corrections_sql.APPLY_LINE_CORRECTIONS_SQL),
    "corrected_monthly_sales": (jobs.corrected_monthly_sales, corrections_sql.CORRECTED_MONTHLY_SALES_SQL),
    "orphan_corrections": (jobs.orphan_corrections, corrections_sql.ORPHAN_CORRECTIONS_SQL),
    "restatement_audit": (jobs.restatement_audit, corrections_sql.RESTATEMENT_AUDIT_SQL),
    "incremental_line_load": (jobs.incremental_line_load, cleaning_sql.LOAD_CLEAN_LINES_SQL),
    "streaming_monthly_sales": (jobs.streaming_monthly_sales, summaries_sql.MONTHLY_SALES_SQL),
    "streaming_order_totals": (jobs.streaming_order_totals, summaries_sql.ORDER_TOTALS_SQL),
    "streaming_rfm_metrics": (jobs.streaming_rfm_metrics, rfm_sql.RFM_METRICS_SQL),
    "streaming_cohort_counts": (jobs.streaming_cohort_counts, cohorts_sql.COHORT_COUNTS_SQL),
    "late_arriving_lines": (jobs.late_arriving_lines, line_stream_sql.LATE_ARRIVING_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name", ["load_clean_lines", "customer_rfm", "cohort_counts", "apply_line_corrections",
                                  "margin_box_stats", "dashboard_export", "next_product_offers", "profit_change_drivers",
                                  "public_dashboard_extract"])
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
