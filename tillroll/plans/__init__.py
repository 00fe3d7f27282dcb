"""Batch stages that write the analytic tables, and the whole pipeline."""

from tillroll.plans.stages import (
    STAGE_TABLES,
    clean_lines_by_order,
    customer_stage,
    dashboard_stage,
    explore_stage,
    feature_stage,
    materialize_lines,
    quality_report,
    run_all_stages,
    store_by_order,
)

__all__ = [
    "STAGE_TABLES",
    "clean_lines_by_order",
    "customer_stage",
    "dashboard_stage",
    "explore_stage",
    "feature_stage",
    "materialize_lines",
    "quality_report",
    "run_all_stages",
    "store_by_order",
]
