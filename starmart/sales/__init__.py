"""Vehicle sales jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write tables also take a ``location``, and jobs that register them take a catalog ``prefix``. These
default to a new directory under ``spark.checkpoint.dir`` and a unique prefix.
"""

from starmart.sales.conforming.layer import (
    cleanse_sales,
    conformed_sales_load,
    drop_resent_sales,
    normalize_sales,
    units_by_year_branch,
)
from starmart.sales.conforming.schemas import (
    cast_columns,
    enforce_schema,
    evolve_schema,
)
from starmart.sales.estimates.approximations import (
    approx_active_branches,
    approx_hot_members,
    approx_price_quantiles,
    dashboard_sample,
)
from starmart.sales.estimates.branches import branch_model_suggestions, branch_segments
from starmart.sales.estimates.outlook import (
    monthly_units_forecast,
    unusual_sales_periods,
)
from starmart.sales.estimates.prices import revenue_estimates
from starmart.sales.history.dealers import (
    dealer_changes_apply,
    dealer_history_build,
    dealer_history_merge,
    point_in_time_join,
    tier_revenue_then_and_now,
)
from starmart.sales.ingestion.csv_extracts import (
    csv_file_audit,
    csv_ingest,
    extract_to_dashboard,
)
from starmart.sales.ingestion.watermarks import (
    watermark_extract,
    watermark_lookback_extract,
)
from starmart.sales.loads.accounts import (
    dimension_load_audit,
    fact_change_feed,
    layer_reconciliation,
)
from starmart.sales.loads.intake import star_evolving_load, star_gated_load
from starmart.sales.loads.recovery import (
    star_full_refresh,
    star_load_restart,
    withdraw_bad_load,
)
from starmart.sales.loads.runs import (
    partitioned_fact_merge,
    star_as_of_load,
    star_incremental_load,
    star_initial_load,
    star_monthly_sales,
    star_type2_load,
    summary_table_refresh,
)
from starmart.sales.loads.steps import (
    assign_surrogate_keys,
    calendar_dimension_load,
    detect_branch_changes,
    dim_branch_load,
    dim_date_load,
    dim_dealer_load,
    dim_model_load,
    dimension_load_preview,
    fact_sales_load,
    resolve_fact_keys,
)
from starmart.sales.networks.hierarchies import dealer_succession, region_tree_rollup
from starmart.sales.networks.identities import (
    branch_identity_clusters,
    similar_dealer_groups,
    similar_dealer_names,
)
from starmart.sales.quality.integrity import (
    duplicate_member_repair,
    star_integrity_audit,
)
from starmart.sales.quality.profiles import (
    column_profile,
    late_arrival_report,
    price_outliers,
)
from starmart.sales.quality.rules import (
    member_conflicts,
    quality_rule_report,
    quarantine_bad_sales,
)
from starmart.sales.reports.performance import (
    drill_down_subtotals,
    drill_through_details,
    sales_performance,
    top_models_per_family,
)
from starmart.sales.reports.products import (
    dashboard_cube,
    regional_product_share,
    unit_price_percentiles,
)
from starmart.sales.reports.standings import branch_revenue_pareto, dealer_leaderboard
from starmart.sales.reports.trends import (
    dealer_rolling_revenue,
    price_volume_split,
    regional_trend,
    sales_trend,
    same_branch_growth,
)
from starmart.sales.streams.replays import (
    stream_conform_once,
    stream_csv_ingest,
    stream_daily_sales,
    stream_dealer_history,
    stream_quality_monitor,
    stream_regional_windows,
    stream_star_load,
)

__all__ = [
    "approx_active_branches",
    "approx_hot_members",
    "approx_price_quantiles",
    "assign_surrogate_keys",
    "branch_identity_clusters",
    "branch_model_suggestions",
    "branch_revenue_pareto",
    "branch_segments",
    "calendar_dimension_load",
    "cast_columns",
    "cleanse_sales",
    "column_profile",
    "conformed_sales_load",
    "csv_file_audit",
    "csv_ingest",
    "dashboard_cube",
    "dashboard_sample",
    "dealer_changes_apply",
    "dealer_history_build",
    "dealer_history_merge",
    "dealer_leaderboard",
    "dealer_rolling_revenue",
    "dealer_succession",
    "detect_branch_changes",
    "dim_branch_load",
    "dim_date_load",
    "dim_dealer_load",
    "dim_model_load",
    "dimension_load_audit",
    "dimension_load_preview",
    "drill_down_subtotals",
    "drill_through_details",
    "drop_resent_sales",
    "duplicate_member_repair",
    "enforce_schema",
    "evolve_schema",
    "extract_to_dashboard",
    "fact_change_feed",
    "fact_sales_load",
    "late_arrival_report",
    "layer_reconciliation",
    "member_conflicts",
    "monthly_units_forecast",
    "normalize_sales",
    "partitioned_fact_merge",
    "point_in_time_join",
    "price_outliers",
    "price_volume_split",
    "quality_rule_report",
    "quarantine_bad_sales",
    "region_tree_rollup",
    "regional_product_share",
    "regional_trend",
    "resolve_fact_keys",
    "revenue_estimates",
    "sales_performance",
    "sales_trend",
    "same_branch_growth",
    "similar_dealer_groups",
    "similar_dealer_names",
    "star_as_of_load",
    "star_evolving_load",
    "star_full_refresh",
    "star_gated_load",
    "star_incremental_load",
    "star_initial_load",
    "star_integrity_audit",
    "star_load_restart",
    "star_monthly_sales",
    "star_type2_load",
    "stream_conform_once",
    "stream_csv_ingest",
    "stream_daily_sales",
    "stream_dealer_history",
    "stream_quality_monitor",
    "stream_regional_windows",
    "stream_star_load",
    "summary_table_refresh",
    "tier_revenue_then_and_now",
    "top_models_per_family",
    "unit_price_percentiles",
    "units_by_year_branch",
    "unusual_sales_periods",
    "watermark_extract",
    "watermark_lookback_extract",
    "withdraw_bad_load",
]
