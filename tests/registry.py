"""Library jobs by query name, for the tests (the same callables the entry points list)."""

from cohortcast.plans import budget, cohorts, completion, incremental, report, revenue, stored, targets

JOBS = {
    "dense_cumulative_curve": cohorts.dense_cumulative_curve,
    "campaign_curve_pivot": report.campaign_curve_pivot,
    "young_weekly_rollup": targets.young_weekly_rollup,
    "curve_increments": targets.curve_increments,
    "decay_ratios": targets.decay_ratios,
    "decay_rate": targets.decay_rate,
    "curve_completion": targets.curve_completion,
    "young_growth_multipliers": targets.young_growth_multipliers,
    "cohort_installs": cohorts.cohort_installs,
    "mature_cohort_revenue": cohorts.mature_cohort_revenue,
    "recent_cohort_revenue": cohorts.recent_cohort_revenue,
    "campaign_cohort_revenue": report.campaign_cohort_revenue,
    "sized_mature_cohort_revenue": cohorts.sized_mature_cohort_revenue,
    "sized_recent_cohort_revenue": cohorts.sized_recent_cohort_revenue,
    "bound_checkpoint_query": stored.bound_checkpoint_query,
    "roi_forecast_run": report.roi_forecast_run,
    "roi_forecast_rerun": report.roi_forecast_rerun,
    "growth_targets_run": targets.growth_targets_run,
    "scored_campaign_cohorts": report.scored_campaign_cohorts,
    "forecast_long": report.forecast_long,
    "forecast_report": report.forecast_report,
    "targets_csv_snapshot": targets.targets_csv_snapshot,
    "mature_curve_pivot": cohorts.mature_curve_pivot,
    "payback_day_estimate": report.payback_day_estimate,
    "cohort_revenue_upsert": incremental.cohort_revenue_upsert,
    "late_arrival_profile": revenue.late_arrival_profile,
    "approx_payers_per_cohort": revenue.approx_payers_per_cohort,
    "revenue_quantiles_per_week": revenue.revenue_quantiles_per_week,
    "target_drift": targets.target_drift,
    "decay_rate_by_segment": targets.decay_rate_by_segment,
    "mature_targets": targets.mature_targets,
    "seasonal_index": targets.seasonal_index,
    "young_app_targets": targets.young_app_targets,
    "all_targets": targets.all_targets,
    "reference_week_alignment": report.reference_week_alignment,
    "campaign_target_match": report.campaign_target_match,
    "latest_checkpoint": report.latest_checkpoint,
    "revenue_forecast": report.revenue_forecast,
    "break_even_targets": report.break_even_targets,
    "anchor_targets": targets.anchor_targets,
    "young_level": targets.young_level,
    "campaign_roi_summary": report.campaign_roi_summary,
    "campaign_payback_rollup": report.campaign_payback_rollup,
    "top_campaigns_by_roas": report.top_campaigns_by_roas,
    "weekly_network_group_report": report.weekly_network_group_report,
    "cohort_arpu_curve": cohorts.cohort_arpu_curve,
    "weekly_ltv_matrix": cohorts.weekly_ltv_matrix,
    "forecast_backfill": report.forecast_backfill,
    "forecast_backtest": report.forecast_backtest,
    "whale_concentration": revenue.whale_concentration,
    "daily_app_revenue": revenue.daily_app_revenue,
    "latest_forecast_per_cohort": report.latest_forecast_per_cohort,
    "campaign_type_report": report.campaign_type_report,
    "forecast_accuracy_by_checkpoint": report.forecast_accuracy_by_checkpoint,
    "report_table_catch_up": report.report_table_catch_up,
    "late_revenue_completion": completion.late_revenue_completion,
    "young_curve_forecast": completion.young_curve_forecast,
    "budget_split": budget.budget_split,
    "install_value_forecast": budget.install_value_forecast,
    "install_value_errors": budget.install_value_errors,
    "campaign_lookup_repair": budget.campaign_lookup_repair,
}
