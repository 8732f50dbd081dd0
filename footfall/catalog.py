"""Registry of CLI commands, each named after its function."""

from __future__ import annotations

from collections.abc import Callable

from footfall.jobs import (
    backfills,
    buyer_register,
    closing,
    erasure,
    extract,
    member_changes,
    publishing,
    restatement,
    sales_fact,
    shop_totals,
    tills,
)
from footfall.models import forecast, freeze_risk, outlook, recommendations, segments
from footfall.plans import (
    abuse,
    affinity,
    audits,
    clearing,
    coupons,
    estimates,
    freezes,
    mall_report,
    membership,
    points,
    rollforward,
    signups,
    spending,
    tenant_report,
    tenants,
    traffic,
)
from footfall.streaming import landing, members, totals, visits
from footfall.streaming.points import follow_points

# Jobs write their own results to the output directory.
JOBS: list[Callable] = [
    publishing.publish_weekly_reports,
    publishing.publish_monthly_reports,
    publishing.file_mall_report,
    restatement.restate_reports,
    restatement.restate_after_feeds,
    closing.close_week,
    buyer_register.update_buyer_register,
    extract.extract_snapshot,
    erasure.erase_members,
    backfills.backfill_sales_reports,
    backfills.backfill_shop_metrics,
    backfills.update_buyer_estimates,
    sales_fact.load_sales_facts,
    shop_totals.update_shop_totals,
    tills.ingest_till_lines,
    tills.upsert_till_sales,
    member_changes.upsert_members,
    member_changes.update_status_history,
    segments.member_segments,
    outlook.train_lapse_model,
    outlook.train_value_model,
    landing.follow_sales,
    members.follow_signups,
    members.follow_frozen_list,
    members.follow_first_purchases,
    totals.follow_mall_weeks,
    totals.follow_shop_totals,
    visits.follow_visits,
    follow_points,
]

# Plans return a DataFrame, which the CLI writes to a dataset named after the function.
PLANS: list[Callable] = [
    signups.member_report,
    signups.source_growth,
    signups.signup_full_history,
    signups.period_signups,
    signups.parse_signup_times,
    mall_report.sales_report,
    mall_report.duplicate_grant_audit,
    mall_report.grants_with_sales,
    tenant_report.tenant_report,
    tenant_report.tenant_directory,
    tenant_report.tenant_locale_order,
    tenant_report.corrected_history,
    tenants.top_tenants,
    tenants.same_shop_growth,
    tenants.idle_tenant_spells,
    tenants.contract_type_performance,
    tenants.contract_groups,
    coupons.coupon_redemptions,
    coupons.non_coupon_sales,
    coupons.fully_couponed_sales,
    coupons.coupon_share_by_mall,
    coupons.coupon_uptake,
    points.points_issued_and_redeemed,
    points.member_points_ledger,
    points.points_ageing,
    points.points_reconciliation,
    clearing.points_clearing,
    clearing.mall_settlement,
    spending.sales_rollup,
    spending.ticket_percentiles,
    spending.spend_concentration,
    traffic.rolling_active_buyers,
    traffic.buyer_flows,
    traffic.month_to_date_backfill,
    traffic.mall_visit_stats,
    membership.signup_cohort_retention,
    membership.signup_conversion,
    membership.member_rfm,
    freezes.unfrozen_sales,
    freezes.frozen_member_sales,
    freezes.freeze_restatement,
    rollforward.lifetime_rollforward,
    audits.report_reconciliation,
    audits.refund_audit,
    audits.late_sales_audit,
    audits.orphan_key_audit,
    audits.source_column_profile,
    audits.receipt_audit_sample,
    abuse.double_booked_sales,
    abuse.card_burst_alerts,
    abuse.shop_day_anomalies,
    abuse.point_sharing_rings,
    affinity.shop_pair_affinity,
    affinity.mall_buyer_overlap,
    affinity.shop_flow_rank,
    affinity.frequent_shop_sets,
    estimates.approx_category_reach,
    estimates.approx_ticket_quantiles,
    estimates.approx_heavy_cards,
    segments.assign_segments,
    outlook.predict_lapses,
    outlook.predict_values,
    freeze_risk.freeze_risk_scores,
    recommendations.shop_recommendations,
    forecast.mall_traffic_forecast,
]

# Default period length for commands that need more than one week of data.
DEFAULT_DAYS: dict[Callable, int] = {
    tenants.idle_tenant_spells: 364,
    outlook.train_lapse_model: 56,
    outlook.train_value_model: 56,
    outlook.predict_lapses: 56,
    outlook.predict_values: 56,
}

# Data quality checks to run after a command. Issues are logged and never fail the run.
CHECKS: dict[Callable, Callable] = {
    mall_report.sales_report: mall_report.warn_of_duplicate_grants,
    mall_report.duplicate_grant_audit: mall_report.warn_of_duplicate_grants,
    signups.parse_signup_times: signups.report_parse_failures,
}
