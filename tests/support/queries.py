"""Helpers for discovering the built-in queries."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

PACKAGES = ("drilldowns", "jobs", "models", "plans", "streaming")

# Approximate, sampling and ML queries have no exact reference result; the last four have dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_category_reach",
    "approx_heavy_cards",
    "approx_lifetime_buyers",
    "approx_ticket_quantiles",
    "freeze_risk_scores",
    "mall_traffic_forecast",
    "member_lapse_prediction",
    "member_segments",
    "member_value_prediction",
    "receipt_audit_sample",
    "shop_recommendations",
    "amended_lifetime_buyers",
    "monthly_report_bundle",
    "shop_flow_rank",
    "weekly_close",
}


def get_builtin_queries() -> dict[str, Callable]:
    """Return the queries on the loyalty programme tables, keyed by name."""
    packages = [importlib.import_module(f"footfall.{name}") for name in PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name.removesuffix("_query"): function
        for module in modules
        for name, function in vars(module).items()
        if name.endswith("_query")
    }
