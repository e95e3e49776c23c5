"""The datasets behind the dashboard pages, written as tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.operators.quality import union_all
from cargoline.operators.relational import lookup
from cargoline.plans import inventory as INV
from cargoline.plans import measures as M
from cargoline.plans import reports as R
from cargoline.plans.model import run_level, stored_marts
from cargoline.sources.tables import TableStore


#: The order-grain view that several datasets are computed from.
ORDERS_TABLE = "dashboard_orders"


def dashboard_datasets(marts: M.Marts, staging: DataFrame, orders: DataFrame) -> dict[int, dict[str, DataFrame]]:
    """Every page's datasets by name, unevaluated; ``orders`` is the order-grain view of the marts."""
    stock = INV.warehouse_stock_levels(staging)
    return {
        1: {
            "overview_kpis": R.overview_kpis(orders),
            "monthly_trend": R.monthly_trend(orders),
            "segment_breakdown": R.segment_breakdown(orders),
        },
        2: {
            "late_delivery_risk_by_market": R.late_delivery_risk_by_market(marts),
            "shipping_mode_analysis": R.shipping_mode_analysis(marts),
            "scheduled_vs_actual": R.scheduled_vs_actual(marts),
            "regional_late_rates": R.regional_late_rates(marts),
        },
        3: {
            "warehouse_stock_levels": stock,
            "movement_breakdown": INV.movement_breakdown(staging),
            "inventory_turnover": INV.inventory_turnover(staging),
            "capacity_utilization": INV.capacity_utilization(stock),
        },
        4: {
            "order_value_kpis": R.order_value_kpis(orders, marts["dim_customer"]),
            "discount_impact": R.discount_impact(marts["fact_order_item"]),
            "profit_margin_by_category": R.profit_margin_by_category(M.product_lines(marts)),
            "profitability_slices": R.profitability_slices(lookup(
                M.product_lines(marts), orders.drop("lines", "revenue", "profit"), ["order_key"])),
        },
    }


def refresh_dashboards(store: TableStore, staging: DataFrame) -> DataFrame:
    """Replace the table of every dataset, computed from the stored marts.

    Orders are summed and joined to their attributes once for all datasets
    that need them, and a few datasets are written at a time.

    Returns one row per dataset: its page, name and number of rows.
    """
    marts = stored_marts(store)
    orders = store.overwrite(ORDERS_TABLE, M.order_grain(marts))
    pages = dashboard_datasets(marts, staging, orders)
    written = run_level({name: partial(store.overwrite, name, rows) for datasets in pages.values() for name, rows in datasets.items()})
    return union_all([
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), "row_count")
        for page, datasets in pages.items() for name in datasets])
