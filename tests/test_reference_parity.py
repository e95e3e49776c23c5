"""Each batch job agrees with its reference SQL, run by DuckDB over the same
tables, on the regular sample and on the odd one (nulls, repeats, shared
keys)."""

from __future__ import annotations

import pytest

from cargoline import jobs
from cargoline.plans import reference_sql as S
from tests.compare import assert_same_rows, duck

CASES = {
    "staging_build": (jobs.staging_build_job, S.STAGING_BUILD_SQL),
    "staging_build_lenient": (jobs.staging_build_lenient_job, S.STAGING_BUILD_LENIENT_SQL),
    "high_water_mark_increment": (jobs.high_water_mark_increment_job, S.HIGH_WATER_MARK_INCREMENT_SQL),
    "raw_not_empty_check": (jobs.raw_not_empty_check_job, S.RAW_NOT_EMPTY_CHECK_SQL),
    "dim_category": (jobs.dim_category_job, S.DIM_CATEGORY_SQL),
    "dim_department": (jobs.dim_department_job, S.DIM_DEPARTMENT_SQL),
    "dim_shipping_mode": (jobs.dim_shipping_mode_job, S.DIM_SHIPPING_MODE_SQL),
    "dim_delivery_status": (jobs.dim_delivery_status_job, S.DIM_DELIVERY_STATUS_SQL),
    "dim_order_status": (jobs.dim_order_status_job, S.DIM_ORDER_STATUS_SQL),
    "dim_payment": (jobs.dim_payment_job, S.DIM_PAYMENT_SQL),
    "dim_movement_type": (jobs.dim_movement_type_job, S.DIM_MOVEMENT_TYPE_SQL),
    "dim_warehouse": (jobs.dim_warehouse_job, S.DIM_WAREHOUSE_SQL),
    "dim_customer_geography": (jobs.dim_customer_geography_job, S.DIM_CUSTOMER_GEOGRAPHY_SQL),
    "dim_customer": (jobs.dim_customer_job, S.DIM_CUSTOMER_SQL),
    "dim_order_geography": (jobs.dim_order_geography_job, S.DIM_ORDER_GEOGRAPHY_SQL),
    "dim_product": (jobs.dim_product_job, S.DIM_PRODUCT_SQL),
    "dim_order": (jobs.dim_order_job, S.DIM_ORDER_SQL),
    "dim_date": (jobs.dim_date_job, S.DIM_DATE_SQL),
    "fact_order_item": (jobs.fact_order_item_job, S.FACT_ORDER_ITEM_SQL),
    "fact_shipping_performance": (jobs.fact_shipping_performance_job, S.FACT_SHIPPING_PERFORMANCE_SQL),
    "fact_inventory_movement": (jobs.fact_inventory_movement_job, S.FACT_INVENTORY_MOVEMENT_SQL),
    "star_view": (jobs.star_view_job, S.STAR_VIEW_SQL),
    "overview_kpis": (jobs.overview_kpis_job, S.OVERVIEW_KPIS_SQL),
    "order_value_kpis": (jobs.order_value_kpis_job, S.ORDER_VALUE_KPIS_SQL),
    "monthly_trend": (jobs.monthly_trend_job, S.MONTHLY_TREND_SQL),
    "segment_breakdown": (jobs.segment_breakdown_job, S.SEGMENT_BREAKDOWN_SQL),
    "delivery_kpis_by_market": (jobs.delivery_kpis_by_market_job, S.DELIVERY_KPIS_BY_MARKET_SQL),
    "late_delivery_risk_by_market": (jobs.late_delivery_risk_by_market_job, S.LATE_DELIVERY_RISK_BY_MARKET_SQL),
    "shipping_mode_analysis": (jobs.shipping_mode_analysis_job, S.SHIPPING_MODE_ANALYSIS_SQL),
    "scheduled_vs_actual": (jobs.scheduled_vs_actual_job, S.SCHEDULED_VS_ACTUAL_SQL),
    "regional_late_rates": (jobs.regional_late_rates_job, S.REGIONAL_LATE_RATES_SQL),
    "profit_margin_by_category": (jobs.profit_margin_by_category_job, S.PROFIT_MARGIN_BY_CATEGORY_SQL),
    "profitability_slices": (jobs.profitability_slices_job, S.PROFITABILITY_SLICES_SQL),
    "discount_impact": (jobs.discount_impact_job, S.DISCOUNT_IMPACT_SQL),
    "customer_retention": (jobs.customer_retention_job, S.CUSTOMER_RETENTION_SQL),
    "products_bought_together": (jobs.products_bought_together_job, S.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "warehouse_stock_levels": (jobs.warehouse_stock_levels_job, S.WAREHOUSE_STOCK_LEVELS_SQL),
    "capacity_utilization": (jobs.capacity_utilization_job, S.CAPACITY_UTILIZATION_SQL),
    "movement_breakdown": (jobs.movement_breakdown_job, S.MOVEMENT_BREAKDOWN_SQL),
    "inventory_turnover": (jobs.inventory_turnover_job, S.INVENTORY_TURNOVER_SQL),
    "staging_quality_report": (jobs.staging_quality_report_job, S.STAGING_QUALITY_REPORT_SQL),
    "mart_quality_report": (jobs.mart_quality_report_job, S.MART_QUALITY_REPORT_SQL),
    "inventory_movement_quality": (jobs.inventory_movement_quality_job, S.INVENTORY_MOVEMENT_QUALITY_SQL),
    "unresolved_key_report": (jobs.unresolved_key_report_job, S.UNRESOLVED_KEY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    job, sql = CASES[name]
    actual = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected, f"{name}@{sample}")
