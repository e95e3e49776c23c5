"""Report properties that need no reference SQL: estimates within their
stated error, and the order-grain view giving the line-grain measures."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cargoline import jobs
from cargoline.plans import measures as M
from cargoline.plans import reference_sql as S
from cargoline.plans import refresh as RF
from cargoline.plans import reports as R
from cargoline.plans.dashboards import refresh_dashboards
from cargoline.plans.quality import item_differences
from cargoline.sources.feed import read_raw_feed, table_path
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_distinct_customer_estimates_within_five_percent(spark, request, sample):
    folder = request.getfixturevalue(sample)
    got = {r.market: r.customers_estimate for r in jobs.approx_distinct_customers_by_market_job(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .execute(S._FEED_MARTS + "select market, count(distinct customer_key) from star_view group by market")
        .fetchall()
    )
    assert set(got) == set(exact)
    for market, n in exact.items():
        if n == 0:
            assert got[market] == 0
        else:
            assert abs(got[market] - n) <= 0.05 * n


def test_order_grain_equals_line_grain(spark, odd_dir):
    marts = jobs.feed_marts(spark, odd_dir)
    by_order = M.order_grain(marts)
    by_line = M.weighted_lines(M.star_view(marts))
    for report in (R.overview_kpis, R.segment_breakdown, R.monthly_trend, R.delivery_kpis_by_market):
        assert_same_rows(report(by_order).collect(), report(by_line).collect(), report.__name__)
    a = R.order_value_kpis(by_order, marts["dim_customer"]).collect()
    b = R.order_value_kpis(by_line, marts["dim_customer"]).collect()
    assert_same_rows(a, b, "order_value_kpis")


def test_share_of_orders_sums_to_one(spark, small_dir):
    rows = jobs.shipping_mode_analysis_job(spark, small_dir).collect()
    assert abs(sum(r.share_of_orders for r in rows) - 1.0) < 1e-9


def test_segments_add_up_to_overview(spark, small_dir):
    seg = jobs.segment_breakdown_job(spark, small_dir).collect()
    total = jobs.overview_kpis_job(spark, small_dir).first()
    assert sum(r.revenue for r in seg) == total.revenue
    assert sum(r.total_orders for r in seg) == total.total_orders


def test_kpis_by_agrees_with_fixed_reports(spark, small_dir):
    marts = jobs.feed_marts(spark, small_dir)
    rows = M.order_grain(marts)
    overall = R.kpis_by(rows).first()
    overview = R.overview_kpis(rows).first()
    assert overall.total_orders == overview.total_orders and overall.revenue == overview.revenue
    assert abs(overall.otd_pct - overview.otd_pct) < 1e-12 and abs(overall.otif_pct - overview.otif_pct) < 1e-12
    value = R.order_value_kpis(rows, marts["dim_customer"]).first()
    assert abs(overall.average_order_value - value.average_order_value) < 1e-9
    assert abs(overall.avg_profit_per_order - value.avg_profit_per_order) < 1e-9
    by_market = {r.market: r for r in R.kpis_by(rows, ["market"]).collect()}
    for r in R.delivery_kpis_by_market(rows).collect():
        assert by_market[r.market].total_orders == r.total_orders
        assert abs(by_market[r.market].cancelled_pct - r.cancelled_pct) < 1e-12


def test_star_view_queryable_in_sql(spark, tiny_dir):
    view = M.register_star_view(jobs.feed_marts(spark, tiny_dir), "star_view_test")
    n = spark.sql("select count(*) from star_view_test").first()[0]
    assert n == view.count() > 0


def test_headline_kpis_cover_every_market(spark, small_dir):
    got = {r.market: r.total_orders for r in jobs.headline_kpis_by_market_job(spark, small_dir).collect()}
    assert got == {r.market: r.total_orders for r in jobs.delivery_kpis_by_market_job(spark, small_dir).collect()}


def test_dashboard_tables_are_written(spark, tiny_dir):
    rows = {r.dataset: (r.page, r.row_count) for r in jobs.dashboard_refresh_job(spark, tiny_dir).collect()}
    assert len(rows) == 15 and rows["overview_kpis"] == (1, 1) and rows["order_value_kpis"] == (4, 1)
    assert rows["warehouse_stock_levels"] == rows["capacity_utilization"]
    assert rows["segment_breakdown"][1] == jobs.segment_breakdown_job(spark, tiny_dir).count()


def test_dashboards_sum_the_orders_once(spark, tiny_dir, monkeypatch):
    store = jobs.new_store(spark, "dashboards")
    staging = RF.build_staging(store, read_raw_feed(spark, table_path(tiny_dir, "order_feed")))
    jobs.refresh_marts(store, staging, incremental=False)
    summed, order_grain = [], M.order_grain
    monkeypatch.setattr(M, "order_grain", lambda *given: summed.append(given) or order_grain(*given))
    refresh_dashboards(store, staging)
    assert len(summed) == 1
    for name in ("overview_kpis", "monthly_trend", "segment_breakdown", "order_value_kpis", "profitability_slices"):
        alone = getattr(jobs, f"{name}_job")(spark, tiny_dir)
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, alone.collect()))


def test_item_differences(spark):
    schema = "order_item_id long, sales decimal(18,2)"
    one, two, three = Decimal("1.00"), Decimal("2.00"), Decimal("3.00")
    staging = spark.createDataFrame([(1, one), (2, two), (3, one), (None, one), (None, None), (5, None)], schema)
    items = spark.createDataFrame([(1, one), (2, three), (3, one), (3, one), (4, one), (None, one), (5, None)], schema)
    assert {tuple(r) for r in item_differences(staging, items).collect()} == {
        (2, 1, 1, two, three), (3, 1, 2, one, two), (4, 0, 1, Decimal(0), one), (None, 2, 1, one, one)}
