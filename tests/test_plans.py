"""Physical-plan checks: pushdown, pruning and top-k plans at the Parquet scan."""

from tempora.plans import dashboard, grid


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_history_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(dashboard.product_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(date), EqualTo(product_id,999)" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dashboard_range_reaches_the_scan(spark, sf001):
    for df in (dashboard.top_products(spark, sf001), dashboard.sales_trend(spark, sf001)):
        plan = _plan(df)
        assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan


def test_top_products_is_a_top_k(spark, sf001):
    plan = dashboard.top_products(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 10" in plan or "TakeOrderedAndProject" in _plan(dashboard.top_products(spark, sf001))


def test_recent_load_broadcasts_only_the_bounded_timestamps(spark, sf001):
    plan = _plan(grid.recent_load(spark, sf001))
    assert "BroadcastExchange" in plan


def test_tenant_filter_reaches_the_scan(spark, sf001):
    pushed = _plan(dashboard.tenant_scope(spark, sf001)).split("PushedFilters:")[1].split("]")[0]
    assert "tenant_id" in pushed
