"""Management reports against plain SQL over the same tables."""

import pytest

from shopframe.plans import sales_reports as plan
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("monthly_sales", plan.MONTHLY_SALES_SQL),
        ("order_stage_times", plan.ORDER_STAGE_TIMES_SQL),
        ("customer_retention", plan.CUSTOMER_RETENTION_SQL),
        ("restock_plan", plan.RESTOCK_PLAN_SQL),
        ("bought_together", plan.BOUGHT_TOGETHER_SQL),
    ],
)
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(getattr(plan, name)(spark, root), sql, root)


def test_reports_leave_out_names_and_addresses(spark, sf001):
    for report in (plan.monthly_sales, plan.customer_retention, plan.bought_together):
        steps = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "order_id" in steps and "receiver_name" not in steps
