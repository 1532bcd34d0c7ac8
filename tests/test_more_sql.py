"""Further jobs against plain SQL over the same tables."""

import pytest

from shopframe.plans import catalog_reports, lifecycle_jobs, stream_jobs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sweep_and_edit_view(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    swept = lifecycle_jobs.expire_unpaid_orders(spark, root, out_dir=str(tmp_path / "sweep"))
    assert_matches_sql(swept, lifecycle_jobs.EXPIRE_UNPAID_ORDERS_SQL, root)
    assert_matches_sql(catalog_reports.product_edit_view(spark, root), catalog_reports.PRODUCT_EDIT_VIEW_SQL, root)


def test_notifications_match_sql(spark, sf001, tmp_path):
    got = stream_jobs.admin_notifications(spark, sf001, out_dir=str(tmp_path / "n"))
    assert_matches_sql(got, stream_jobs.ADMIN_NOTIFICATIONS_SQL, sf001)
