"""Orphaned files and slip removal: the manifest's laws on the shop tables."""

from shopframe.operators import lifecycle, products
from shopframe.sources.tables import ShopTables


def test_rejects_remove_earlier_slips_only(spark, sf001):
    t = ShopTables(spark, sf001)
    outcomes = lifecycle.command_outcomes(lifecycle.order_commands(t.requests), t.order_lines)
    records = lifecycle.command_side_records(outcomes, t.order_records)
    acc = outcomes.where("outcome = 'accepted'")
    rejected_orders = acc.where("kind = 'reject'").select("order_id").distinct()
    kept_stored = records.where("kind = 'slip' AND source_request_id IS NULL").join(rejected_orders, "order_id", "left_semi")
    assert rejected_orders.count() > 0
    assert kept_stored.count() == 0
    untouched = t.order_records.where("kind = 'slip'").join(rejected_orders, "order_id", "left_anti").count()
    assert records.where("kind = 'slip' AND source_request_id IS NULL").count() == untouched
