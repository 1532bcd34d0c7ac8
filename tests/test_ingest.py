"""Table snapshots and request validation."""

import json

from pyspark.sql import functions as F
from shopframe.sources.requests import validated_requests


def test_missing_column_fails(spark, tmp_path):
    import pytest

    from shopframe.sources.tables import check_columns

    folder = tmp_path / "broken"
    spark.createDataFrame([(1, "x")], "id bigint, kind string").write.parquet(str(folder / "catalog_lookups.parquet"))
    with pytest.raises(ValueError):
        check_columns(spark, str(folder), "catalog_lookups")


# Made-up request bodies for the test, with a truncated one and blank values.
REQUESTS = [
    (1, "checkout", json.dumps({"addressId": 3, "items": [{"variantId": 1, "quantity": 2}],
                                "paymentMethod": "card", "shippingMethod": "std", "shippingCost": 40})),
    (2, "checkout", '{"addressId": 3, "items": [{"variantId": 1, "quan'),
    (3, "checkout", json.dumps({"addressId": 3, "items": [], "paymentMethod": "card",
                                "shippingMethod": "std", "shippingCost": 40})),
    (4, "checkout", json.dumps({"addressId": 3, "items": [{"variantId": 1, "quantity": 0}],
                                "paymentMethod": "card", "shippingMethod": "std", "shippingCost": 40})),
    (5, "reject", json.dumps({"orderId": 9, "reason": "   "})),
    (6, "reject", json.dumps({"orderId": 9})),
    (7, "ship", json.dumps({"orderId": 9, "shippingCarrier": "X", "parcelNumber": "TH1"})),
    (8, "login", json.dumps({"username": "a", "passwordOk": True})),
    (9, "cart_add", json.dumps({"variantId": 1, "quantity": -3})),
    (10, "address_add", json.dumps({"recipientName": "A", "phoneNumber": "1", "province": "P", "district": "D",
                                    "subDistrict": "S", "zipCode": "1", "addressDetail": " "})),
    (11, "login", "[1, 2]"),
]
EXPECTED = {1: None, 2: "invalid_json", 3: "missing_field", 4: "bad_value", 5: "bad_value", 6: "missing_field",
            7: None, 8: None, 9: "bad_value", 10: "bad_value", 11: "invalid_json"}


def test_request_rules(spark):
    rows = [(rid, "2026-07-01 00:00:00", kind, "r", "k", 1, "USER a", body) for rid, kind, body in REQUESTS]
    rows.append(rows[0])  # a retry repeats the request
    df = spark.createDataFrame(rows, "request_id bigint, t string, kind string, route string, client_key string, "
                                     "user_id bigint, actor_name string, body string")
    df = df.withColumn("ts", F.col("t").cast("timestamp_ntz")).drop("t")
    got = {r["request_id"]: r["reject_reason"] for r in validated_requests(df).collect()}
    assert got == EXPECTED
