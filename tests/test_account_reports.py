"""Customer, login, token, mail, address and ticket reports against plain SQL."""

import pytest
from pyspark.sql import functions as F

from shopframe.operators import customers
from shopframe.plans import account_reports as plan
from shopframe.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    ("search_users", plan.SEARCH_USERS_SQL),
    ("classify_logins", plan.CLASSIFY_LOGINS_SQL),
    ("check_tokens", plan.CHECK_TOKENS_SQL),
    ("throttle_mail_requests", plan.THROTTLE_MAIL_REQUESTS_SQL),
    ("address_book", plan.ADDRESS_BOOK_SQL),
    ("ticket_inbox", plan.TICKET_INBOX_SQL),
    ("lookup_users", plan.LOOKUP_USERS_SQL),
    ("account_mail_outbox", plan.ACCOUNT_MAIL_OUTBOX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(getattr(plan, name)(spark, root), sql, root)


def test_mail_outbox_skips_throttled_and_verified(spark, sf001):
    t = ShopTables(spark, sf001)
    out = customers.account_mail_outbox(t.requests, t.users)
    throttled = customers.throttle_mail_requests(t.requests).where("throttled").select("request_id")
    assert out.join(throttled, "request_id", "left_semi").count() == 0
    verified = t.users.where("is_verify").select(F.col("id").alias("user_id"))
    assert out.where("mail = 'verification'").join(verified, "user_id", "left_semi").count() == 0
    bad = out.where(
        "(mail = 'verification' AND expires_at IS NULL) OR mail NOT IN ('verification', 'reset')"
    ).count()
    assert bad == 0


def test_search_users_wildcard_and_paging(spark, sf001):
    t = ShopTables(spark, sf001)
    first = customers.search_users(t.users, search="a_", page=1, limit=5).collect()
    second = customers.search_users(t.users, search="a_", page=2, limit=5).collect()
    assert [r["rank"] for r in first] == [1, 2, 3, 4, 5]
    assert all(r["rank"] > 5 for r in second)
    assert not {r["id"] for r in first} & {r["id"] for r in second}
