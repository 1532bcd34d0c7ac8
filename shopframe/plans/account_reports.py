"""Ready-to-run customer, login, mail, address, banner and ticket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import content, customers
from shopframe.sources.tables import ShopTables


def search_users(spark: SparkSession, root: str, **params) -> DataFrame:
    return customers.search_users(ShopTables(spark, root).users, **params)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers.lookup_users(t.requests, t.users)


def classify_logins(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers.classify_logins(t.requests, t.users)


def check_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers.check_tokens(t.requests, t.users)


def throttle_mail_requests(spark: SparkSession, root: str) -> DataFrame:
    return customers.throttle_mail_requests(ShopTables(spark, root).requests)


def account_mail_outbox(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return customers.account_mail_outbox(t.requests, t.users)


def address_book(spark: SparkSession, root: str) -> DataFrame:
    return customers.address_book(ShopTables(spark, root).addresses)


def ticket_inbox(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return content.ticket_inbox(t.tickets, t.users)


def active_banners(spark: SparkSession, root: str, as_of: str = "2026-07-08 00:00:00") -> DataFrame:
    banners, _ = content.apply_banner_requests(ShopTables(spark, root).requests)
    return content.active_banners(banners, as_of)


def list_banners(spark: SparkSession, root: str) -> DataFrame:
    banners, _ = content.apply_banner_requests(ShopTables(spark, root).requests)
    return content.list_banners(banners)


# ---------------------------------------------------------------- SQL statements of the same results

SEARCH_USERS_SQL = """
WITH m AS (SELECT * FROM shop_users WHERE deleted_at IS NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, * FROM m)
SELECT rank, id, username, email, name, surname, tel, is_active, is_verify, created_at, last_login,
       (SELECT count(*) FROM m) AS total, CAST(ceil((SELECT count(*) FROM m) / 10.0) AS BIGINT) AS total_pages
FROM r WHERE rank <= 10
"""

CLASSIFY_LOGINS_SQL = """
WITH l AS (
  SELECT DISTINCT ON (request_id) request_id, ts, body FROM api_requests WHERE kind = 'login'),
p AS (
  SELECT request_id, ts,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM l),
q AS (
  SELECT request_id, ts, json_extract_string(b, '$.username') AS username,
         json_extract(b, '$.passwordOk') AS pw FROM p),
u AS (
  SELECT username, min(id) AS id, arg_min(is_verify, id) AS is_verify, arg_min(is_active, id) AS is_active,
         arg_min(deleted_at, id) AS deleted_at
  FROM shop_users GROUP BY username)
SELECT q.request_id, q.ts, q.username, u.id AS user_id,
  CASE WHEN u.id IS NULL OR coalesce(CAST(q.pw AS VARCHAR), '') <> 'true' THEN 'invalid_credentials'
       WHEN NOT u.is_verify THEN 'user_not_verify'
       WHEN NOT u.is_active THEN 'user_not_active'
       WHEN u.deleted_at IS NOT NULL THEN 'user_deleted'
       ELSE 'SUCCESS' END AS outcome
FROM q LEFT JOIN u ON u.username = q.username
"""

CHECK_TOKENS_SQL = """
WITH a AS (
  SELECT DISTINCT ON (request_id) request_id, kind, ts, body FROM api_requests
  WHERE kind IN ('verify_email', 'reset_check')),
p AS (
  SELECT request_id, kind, ts,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.token') END AS token
  FROM a),
t AS (
  SELECT 'verify_email' AS kind, verification_token AS token, id, verification_expires_at AS exp FROM shop_users
  UNION ALL
  SELECT 'reset_check', reset_password_token, id, reset_password_expires_at FROM shop_users),
h AS (SELECT kind, token, min(id) AS id, arg_min(exp, id) AS exp FROM t WHERE token IS NOT NULL GROUP BY kind, token)
SELECT p.request_id, p.kind, h.id AS user_id,
  CASE WHEN h.id IS NULL THEN 'unknown' WHEN h.exp IS NOT NULL AND p.ts <= h.exp THEN 'valid' ELSE 'expired' END AS outcome
FROM p LEFT JOIN h ON h.kind = p.kind AND h.token = p.token
"""

THROTTLE_MAIL_REQUESTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (request_id) request_id, ts, client_key FROM api_requests
  WHERE kind IN ('mail_resend', 'mail_forgot')),
w AS (SELECT *, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start FROM m)
SELECT request_id, client_key, window_start,
  CAST(row_number() OVER (PARTITION BY client_key, window_start ORDER BY ts, request_id) AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY client_key, window_start ORDER BY ts, request_id) > 3 AS throttled
FROM w
"""

ADDRESS_BOOK_SQL = """
SELECT user_id, id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY is_default DESC, created_at DESC, id DESC) AS INTEGER) AS position,
  recipient_name, phone_number, address_detail, province, district, sub_district, zip_code, is_default
FROM user_addresses
"""

TICKET_INBOX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.id DESC) AS INTEGER) AS position,
  t.id, t.user_id, u.username, u.email, u.tel, t.topic, t.message, t.status, t.admin_response,
  t.resolver_name, t.created_at, t.updated_at
FROM support_tickets t LEFT JOIN shop_users u ON u.id = t.user_id
"""

LOOKUP_USERS_SQL = """
WITH k AS (
  SELECT DISTINCT json_extract_string(body, '$.username') AS username
  FROM (SELECT DISTINCT ON (request_id) body FROM api_requests WHERE kind IN ('login', 'signup'))
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.username')) = 'VARCHAR')
SELECT u.username, u.id, u.email, u.is_active, u.is_verify, u.deleted_at, coalesce(u.is_active, false) AS profile_visible
FROM shop_users u JOIN k ON k.username = u.username
"""

ACCOUNT_MAIL_OUTBOX_SQL = """
WITH m AS (
  SELECT DISTINCT ON (request_id) request_id, ts, kind, client_key, body FROM api_requests
  WHERE kind IN ('mail_resend', 'mail_forgot')),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY client_key, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMP '1970-01-01') ORDER BY ts, request_id) AS rk
  FROM m),
p AS (
  SELECT request_id, ts, kind, json_extract_string(body, '$.email') AS email FROM r
  WHERE rk <= 3 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT p.request_id, u.id AS user_id, p.email,
       CASE WHEN p.kind = 'mail_resend' THEN 'verification' ELSE 'reset' END AS mail,
       CASE WHEN p.kind = 'mail_resend' THEN p.ts + INTERVAL 30 MINUTE ELSE p.ts + INTERVAL 60 MINUTE END AS expires_at
FROM p JOIN shop_users u ON u.email = p.email
WHERE p.kind = 'mail_forgot' OR NOT u.is_verify
"""
