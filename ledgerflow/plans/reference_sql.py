"""DuckDB SQL stating what several batch and stream queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names (txn_records, bank_accounts, bank_customers,
quality_rules, txn_stream_lines). They restate the rules in plain SQL, reading
rule values from quality_rules, and serve as independent checks of the Spark
plans. Money is cast from text, where both engines round half up.
"""

# Shared steps: strict parsing, deduplication by text order, rule flags,
# typing, and the account/customer lookups.
_BASE = r"""
WITH
rules AS (SELECT * FROM quality_rules),
tx AS (
  SELECT *, location.province AS province, location.city AS city,
         location.coordinates AS coordinates, metadata.device_id AS device_id,
         metadata.session_id AS session_id, metadata.retry_flag AS retry_flag
  FROM txn_records
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id ORDER BY
      account_id NULLS LAST, transaction_date NULLS LAST, transaction_time NULLS LAST,
      transaction_type NULLS LAST, merchant_category NULLS LAST,
      merchant_subcategory NULLS LAST, amount NULLS LAST, currency NULLS LAST,
      channel NULLS LAST, province NULLS LAST, city NULLS LAST, coordinates NULLS LAST,
      device_id NULLS LAST, session_id NULLS LAST,
      CAST(retry_flag AS VARCHAR) NULLS LAST) AS rn
  FROM tx
),
survivors AS (SELECT * FROM ranked WHERE transaction_id IS NULL OR rn = 1),
acc_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY
      customer_ref NULLS LAST, account_type NULLS LAST, account_status NULLS LAST,
      open_date NULLS LAST, product_tier NULLS LAST, digital_channel NULLS LAST,
      credit_limit NULLS LAST, current_balance NULLS LAST, last_activity_date NULLS LAST) AS rn
    FROM bank_accounts WHERE account_id IS NOT NULL) WHERE rn = 1
),
cust_ids AS (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL),
lookup AS (
  SELECT a.account_id, a.customer_ref AS customer_id,
         CASE WHEN c.customer_id IS NOT NULL THEN 1 END AS has_customer
  FROM acc_first a LEFT JOIN cust_ids c ON a.customer_ref = c.customer_id
),
checked AS (
  SELECT s.*, l.account_id IS NOT NULL AS account_found, l.customer_id AS lk_customer_id,
    l.has_customer,
    regexp_full_match(coalesce(s.transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(s.transaction_date AS DATE) IS NOT NULL AS date_ok,
    regexp_full_match(coalesce(s.transaction_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS time_ok,
    regexp_full_match(coalesce(s.amount, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') AS amount_ok
  FROM survivors s LEFT JOIN lookup l ON s.account_id = l.account_id
),
flagged AS (
  SELECT *,
    CASE
      WHEN transaction_id IS NULL OR account_id IS NULL OR transaction_date IS NULL
        OR amount IS NULL OR transaction_type IS NULL OR currency IS NULL OR channel IS NULL
        THEN 'NULL_REQUIRED'
      WHEN NOT amount_ok OR NOT date_ok OR (transaction_time IS NOT NULL AND NOT time_ok)
        THEN 'TYPE_MISMATCH'
      WHEN transaction_type NOT IN (SELECT unnest(allowed) FROM rules
                                    WHERE rule_family = 'domain_check' AND field = 'transaction_type')
        THEN 'TYPE_MISMATCH'
      WHEN channel NOT IN (SELECT unnest(allowed) FROM rules
                           WHERE rule_family = 'domain_check' AND field = 'channel')
        THEN 'TYPE_MISMATCH'
      WHEN currency NOT IN (SELECT unnest(allowed) FROM rules
                            WHERE rule_family = 'domain_check' AND field = 'currency')
        THEN 'CURRENCY_VARIANT'
      WHEN NOT account_found THEN 'ORPHANED_ACCOUNT'
    END AS dq_flag
  FROM checked
),
silver AS (
  SELECT transaction_id, account_id,
    CASE WHEN date_ok THEN CAST(transaction_date AS DATE) END AS transaction_date,
    transaction_time, transaction_type, merchant_category, merchant_subcategory,
    CASE WHEN amount_ok THEN CAST(trim(amount) AS DECIMAL(18,2)) END AS amount,
    'ZAR' AS currency, channel, dq_flag, province, city, coordinates, device_id,
    session_id, retry_flag,
    CASE WHEN date_ok AND time_ok
      THEN CAST(transaction_date || ' ' || transaction_time AS TIMESTAMP) END AS transaction_timestamp,
    account_found, lk_customer_id, has_customer
  FROM flagged
)
"""


def _key(col: str) -> str:
    """Signed 64-bit key from the first 16 hex digits of SHA-256."""
    u = f"CAST(('0x' || substr(sha256({col}), 1, 16)) AS UBIGINT)"
    return (f"CAST(CASE WHEN {u} >= 9223372036854775808 "
            f"THEN CAST({u} AS HUGEINT) - 18446744073709551616 "
            f"ELSE CAST({u} AS HUGEINT) END AS BIGINT)")


SILVER_TRANSACTIONS_SQL = _BASE + """
SELECT transaction_id, account_id, transaction_date, transaction_time, transaction_type,
  merchant_category, merchant_subcategory, amount, currency, channel,
  TIMESTAMP '2026-01-01 00:00:00' AS ingestion_timestamp, dq_flag, province, city,
  coordinates, device_id, session_id, retry_flag, transaction_timestamp
FROM silver
"""

FACT_TRANSACTIONS_SQL = _BASE + f"""
SELECT {_key('transaction_id')} AS transaction_sk, transaction_id,
  {_key('account_id')} AS account_sk, {_key('lk_customer_id')} AS customer_sk,
  transaction_date, transaction_timestamp, transaction_type, merchant_category,
  merchant_subcategory, amount, currency, channel, province, dq_flag,
  TIMESTAMP '2026-01-01 00:00:00' AS ingestion_timestamp
FROM silver WHERE has_customer = 1
"""

GOLD_FLAG_SUMMARY_SQL = _BASE + """
SELECT coalesce(dq_flag, 'CLEAN') AS dq_flag, count(*) AS rows
FROM silver WHERE has_customer = 1 GROUP BY 1
"""

ORPHAN_TRANSACTIONS_SQL = _BASE + """
SELECT transaction_id, account_id, lk_customer_id AS customer_id,
  CASE WHEN NOT coalesce(account_found, false) THEN 'NO_ACCOUNT' ELSE 'NO_CUSTOMER' END AS reason,
  dq_flag
FROM silver WHERE has_customer IS NULL
"""

ACCOUNT_NET_FLOWS_SQL = _BASE + """
SELECT account_id, count(*) AS rows,
  count(*) FILTER (WHERE transaction_type = 'DEBIT') AS debits,
  count(*) FILTER (WHERE transaction_type = 'CREDIT') AS credits,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'DEBIT'), 0) AS DECIMAL(28,2)) AS debit_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'CREDIT'), 0) AS DECIMAL(28,2)) AS credit_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'CREDIT'), 0)
     - coalesce(sum(amount) FILTER (WHERE transaction_type = 'DEBIT'), 0) AS DECIMAL(28,2)) AS net_flow,
  max(transaction_timestamp) AS last_transaction_timestamp
FROM silver WHERE has_customer = 1 AND dq_flag IS NULL GROUP BY account_id
"""

DATE_FORMAT_VIOLATIONS_SQL = r"""
WITH v AS (
  SELECT 'txn_records' AS source_table, 'transaction_date' AS field, transaction_date AS raw_value
  FROM txn_records
  UNION ALL SELECT 'bank_accounts', 'open_date', open_date FROM bank_accounts
  UNION ALL SELECT 'bank_accounts', 'last_activity_date', last_activity_date FROM bank_accounts
  UNION ALL SELECT 'bank_customers', 'dob', dob FROM bank_customers
)
SELECT source_table, field, raw_value, count(*) AS rows FROM v
WHERE raw_value IS NOT NULL AND NOT (
  regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(raw_value AS DATE) IS NOT NULL)
GROUP BY ALL
"""

DOMAIN_VALUE_PROFILE_SQL = r"""
WITH v AS (
  SELECT 'transaction_type' AS field, transaction_type AS raw_value FROM txn_records
  UNION ALL SELECT 'channel', channel FROM txn_records
  UNION ALL SELECT 'currency', currency FROM txn_records
),
allowed AS (
  SELECT field, unnest(allowed) AS value FROM quality_rules WHERE rule_family = 'domain_check'
)
SELECT v.field, v.raw_value, count(*) AS rows,
  CASE WHEN v.raw_value IS NULL THEN NULL
       ELSE bool_or(a.value IS NOT NULL) END AS allowed
FROM v LEFT JOIN allowed a ON a.field = v.field AND a.value = v.raw_value
GROUP BY v.field, v.raw_value
"""

DANGLING_CUSTOMER_REFS_SQL = r"""
WITH bad AS (
  SELECT a.account_id, a.customer_ref FROM bank_accounts a
  WHERE a.customer_ref IS NULL
     OR a.customer_ref NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
)
SELECT account_id, min(customer_ref) AS customer_ref,
  CASE WHEN min(customer_ref) IS NULL THEN 'NULL_REF' ELSE 'UNKNOWN_CUSTOMER' END AS reason
FROM bad GROUP BY account_id
"""

_STREAM_BASE = r"""
WITH lines AS (
  SELECT *, json_valid(line) AND starts_with(ltrim(line), '{') AS ok FROM txn_stream_lines
),
parsed AS (
  SELECT line_id, file_name, line_no, arrived_at,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_id') END AS transaction_id,
    CASE WHEN ok THEN json_extract_string(line, '$.account_id') END AS account_id,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_date') END AS transaction_date,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_time') END AS transaction_time,
    CASE WHEN ok THEN json_extract_string(line, '$.transaction_type') END AS transaction_type,
    CASE WHEN ok THEN json_extract_string(line, '$.merchant_category') END AS merchant_category,
    CASE WHEN ok THEN json_extract_string(line, '$.merchant_subcategory') END AS merchant_subcategory,
    CASE WHEN ok THEN json_extract_string(line, '$.amount') END AS amount_text,
    CASE WHEN ok THEN json_extract_string(line, '$.channel') END AS channel,
    CASE WHEN ok THEN json_extract_string(line, '$.location.province') END AS province
  FROM lines WHERE ok
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(amount_text, ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(trim(amount_text) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(coalesce(transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_cast(transaction_date AS DATE) IS NOT NULL
          AND regexp_full_match(coalesce(transaction_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(transaction_date || ' ' || transaction_time AS TIMESTAMP) END AS event_ts
  FROM parsed
)
"""

PARSE_STREAM_LINES_SQL = _STREAM_BASE + """
SELECT line_id, file_name, arrived_at, transaction_id, account_id, transaction_date,
  transaction_time, transaction_type, merchant_category, merchant_subcategory, amount,
  'ZAR' AS currency, channel, province, event_ts
FROM typed
"""

STREAM_FILE_AUDIT_SQL = _STREAM_BASE + """
, firsts AS (
  SELECT transaction_id, arg_min(file_name, (arrived_at, file_name, line_no)) AS ff,
         arg_min(line_no, (arrived_at, file_name, line_no)) AS fl
  FROM typed WHERE transaction_id IS NOT NULL GROUP BY transaction_id
),
marked AS (
  SELECT l.file_name, l.arrived_at, l.ok, p.transaction_id,
    p.line_id IS NOT NULL AND p.transaction_id IS NOT NULL
      AND p.file_name = f.ff AND p.line_no = f.fl AS is_first
  FROM lines l LEFT JOIN typed p ON l.line_id = p.line_id
  LEFT JOIN firsts f ON p.transaction_id = f.transaction_id
)
SELECT file_name, arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE ok) AS parsed,
  count(*) FILTER (WHERE NOT ok) AS corrupt,
  count(*) FILTER (WHERE ok AND transaction_id IS NOT NULL AND is_first) AS new_events,
  count(*) FILTER (WHERE ok AND transaction_id IS NOT NULL AND NOT is_first) AS redelivered,
  count(*) FILTER (WHERE ok AND transaction_id IS NULL) AS null_ids
FROM marked GROUP BY file_name, arrived_at
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = _BASE + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_category,
  count(*) AS debits, CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
  count(DISTINCT account_id) AS accounts,
  CAST(sum(amount) AS DOUBLE) / count(*) AS avg_debit
FROM silver
WHERE has_customer = 1 AND dq_flag IS NULL AND transaction_type = 'DEBIT'
GROUP BY ALL
"""

CHANNEL_MIX_BY_PROVINCE_SQL = _BASE + """
SELECT province, channel, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM silver WHERE has_customer = 1 GROUP BY province, channel
"""

SESSION_SUMMARIES_SQL = _BASE + """
SELECT session_id, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
  min(transaction_timestamp) AS first_ts, max(transaction_timestamp) AS last_ts,
  CAST(epoch(max(transaction_timestamp)) - epoch(min(transaction_timestamp)) AS BIGINT)
    AS span_seconds,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'DEBIT'), 0) AS DECIMAL(28,2))
    AS debit_amount
FROM silver WHERE session_id IS NOT NULL GROUP BY session_id
"""

NON_BALANCE_MOVEMENTS_SQL = _BASE + """
SELECT account_id,
  count(*) FILTER (WHERE transaction_type = 'FEE') AS fees,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'FEE'), 0) AS DECIMAL(28,2)) AS fee_amount,
  count(*) FILTER (WHERE transaction_type = 'REVERSAL') AS reversals,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'REVERSAL'), 0) AS DECIMAL(28,2))
    AS reversal_amount
FROM silver
WHERE has_customer = 1 AND dq_flag IS NULL AND transaction_type IN ('FEE', 'REVERSAL')
GROUP BY account_id
"""

REFERENCE_SQL = {
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "fact_transactions": FACT_TRANSACTIONS_SQL,
    "gold_flag_summary": GOLD_FLAG_SUMMARY_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "account_net_flows": ACCOUNT_NET_FLOWS_SQL,
    "date_format_violations": DATE_FORMAT_VIOLATIONS_SQL,
    "domain_value_profile": DOMAIN_VALUE_PROFILE_SQL,
    "dangling_customer_refs": DANGLING_CUSTOMER_REFS_SQL,
    "parse_stream_lines": PARSE_STREAM_LINES_SQL,
    "stream_file_audit": STREAM_FILE_AUDIT_SQL,
    "monthly_spend_by_category": MONTHLY_SPEND_BY_CATEGORY_SQL,
    "channel_mix_by_province": CHANNEL_MIX_BY_PROVINCE_SQL,
    "session_summaries": SESSION_SUMMARIES_SQL,
    "non_balance_movements": NON_BALANCE_MOVEMENTS_SQL,
}
