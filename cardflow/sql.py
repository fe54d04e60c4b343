"""Reference SQL for queries whose result plain SQL can state.

Each statement is written for DuckDB over the stored tables registered as
views under their names; the tests compare the Spark jobs with it.
"""

ORDER_STATUS_STATS_SQL = """
SELECT order_date AS dt, order_status_name, CAST(count(*) AS INTEGER) AS orders_count
FROM shop_orders
WHERE order_date IS NOT NULL AND order_status_name IS NOT NULL
GROUP BY 1, 2
"""

ORDERS_DAILY_REVENUE_SQL = """
SELECT order_date AS dt, order_status_name, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS average_amount
FROM shop_orders
WHERE order_date IS NOT NULL AND order_status_name IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) FILTER (WHERE order_status_name = 'completed') AS completed_orders
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_amount, orders
  FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS orders
        FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1) t
  WHERE total_amount IS NOT NULL) r
WHERE rank <= 100
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, kpartition, count(*) AS records, min(koffset) AS min_offset, max(koffset) AS max_offset,
       max(koffset) - min(koffset) + 1 - count(*) AS missing_offsets,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts,
       CAST(sum(coalesce(octet_length(encode(msg_value)), 0)) AS BIGINT) AS value_bytes
FROM topic_log GROUP BY 1, 2
"""

VERSION_HISTORY_SUMMARY_SQL = """
SELECT object_key, count(*) AS versions, count(*) FILTER (WHERE is_delete_marker) AS delete_markers,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       NOT arg_max(is_delete_marker, (modified_at, version_id)) AS live,
       CASE WHEN NOT arg_max(is_delete_marker, (modified_at, version_id))
            THEN arg_max(size_bytes, (modified_at, version_id)) END AS current_size,
       CAST(coalesce(sum(CASE WHEN NOT is_delete_marker THEN coalesce(size_bytes, 0) END), 0) AS BIGINT) AS total_bytes
FROM object_versions GROUP BY 1
"""

LEDGER_TRANSACTIONS_SQL = """
SELECT feed_seq, id,
       CASE WHEN regexp_full_match(team_1, 'user_[0-9]{1,18}') THEN CAST(substr(team_1, 6) AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(team_2, 'merchant_[0-9]{1,18}') THEN CAST(substr(team_2, 10) AS BIGINT) END AS merchant_id,
       CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END AS event_date,
       CASE WHEN regexp_full_match(trim(score, ' 	

'), '-?[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(round(CAST(trim(score, ' 	

') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS amount,
       state
FROM ledger_events WHERE type = 'transaction'
"""

LEDGER_STATE_FUNNEL_SQL = """
SELECT d AS event_date,
       count(*) FILTER (WHERE state = 'created') AS created,
       count(*) FILTER (WHERE state = 'active') AS active,
       count(*) FILTER (WHERE state = 'finished') AS finished,
       count(*) FILTER (WHERE state IS NULL) AS no_state,
       count(*) FILTER (WHERE state NOT IN ('created', 'active', 'finished')) AS other
FROM (SELECT TRY_CAST(event_date AS DATE) AS d, state FROM ledger_events
      WHERE type = 'transaction' AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) t
WHERE d IS NOT NULL GROUP BY 1
"""

ENFORCE_CHECK_STATE_SQL = """
SELECT feed_seq, coalesce(state IN ('created', 'active', 'finished'), true) AS passes, 'check_state' AS "check"
FROM ledger_events
"""

ENFORCE_PRIMARY_KEY_ORDERS_SQL = """
SELECT feed_seq,
       coalesce(id IS NOT NULL AND feed_seq = min(feed_seq) OVER (PARTITION BY id), false) AS kept
FROM order_feed
"""

ORDER_STATUS_ROLLUP_SQL = """
SELECT CAST(CASE grouping(month, dt, order_status_name) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level, month, dt, order_status_name, count(*) AS orders_count
FROM (SELECT strftime(order_date, '%Y-%m') AS month, order_date AS dt, order_status_name
      FROM shop_orders WHERE order_date IS NOT NULL) t
GROUP BY ROLLUP (month, dt, order_status_name)
"""

CURRENT_VERSIONS_SQL = """
SELECT object_key, arg_max(version_id, (modified_at, version_id)) AS version_id,
       max(modified_at) AS modified_at,
       arg_max(size_bytes, (modified_at, version_id)) AS size_bytes,
       arg_max(is_delete_marker, (modified_at, version_id)) AS is_delete_marker
FROM object_versions WHERE modified_at <= TIMESTAMPTZ '{as_of}' GROUP BY 1
"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT object_key, version_id, modified_at, size_bytes
FROM ({CURRENT_VERSIONS_SQL.format(as_of="2024-03-01 00:00:00+00")}) c WHERE NOT is_delete_marker
"""

STORAGE_TIERS_SQL = f"""
SELECT object_key, version_id, modified_at, size_bytes, age_days,
       CASE WHEN age_days >= 365 THEN 'DEEP_ARCHIVE' WHEN age_days >= 90 THEN 'GLACIER'
            WHEN age_days >= 30 THEN 'STANDARD_IA' ELSE 'STANDARD' END AS storage_class
FROM (SELECT *, CAST(DATE '2024-04-01' - CAST(modified_at AS DATE) AS INTEGER) AS age_days
      FROM ({CURRENT_VERSIONS_SQL.format(as_of="2024-04-01 00:00:00+00")}) c WHERE NOT is_delete_marker) t
"""

STORAGE_BYTES_BY_TIER_SQL = f"""
SELECT split_part(object_key, '/', 1) AS prefix, storage_class, count(*) AS objects,
       CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS bytes
FROM ({STORAGE_TIERS_SQL}) s GROUP BY 1, 2
"""

NONCURRENT_VERSION_BYTES_SQL = f"""
SELECT split_part(v.object_key, '/', 1) AS prefix, count(*) AS versions,
       CAST(sum(coalesce(v.size_bytes, 0)) AS BIGINT) AS bytes
FROM object_versions v
JOIN ({CURRENT_VERSIONS_SQL.format(as_of="2024-04-01 00:00:00+00")}) c USING (object_key)
WHERE v.modified_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND NOT v.is_delete_marker
  AND v.version_id <> c.version_id
GROUP BY 1
"""

LEDGER_DAILY_MERCHANT_TOTALS_SQL = f"""
SELECT event_date, merchant_id, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE state = 'finished') AS finished_count
FROM ({LEDGER_TRANSACTIONS_SQL}) p
WHERE event_date IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2
"""

QUERY_SQL = {
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY_SQL,
    "version_history_summary": VERSION_HISTORY_SUMMARY_SQL,
    "ledger_transactions": LEDGER_TRANSACTIONS_SQL,
    "ledger_state_funnel": LEDGER_STATE_FUNNEL_SQL,
    "ledger_daily_merchant_totals": LEDGER_DAILY_MERCHANT_TOTALS_SQL,
    "enforce_check_state": ENFORCE_CHECK_STATE_SQL,
    "snapshot_as_of": SNAPSHOT_AS_OF_SQL,
    "storage_tiers": STORAGE_TIERS_SQL,
    "storage_bytes_by_tier": STORAGE_BYTES_BY_TIER_SQL,
    "noncurrent_version_bytes": NONCURRENT_VERSION_BYTES_SQL,
}
