"""DuckDB reference SQL for the queries in ``playtrace.queries.ingest``."""

from playtrace.queries.common_sql import FACTS, PURCHASES, SIGNONS, month, union_all

LOAD_SOURCE_TABLES = union_all(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT {id_column}) AS distinct_ids,
               min(CAST({time_expr} AS DATE)) AS first_day, max(CAST({time_expr} AS DATE)) AS last_day
        FROM {relation}"""
    for table_name, relation, id_column, time_expr in [
        ("dim_players", "dim_players", "player_id", "NULL"),
        ("dim_products", "dim_products", "product_id", "created_at"),
        ("event_signons", SIGNONS, "player_id", "signon_date"),
        ("event_session", "event_session", "session_id", "created_at"),
        ("fact_session", FACTS, "player_id", "event_datetime"),
        ("event_transaction", PURCHASES, "transaction_id", "event_datetime"),
    ]
)

WRITE_SESSION_DOCUMENTS = """
SELECT session_id, CAST(event_datetime AS DATE) AS session_date,
       min(event_datetime) AS start_time, max(event_datetime) AS end_time,
       count(*) AS heartbeat_count, count(DISTINCT player_id) AS player_count
FROM player_heartbeats
WHERE session_id IS NOT NULL AND event_datetime IS NOT NULL
GROUP BY ALL
"""

LOAD_PRODUCT_CATALOG = """
SELECT * REPLACE (
    nullif(product_sku, '') AS product_sku, nullif(product_name, '') AS product_name,
    nullif(tier, '') AS tier, nullif(transaction_type, '') AS transaction_type,
    nullif(billing_cycle, '') AS billing_cycle)
FROM dim_products
"""

APPEND_TRANSACTION_BATCHES = """
WITH RECURSIVE batches AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS turn, count(*) AS batch_rows,
           count(*) - count(transaction_id) AS null_keys,
           count(DISTINCT transaction_id) FILTER (WHERE copies > 1) AS repeated_keys,
           count(DISTINCT transaction_id) FILTER (
               WHERE transaction_id IN (SELECT transaction_id FROM event_transaction)) AS old_keys,
           list_distinct(list(transaction_id)) AS ids
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, transaction_id) AS copies
          FROM transaction_inbox)
    GROUP BY batch_date
), outcomes(turn, stored_keys, accepted, added) AS (
    SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), true, CAST([] AS VARCHAR[])
    UNION ALL
    SELECT b.turn, b.old_keys + len(list_intersect(b.ids, o.added)) AS clashes,
           b.null_keys + b.repeated_keys + clashes = 0 AS taken,
           if(taken, list_concat(o.added, b.ids), o.added)
    FROM outcomes o JOIN batches b ON b.turn = o.turn + 1
)
SELECT batch_date, batch_rows, null_keys, repeated_keys, stored_keys, accepted,
       (SELECT count(*) FROM event_transaction) + len(added) AS table_rows
FROM batches JOIN outcomes USING (turn)
"""

REPLACE_BY_KEY = """
SELECT transaction_id, player_id, event_datetime, purchase_item, purchase_price, batch_date
FROM (FROM event_transaction UNION ALL BY NAME FROM transaction_inbox)
QUALIFY transaction_id IS NULL
     OR batch_date IS NOT DISTINCT FROM max(batch_date) OVER (PARTITION BY transaction_id)
"""

ARCHIVE_HEARTBEATS = f"""
SELECT if(event_datetime < TIMESTAMP '2025-05-01', 'archive', 'current') AS store,
       {month("event_datetime")} AS year_month,
       count(*) AS row_count, count(DISTINCT session_id) AS session_count
FROM player_heartbeats GROUP BY ALL
"""
