"""DuckDB SQL equivalents of the queries in ``playtrace.queries.purchases``."""

from playtrace.queries.common_sql import PRICE, PURCHASES, SIGNON_DAYS, money, month

_PRODUCT_BY_SKU = (
    "(SELECT DISTINCT ON (product_sku) * FROM dim_products ORDER BY product_id DESC)"
)

ENRICH_COUNTRY = """
SELECT transaction_id, player_id, coalesce(country, 'Unknown') AS country
FROM event_transaction LEFT JOIN dim_players USING (player_id)
"""

NORMALIZE_BILLING = f"""
SELECT transaction_id, player_id, purchase_item, product_id, paid.purchase_price, 'USD' AS currency,
       if(item.transaction_type ILIKE 'battlepass', item.is_recurring, false) AS is_recurring,
       if(item.transaction_type ILIKE 'battlepass', item.billing_cycle, '') AS billing_cycle,
       item.transaction_type
FROM event_transaction paid LEFT JOIN {_PRODUCT_BY_SKU} item ON product_sku = purchase_item
"""

SPEND_TIERS = f"""
SELECT signon.player_id, signon_date, count(transaction_id) AS purchase_count,
       {money(f"coalesce(sum({PRICE}), 0)")} AS total_spend,
       CASE WHEN count(transaction_id) = 0 THEN 'no_purchase'
            WHEN count(transaction_id) > 2 OR max(purchase_price) > 10 THEN 'whale'
            ELSE 'minnow' END AS tier
FROM {SIGNON_DAYS} signon
LEFT JOIN {PURCHASES} paid
  ON paid.player_id = signon.player_id AND CAST(event_datetime AS DATE) = signon_date
GROUP BY ALL
"""

PRODUCT_REVENUE_MONTHLY = f"""
SELECT *, rank() OVER (PARTITION BY year_month ORDER BY total_revenue DESC) AS revenue_rank
FROM (SELECT {month("event_datetime")} AS year_month, product_id, item.transaction_type, tier,
             count(*) AS purchase_count, count(DISTINCT player_id) AS buyer_count,
             {money("coalesce(sum(price), 0)")} AS total_revenue
      FROM (SELECT *, {PRICE} AS price FROM {PURCHASES} WHERE event_datetime IS NOT NULL)
      LEFT JOIN {_PRODUCT_BY_SKU} item ON product_sku = purchase_item
      GROUP BY ALL)
"""

ACTIVE_SUBSCRIPTIONS_DAILY = f"""
WITH dated AS (SELECT *, CAST(event_datetime AS DATE) AS day FROM {PURCHASES}),
covered AS (
    SELECT player_id, billing_cycle,
           CAST(unnest(range(day, day + to_months(if(billing_cycle = 'M', 1, 12)), INTERVAL 1 DAY))
                AS DATE) AS calendar_date
    FROM dated WHERE is_recurring AND billing_cycle IN ('M', 'Y') AND player_id IS NOT NULL)
SELECT calendar_date, billing_cycle,
       count(*) AS active_passes, count(DISTINCT player_id) AS subscribers
FROM covered WHERE calendar_date <= (SELECT max(day) FROM dated) GROUP BY ALL
"""

RFM_METRICS = f"""
SELECT player_id, CAST(round_even(min(idle_micros) / 86400e6, 0) AS BIGINT) AS recency_days,
       count(*) AS frequency, {money(f"sum({PRICE})")} AS monetary
FROM (SELECT *, epoch_us(max(event_datetime) OVER ()) - epoch_us(event_datetime) AS idle_micros
      FROM {PURCHASES})
WHERE player_id IS NOT NULL GROUP BY ALL
"""


def _grade(metric: str, labels: str) -> str:
    thresholds = (
        f"round(quantile_cont({metric}, {quantile}) OVER (), 6)"
        for quantile in ("0.33e0", "0.66e0")
    )
    bucket_expr = " + ".join(
        f"CAST({metric} > {threshold} AS INTEGER)" for threshold in thresholds
    )
    return f"list_extract([{labels}], 1 + {bucket_expr})"


RFM_SEGMENTS = f"""
SELECT *, CASE r_segment || f_segment || m_segment
          WHEN 'HighHighHigh' THEN 'red' WHEN 'LowLowLow' THEN 'gray' ELSE 'blue' END AS color
FROM (SELECT *, {_grade("recency_days", "'High', 'Medium', 'Low'")} AS r_segment,
                {_grade("frequency", "'Low', 'Medium', 'High'")} AS f_segment,
                {_grade("monetary", "'Low', 'Medium', 'High'")} AS m_segment
      FROM ({RFM_METRICS}))
"""

BUYER_PERSONAS = f"""
SELECT CASE WHEN color = 'red' THEN 'loyal'
            WHEN r_segment || m_segment = 'LowHigh' THEN 'at_risk'
            WHEN r_segment || f_segment = 'HighLow' THEN 'new'
            WHEN 'Low' IN (f_segment, m_segment) THEN 'low_value' ELSE 'regular' END AS persona,
       count(*) AS buyers, CAST(sum(frequency) AS BIGINT) AS purchases,
       {money("sum(CAST(monetary AS DECIMAL(18, 2)))")} AS total_revenue
FROM ({RFM_SEGMENTS}) GROUP BY ALL
"""
