"""DuckDB SQL equivalents of the exact (non-approximate) merchant queries."""

from keytide.plans.shared_sql import UTC_TS, clicks


def _merchant_clicks_sql(topic: str) -> str:
    return f"""(
        SELECT log_offset, {UTC_TS} AS clicked_at, record_key AS merchant_id, place
        FROM {clicks(topic)} WHERE status = 'valid' AND record_key IS NOT NULL)"""


MERCHANT_CLICKS = _merchant_clicks_sql("merchant_events")
_ORDERS_AND_MENUS = (
    f"(SELECT * FROM {MERCHANT_CLICKS} WHERE place IN ('ORDER', 'MENU'))"
)
_MERCHANT_WINDOW = "OVER (PARTITION BY merchant_id ORDER BY log_offset)"

MERCHANT_ROUTING_JOB = f"""
    SELECT log_offset,
           CASE place WHEN 'ORDER' THEN 'merchant-order-count-events'
                      WHEN 'MENU' THEN 'merchant-menu-access-count-events' ELSE 'events-unknown' END AS route,
           record_key AS merchant_id, place
    FROM {clicks("merchant_events")} WHERE status <> 'malformed'"""

MERCHANT_ORDER_COUNT_JOB = f"""
    SELECT log_offset, merchant_id, row_number() {_MERCHANT_WINDOW} AS order_count FROM {_merchant_clicks_sql("order_feed")}"""

MERCHANT_MENU_COUNT_JOB = f"""
    SELECT log_offset, merchant_id, row_number() {_MERCHANT_WINDOW} AS menu_count
    FROM {MERCHANT_CLICKS} WHERE place = 'MENU'"""

MERCHANT_CHAIN_JOB = f"""
    SELECT if(place = 'ORDER', 'merchant-order-count', 'merchant-menu-access-count') AS counter, merchant_id,
           count(*) AS final_count, count(*) AS updates_published
    FROM {_ORDERS_AND_MENUS} GROUP BY ALL"""

MERCHANT_APPS_RECOVERY_JOB = f"""
    SELECT log_offset, if(place = 'ORDER', 'merchant-order-count', 'merchant-menu-access-count') AS counter,
           merchant_id, row_number() OVER (PARTITION BY place, merchant_id ORDER BY log_offset) AS running_count,
           CAST(if(log_offset >= (SELECT min(log_offset) FROM merchant_events WHERE {UTC_TS} >= TIMESTAMP '2025-03-24'),
                   2, 1) AS BIGINT) AS delivery_count
    FROM {_ORDERS_AND_MENUS}"""

MERCHANT_COUNT_JOIN_JOB = f"""
    SELECT *, order_count / menu_count AS orders_per_menu
    FROM (SELECT merchant_id, max(order_count) AS order_count FROM ({MERCHANT_ORDER_COUNT_JOB}) GROUP BY ALL)
    FULL JOIN (SELECT merchant_id, max(menu_count) AS menu_count FROM ({MERCHANT_MENU_COUNT_JOB}) GROUP BY ALL)
    USING (merchant_id)"""

STREAM_STATE_RETENTION = f"""
    WITH clocked AS (
        SELECT record_key AS merchant_id, {UTC_TS} AS clicked_at, record_value,
               max({UTC_TS}) OVER (ORDER BY log_offset) - INTERVAL 24 HOUR AS horizon
        FROM {clicks("merchant_events")} WHERE status = 'valid' AND record_key IS NOT NULL),
    paused AS (
        SELECT *, clicked_at > lag(clicked_at) OVER (PARTITION BY merchant_id ORDER BY clicked_at) + INTERVAL 30 MINUTE
                  AS follows_pause
        FROM (SELECT DISTINCT merchant_id, clicked_at, record_value FROM clocked WHERE clicked_at >= horizon)),
    counted AS (
        SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY merchant_id ORDER BY clicked_at) AS session_number
        FROM paused),
    entries AS (
        SELECT 'window' AS kind, merchant_id, date_trunc('hour', clicked_at) AS start_ts,
               date_trunc('hour', clicked_at) + INTERVAL 1 HOUR AS end_ts, count(*) AS click_count
        FROM counted GROUP BY ALL
        UNION ALL
        SELECT 'session', merchant_id, min(clicked_at), max(clicked_at), count(*)
        FROM counted GROUP BY merchant_id, session_number
        UNION ALL
        SELECT 'seen', merchant_id, clicked_at, clicked_at, count(*) FROM counted GROUP BY merchant_id, clicked_at)
    SELECT * FROM (
        SELECT *, (SELECT max(horizon) FROM clocked) > end_ts + to_minutes(if(kind = 'session', 30, 0)) AS is_expired
        FROM entries)
    WHERE kind <> 'seen' OR NOT is_expired"""

MERCHANT_BRANCH_TABLES_JOB = f"""
    SELECT if(place = 'ORDER', 'orders-table', 'menus-table') AS table_name, merchant_id,
           max(log_offset) AS log_offset, arg_max(clicked_at, log_offset) AS record_ts, count(*) AS update_count
    FROM {_ORDERS_AND_MENUS} GROUP BY ALL"""

MERCHANT_COGROUP_JOB = f"""
    SELECT log_offset, merchant_id, count(*) FILTER (place = 'ORDER') {_MERCHANT_WINDOW} AS order_count,
           count(*) FILTER (place = 'MENU') {_MERCHANT_WINDOW} AS menu_count
    FROM {_ORDERS_AND_MENUS}"""

MERCHANT_WINDOW_COUNT_JOB = f"""
    SELECT *, row_number() OVER (PARTITION BY merchant_id, window_start ORDER BY log_offset) AS click_count
    FROM (SELECT log_offset, merchant_id, date_trunc('hour', clicked_at) AS window_start
          FROM {_merchant_clicks_sql("order_feed")})"""

STREAM_BACKFILL_HANDOVER = f"""
    SELECT * FROM ({MERCHANT_ORDER_COUNT_JOB})
    WHERE log_offset >= (SELECT min(log_offset) FROM order_feed WHERE {UTC_TS} >= TIMESTAMP '2025-03-24')"""

STREAM_MERCHANT_SESSIONS = f"""
    WITH paused AS (
        SELECT *, clicked_at > lag(clicked_at) OVER (PARTITION BY merchant_id ORDER BY clicked_at) + INTERVAL 30 MINUTE
                  AS follows_pause
        FROM {MERCHANT_CLICKS}),
    numbered AS (
        SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY merchant_id ORDER BY clicked_at) AS session_number
        FROM paused)
    SELECT merchant_id, min(clicked_at) AS session_start, max(clicked_at) AS session_end,
           count(*) AS click_count, count(*) FILTER (place = 'ORDER') AS order_count
    FROM numbered GROUP BY merchant_id, session_number"""

STREAM_ORDERS_WITH_LAST_MENU = f"""
    SELECT o.log_offset, o.merchant_id, m.log_offset AS menu_offset,
           epoch_us(o.clicked_at) - epoch_us(m.clicked_at) AS gap_us
    FROM (SELECT * FROM {MERCHANT_CLICKS} WHERE place = 'ORDER') o
    ASOF LEFT JOIN (SELECT * FROM {MERCHANT_CLICKS} WHERE place = 'MENU') m
      ON o.merchant_id = m.merchant_id AND o.log_offset > m.log_offset"""

MERCHANT_COGROUP_SUMMARY = f"""
    SELECT merchant_id, count(*) FILTER (place = 'ORDER') AS order_count,
           count(*) FILTER (place = 'MENU') AS menu_count, arg_max(place, log_offset) AS last_place
    FROM {_ORDERS_AND_MENUS} GROUP BY merchant_id"""

MERCHANT_HOURLY_COUNTS = f"""
    SELECT merchant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS click_count
    FROM (SELECT merchant_id, date_trunc('hour', clicked_at) AS window_start FROM {MERCHANT_CLICKS})
    GROUP BY merchant_id, window_start"""

PLACE_COUNT_CHANGELOG = f"""
    SELECT log_offset, place, row_number() OVER (PARTITION BY place ORDER BY log_offset) AS running_count
    FROM {clicks("merchant_events")} WHERE place IS NOT NULL"""

MERCHANT_MENU_CONVERSION = f"""
    SELECT m.merchant_id, count(*) AS menu_count,
           count(*) FILTER (o.clicked_at <= m.clicked_at + INTERVAL 30 MINUTE) AS converted_count,
           converted_count / menu_count AS conversion_rate
    FROM (SELECT * FROM {MERCHANT_CLICKS} WHERE place = 'MENU') m
    ASOF LEFT JOIN (SELECT * FROM {MERCHANT_CLICKS} WHERE place = 'ORDER') o
      ON m.merchant_id = o.merchant_id AND m.clicked_at <= o.clicked_at
    GROUP BY m.merchant_id"""
