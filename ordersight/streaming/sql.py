"""Reference SQL (DuckDB) for the final tables the streaming jobs converge to."""

from ..plans.assignments import FIRST_EXPOSURE_PER_USER_SQL
from ..plans.changes import CURRENT_ORDERS_SQL

STREAM_ORDER_CHANGES_UPSERT_SQL = CURRENT_ORDERS_SQL

STREAM_EXPOSURE_DEDUP_SQL = FIRST_EXPOSURE_PER_USER_SQL

STREAM_DAILY_REVENUE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT CAST(order_timestamp AS DATE) AS order_date, count(*) AS completed_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS order_revenue
FROM cur WHERE status = 'completed' AND order_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_STATUS_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT status, count(*) AS orders FROM cur GROUP BY status
"""

STREAM_EXPOSURE_COUNTS_HOURLY_SQL = """
SELECT experiment_name, date_trunc('hour', exposed_at) AS window_start, count(*) AS views,
       count(DISTINCT user_id) AS viewers
FROM experiment_exposures WHERE exposed_at IS NOT NULL GROUP BY 1, 2
"""
