"""DuckDB reference queries over the full log, used in tests to verify the streaming results."""

from odowatch.analytics.sql import CLEARS, RAISES
from odowatch.plans.sql import (
    CONTACTS,
    COUNTS,
    DATED,
    IDENTIFIED,
    LOG_VALUES,
    USER_PROFILES,
    build_metrics_sql,
)

STREAM_DAILY_REPORT = build_metrics_sql(DATED, "log_date, user_id")

STREAM_TRAILING_ACCOUNTS = f"""
    SELECT account_id, log_date + days_later::INT AS run_date, {COUNTS}
    FROM (SELECT *, unnest(range(9)) AS days_later FROM {DATED})
    JOIN fleet_users ON id = user_id AND account_id IS NOT NULL
    GROUP BY ALL
"""

STREAM_HOURLY_ON_TIME = f"""
    SELECT date_trunc('hour', create_date) AS hour_start,
           count(*) FILTER (NOT is_late) AS logs,
           count(*) FILTER (NOT is_late AND is_exception) AS exceptions,
           count(*) FILTER (is_late) AS late_logs,
           count(*) FILTER (is_late AND is_exception) AS late_exceptions
    FROM (SELECT *, received_at > create_date + INTERVAL 24 HOURS AS is_late FROM {DATED})
    GROUP BY ALL
"""

STREAM_EXCEPTION_FEED = f"""
    SELECT user_id, event_type, create_date, physical_odometer_km, received_at, {CONTACTS}
    FROM {IDENTIFIED} LEFT JOIN ({USER_PROFILES}) USING (user_id) WHERE is_exception
"""

STREAM_DEDUP_LOGS = f"SELECT DISTINCT {LOG_VALUES} FROM driver_history"

STREAM_ODOMETER_STATE = f"""
    SELECT user_id, max(create_date) AS last_log_at,
           max(create_date) FILTER (is_exception) AS last_exception_at,
           max(create_date) FILTER (is_good) AS last_good_at,
           last(physical_odometer_km ORDER BY create_date, physical_odometer_km)
               FILTER (is_good) AS last_good_km,
           coalesce(last_exception_at >= coalesce(last_good_at, '-infinity'), false) AS is_failing
    FROM {DATED} GROUP BY user_id
"""

STREAM_EXCEPTION_BURSTS = f"""
    WITH gaps AS (
        SELECT *, create_date - lag(create_date) OVER (PARTITION BY user_id ORDER BY create_date)
                      > INTERVAL 1 HOUR AS follows_gap
        FROM {DATED} WHERE is_exception
    ), numbered AS (
        SELECT *, sum(if(follows_gap, 1, 0)) OVER (PARTITION BY user_id ORDER BY create_date) n
        FROM gaps
    )
    SELECT user_id, min(create_date) AS started_at, max(create_date) AS ended_at,
           count(*) AS exceptions, count(*) FILTER (is_under_zero) AS under_zero
    FROM numbered GROUP BY user_id, n HAVING exceptions >= 3
"""

STREAM_UNCLEARED_FAULTS = f"""
    SELECT DISTINCT user_id, event_type AS fault, create_date AS raised_at FROM {RAISES} r
    WHERE NOT EXISTS (
        FROM {CLEARS} c
        WHERE c.user_id = r.user_id AND c.event_type = r.event_type || 'Clear'
          AND c.create_date BETWEEN r.create_date AND r.create_date + INTERVAL 24 HOURS
    )
"""
