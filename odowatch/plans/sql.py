"""DuckDB SQL reference queries for the report and its steps, using the default run date.

Tests compare Spark results against these queries, which read views named after the input tables.
"""

FLAGGED = """(
    SELECT *,
           is_eligible AND coalesce(physical_odometer_km <= 0, false) AS is_exception,
           is_eligible AND coalesce(physical_odometer_km < 0, false) AS is_under_zero,
           coalesce(isfinite(physical_odometer_km) AND physical_odometer_km > 0, false) AS is_good
    FROM (
        SELECT * REPLACE (coalesce(event_type, '-') AS event_type),
               create_date::DATE AS log_date,
               coalesce(event_type, '-')
                   NOT IN ('DiagSyncClear', 'DiagMissingClear', 'MalSyncClear') AS is_eligible
        FROM driver_history
    )
)"""
IDENTIFIED = f"(SELECT * FROM {FLAGGED} WHERE user_id IS NOT NULL)"
DATED = f"(SELECT * FROM {IDENTIFIED} WHERE create_date IS NOT NULL)"

IN_TRAILING_PERIOD = "create_date::DATE BETWEEN DATE '2024-01-12' AND DATE '2024-01-20'"
ON_PREVIOUS_DAY = "create_date::DATE = DATE '2024-01-19'"
TRAILING_LOGS = f"(SELECT * FROM {IDENTIFIED} WHERE {IN_TRAILING_PERIOD})"
DAILY_LOGS = f"(SELECT * FROM {IDENTIFIED} WHERE {ON_PREVIOUS_DAY})"

LOG_VALUES = "user_id, event_type, create_date, physical_odometer_km, odometer_km"
CONTACTS = "email, account_name, first_name, last_name"
COUNTS = """
    count(*) AS logs,
    count(*) FILTER (is_exception) AS exceptions,
    count(*) FILTER (is_under_zero) AS under_zero
"""

USER_PROFILES = """
    SELECT u.id AS user_id, email, first_name, last_name, account_id,
           CASE WHEN a.id IS NULL THEN '-' ELSE a.name END AS account_name,
           a.id IS NOT NULL AS has_account
    FROM fleet_users u LEFT JOIN fleet_accounts a ON a.id = u.account_id
"""


def build_metrics_sql(logs: str, group_keys: str = "user_id") -> str:
    """Build SQL that aggregates ``logs`` into totals and per-type counts by ``group_keys``."""
    return f"""
        SELECT {group_keys}, logs, exceptions, under_zero, event_type, type_count
        FROM (SELECT {group_keys}, {COUNTS} FROM {logs} GROUP BY ALL)
        LEFT JOIN (
            SELECT {group_keys}, event_type, count(*) AS type_count
            FROM {logs} WHERE is_exception GROUP BY ALL
        ) USING ({group_keys})
    """


def report(logs: str, group_keys: str = "user_id") -> str:
    """Build SQL for the typed, unformatted report over ``logs``."""
    return f"""
        SELECT {group_keys}, {CONTACTS}, logs, exceptions, under_zero, event_type, type_count
        FROM ({build_metrics_sql(logs, group_keys)}) LEFT JOIN ({USER_PROFILES}) USING (user_id)
    """


def percent(count_col: str) -> str:
    """Build a SQL expression that formats ``count_col`` as a percentage of the ``logs`` column."""
    return f"(floor({count_col} * 1000 / logs + 0.5)::BIGINT * 0.1)::VARCHAR || '%'"


def build_display_sql(logs: str) -> str:
    """Build SQL for the formatted report over ``logs``, with ``user_id`` and a row index."""
    return f"""
        SELECT user_id, row_number() OVER (ORDER BY user_id, typed.event_type) - 1 AS row_index,
               {CONTACTS}, logs,
               exceptions, {percent("exceptions")} AS exceptions_pct,
               under_zero, {percent("under_zero")} AS under_zero_pct,
               coalesce(typed.event_type, '-') AS event_type,
               if(typed.event_type <> '-', typed.type_count::VARCHAR, '-') AS type_count,
               if(typed.event_type <> '-', {percent("typed.type_count")}, '-') AS type_pct
        FROM ({report(logs)}) typed
    """


TRAILING_REPORT = report(TRAILING_LOGS)
DAILY_REPORT = report(DAILY_LOGS)
USER_COUNTS = f"SELECT user_id, {COUNTS} FROM {TRAILING_LOGS} GROUP BY ALL"
EXCEPTION_ROWS = f"""
    SELECT user_id, logs, exceptions, under_zero, event_type, create_date, physical_odometer_km
    FROM ({USER_COUNTS})
    LEFT JOIN (SELECT * FROM {TRAILING_LOGS} WHERE is_exception) USING (user_id)
"""
FLAGGED_HISTORY = f"""
    SELECT user_id, event_type, create_date, log_date, physical_odometer_km,
           is_eligible, is_exception, is_under_zero
    FROM {FLAGGED}
"""

SCAN_USERS = "SELECT id, first_name, last_name, email, account_id FROM fleet_users"
SCAN_ACCOUNTS = "SELECT id, name FROM fleet_accounts"
SCAN_HISTORY = f"SELECT {LOG_VALUES} FROM driver_history WHERE {IN_TRAILING_PERIOD}"
CALENDAR_DAY = f"SELECT user_id, create_date, log_date FROM {FLAGGED}"
PERIOD_BOUNDS = f"""
    SELECT DISTINCT log_date AS run_date, log_date - 1 AS previous_day,
           log_date - 8 AS trailing_first_day
    FROM {FLAGGED} WHERE log_date IS NOT NULL
"""
TRAILING_PERIOD = (
    f"SELECT {LOG_VALUES}, received_at FROM driver_history WHERE {IN_TRAILING_PERIOD}"
)
PREVIOUS_DAY = (
    f"SELECT {LOG_VALUES}, received_at FROM driver_history WHERE {ON_PREVIOUS_DAY}"
)
FILL_EVENT_TYPE = f"SELECT {LOG_VALUES} FROM {FLAGGED}"
ELIGIBLE_TYPE = f"SELECT {LOG_VALUES}, is_eligible FROM {FLAGGED}"
EXCEPTION_FLAG = f"SELECT {LOG_VALUES}, is_exception FROM {FLAGGED}"
UNDER_ZERO_FLAG = f"SELECT {LOG_VALUES}, is_under_zero FROM {FLAGGED}"
USER_TYPE_COUNTS = f"""
    SELECT user_id, event_type, count(*) AS type_count
    FROM {TRAILING_LOGS} WHERE is_exception GROUP BY ALL
"""
JOIN_COUNTS_EXCEPTIONS = build_metrics_sql(TRAILING_LOGS)
JOIN_USER_ACCOUNT = """
    SELECT u.id AS user_id, email, first_name, last_name, account_id, a.name AS account_name
    FROM fleet_users u LEFT JOIN fleet_accounts a ON a.id = u.account_id
"""
FILL_ACCOUNT_NAME = f"SELECT user_id, account_id, account_name FROM ({USER_PROFILES})"
JOIN_COUNTS_PROFILE = f"""
    SELECT user_id, logs, exceptions, under_zero, {CONTACTS}
    FROM ({USER_COUNTS}) LEFT JOIN ({USER_PROFILES}) USING (user_id)
"""
EXCEPTION_PERCENT = f"""
    SELECT user_id, logs, exceptions, {percent("exceptions")} AS exceptions_pct FROM ({USER_COUNTS})
"""
UNDER_ZERO_PERCENT = f"""
    SELECT user_id, logs, under_zero, {percent("under_zero")} AS under_zero_pct FROM ({USER_COUNTS})
"""
CARRY_USER_FIELDS = (
    f"SELECT * EXCLUDE (row_index) FROM ({build_display_sql(TRAILING_LOGS)})"
)
FILL_NO_EXCEPTION = f"SELECT user_id, exceptions, event_type FROM ({CARRY_USER_FIELDS})"
TYPE_COUNT_PERCENT = f"""
    SELECT user_id, logs, event_type, type_count, type_pct FROM ({CARRY_USER_FIELDS})
"""
REPORT_ORDER = f"{TRAILING_REPORT} ORDER BY user_id, event_type"
ROW_ORDINAL = f"SELECT * EXCLUDE (user_id) FROM ({build_display_sql(TRAILING_LOGS)})"
REPORT_COLUMNS = f"SELECT * EXCLUDE (row_index) FROM ({ROW_ORDINAL})"
REPORT_LABELS = f"""
    SELECT * FROM ({REPORT_COLUMNS}) labelled(
        "Email", "Account name", "First name", "Last name", "Logs", "Exceptions",
        "Exceptions/Logs", "Exceptions under zero", "Except UnZero/Logs", "Exceptions type",
        "Exceptions type num", "Exceptions Type/Logs"
    )
"""
