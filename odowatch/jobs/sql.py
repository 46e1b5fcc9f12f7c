"""DuckDB reference queries that tests use to verify job output for the default dates."""

from odowatch.plans.sql import (
    COUNTS,
    DAILY_LOGS,
    DATED,
    IN_TRAILING_PERIOD,
    LOG_VALUES,
    TRAILING_LOGS,
    build_display_sql,
    report,
)


def _empty_as_null(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


REPORT_JOB = f"""
    SELECT * EXCLUDE (user_id)
           REPLACE ({_empty_as_null("email", "account_name", "first_name", "last_name")})
    FROM (
        SELECT 'trailing' AS report, * FROM ({build_display_sql(TRAILING_LOGS)})
        UNION ALL
        SELECT 'daily', * FROM ({build_display_sql(DAILY_LOGS)})
    )
"""

REPORT_CSV = f"""
    WITH period AS (SELECT * FROM driver_history WHERE {IN_TRAILING_PERIOD})
    SELECT 0::BIGINT AS record_no,
           ',Email,Account name,First name,Last name,Logs,Exceptions,Exceptions/Logs,'
           || 'Exceptions under zero,Except UnZero/Logs,Exceptions type,Exceptions type num,'
           || 'Exceptions Type/Logs' AS record_text
    WHERE EXISTS (FROM period)
    UNION ALL
    SELECT row_index + 1, array_to_string([
        if(regexp_matches(field, '[,"\\r\\n]'), '"' || replace(field, '"', '""') || '"',
           coalesce(field, ''))
        FOR field IN [
            row_index::VARCHAR, email, account_name, first_name, last_name, logs::VARCHAR,
            exceptions::VARCHAR, exceptions_pct, under_zero::VARCHAR, under_zero_pct,
            event_type, type_count, type_pct
        ]
    ], ',')
    FROM ({build_display_sql(TRAILING_LOGS)})
    UNION ALL
    FROM (VALUES
        (0, ',Email,First name,Last name,Logs,Exceptions,Exceptions/Logs,Exceptions type,'
            || 'Exceptions type num,Exceptions Type/Logs'),
        (1, '0,-,-,-,0,0,-,-,0,-')
    ) WHERE NOT EXISTS (FROM period)
"""

EMPTY_REPORT = """
    SELECT report, 0::BIGINT AS row_index, '-' AS email, '-' AS first_name, '-' AS last_name,
           0::BIGINT AS logs, 0::BIGINT AS exceptions, '-' AS exceptions_pct, '-' AS event_type,
           '0' AS type_count, '-' AS type_pct
    FROM (VALUES
        ('trailing', DATE '2024-02-22', DATE '2024-03-01'),
        ('daily', DATE '2024-02-29', DATE '2024-02-29')
    ) periods(report, first_day, last_day)
    WHERE NOT EXISTS (FROM driver_history WHERE create_date::DATE BETWEEN first_day AND last_day)
"""

SNAPSHOT_HISTORY_CSV = f"""
    SELECT user_id, {_empty_as_null("event_type")}, create_date,
           nullif(physical_odometer_km, 'NaN'::DOUBLE) AS physical_odometer_km,
           nullif(odometer_km, 'NaN'::DOUBLE) AS odometer_km
    FROM driver_history WHERE {IN_TRAILING_PERIOD}
"""

SNAPSHOT_DIRECTORY_CSV = f"""
    SELECT 'users' AS snapshot, id, {_empty_as_null("first_name", "last_name", "email")}, account_id
    FROM fleet_users
    UNION ALL BY NAME
    SELECT 'accounts' AS snapshot, id, {_empty_as_null("name")} FROM fleet_accounts
"""

SNAPSHOT_CSV = f"""
    FROM ({SNAPSHOT_DIRECTORY_CSV})
    UNION ALL BY NAME
    SELECT 'history' AS snapshot, * FROM ({SNAPSHOT_HISTORY_CSV})
"""

_LOGS_BY_TRAILING_RUN = f"""(
    SELECT run_date::DATE AS run_date, logs.*
    FROM generate_series(DATE '2023-12-26', DATE '2024-01-28', INTERVAL 1 DAY) runs(run_date)
    JOIN {DATED} logs ON log_date BETWEEN run_date::DATE - 8 AND run_date::DATE
)"""
REPORT_BACKFILL = report(_LOGS_BY_TRAILING_RUN, "run_date, user_id")

_LOGS_BY_MISSED_RUN = f"""(
    SELECT log_date + 1 AS run_date, * FROM {DATED}
    WHERE log_date + 1 >= (SELECT min(run_date) FROM report_runs)
      AND log_date + 1 <= (SELECT max(run_date) FROM report_runs)
      AND log_date + 1 NOT IN (SELECT run_date FROM report_runs WHERE outcome = 'ok')
)"""
REPORT_CATCH_UP = report(_LOGS_BY_MISSED_RUN, "run_date, user_id")

_CHECKS = {
    "driver_history": {
        "null_user": "user_id IS NULL",
        "null_type": "event_type IS NULL",
        "null_date": "create_date IS NULL",
        "unknown_user": "user_id IS NOT NULL AND NOT EXISTS (FROM fleet_users WHERE id = user_id)",
        "missing_reading": "physical_odometer_km IS NULL OR isnan(physical_odometer_km)",
        "future_date": "create_date > received_at",
    },
    "fleet_users": {
        "bad_user_id": "(SELECT count(*) FROM fleet_users other WHERE other.id = t.id) <> 1",
        "unknown_account": (
            "account_id IS NOT NULL AND NOT EXISTS (FROM fleet_accounts a WHERE a.id = account_id)"
        ),
        "missing_email": "coalesce(email, '') = ''",
    },
    "fleet_accounts": {
        "bad_account_id": "(SELECT count(*) FROM fleet_accounts other WHERE other.id = t.id) <> 1",
        "missing_name": "coalesce(name, '') = ''",
    },
}
SOURCE_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, (SELECT count(*) FROM {table}) AS checked, count(*) AS failed
        FROM {table} t WHERE {condition}"""
    for table, checks in _CHECKS.items()
    for name, condition in checks.items()
)

HISTORY_INCREMENTAL_LOAD = """
    SELECT CASE WHEN received_at < '2024-01-12' THEN 1 WHEN received_at < '2024-01-20' THEN 2
                ELSE 3 END::BIGINT AS batch_no,
           create_date::DATE AS log_date,
           count(*) FILTER (user_id IS NOT NULL AND create_date IS NOT NULL) AS stored_logs,
           count(*) FILTER (user_id IS NULL OR create_date IS NULL) AS quarantined_logs
    FROM driver_history GROUP BY ALL
"""

DAILY_COUNTS_UPSERT = f"""
    SELECT user_id, log_date, event_type, {COUNTS},
           CASE WHEN min(received_at) >= '2024-01-20' THEN 'inserted'
                WHEN max(received_at) < '2024-01-20' THEN 'kept' ELSE 'updated' END AS merge_action
    FROM {DATED} GROUP BY ALL
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_TIMESTAMP = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?"
EXTRACT_INGEST = rf"""
    WITH split AS (
        SELECT *, regexp_full_match(line_text, '{",".join([_FIELD] * 6)}') AS is_whole,
               regexp_extract_all(line_text || ',', '{_FIELD},', 1) AS quoted
        FROM history_extract_lines WHERE line_no <> 1
    ), fields AS (
        SELECT *, [nullif(if(q[1] = '"', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted] AS f
        FROM split
    ), typed AS (
        SELECT *,
            try_cast(regexp_extract(f[2], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS id,
            if(regexp_full_match(f[4], '{_TIMESTAMP}') AND f[4] >= '0001',
               try_cast(f[4] AS TIMESTAMP), NULL) AS created,
            try_cast(regexp_extract(f[5], '^-?\d+(\.\d+)?$') AS DOUBLE) AS physical,
            try_cast(regexp_extract(f[6], '^-?\d+(\.\d+)?$') AS DOUBLE) AS app
        FROM fields
    ), judged AS (
        SELECT *, CASE
            WHEN NOT is_whole THEN 'field_count'
            WHEN (f[2] IS NULL, f[4] IS NULL, f[5] IS NULL, f[6] IS NULL)
              <> (id IS NULL, created IS NULL, physical IS NULL, app IS NULL) THEN 'bad_value'
        END AS reject_reason
        FROM typed
    )
    SELECT file_name, line_no, extract_date, id AS user_id, f[3] AS event_type,
           created AS create_date, physical AS physical_odometer_km, app AS odometer_km,
           reject_reason
    FROM judged WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT file_name, line_no, extract_date, reject_reason
    FROM judged WHERE reject_reason IS NOT NULL
"""
_VALID_LINES = f"""(
    SELECT *, create_date::DATE AS log_date FROM ({EXTRACT_INGEST}) WHERE reject_reason IS NULL
)"""

EXTRACT_CONSOLIDATION = f"""
    SELECT {LOG_VALUES}, extract_date FROM {_VALID_LINES} WHERE log_date IS NOT NULL
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY log_date)
"""

EXTRACT_RECONCILIATION = f"""
    WITH pairs AS (
        SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
        FROM (SELECT DISTINCT extract_date FROM history_extract_lines)
    ), shared AS (
        SELECT p.extract_date, log_date, previous_date, {LOG_VALUES},
               l.extract_date = p.extract_date AS is_later
        FROM pairs p JOIN {_VALID_LINES} l ON l.extract_date IN (p.extract_date, previous_date)
        WHERE log_date BETWEEN p.extract_date - 8 AND previous_date
    ), copies AS (
        SELECT * EXCLUDE (is_later), count(*) FILTER (NOT is_later) AS a,
               count(*) FILTER (is_later) AS b
        FROM shared GROUP BY ALL
    )
    SELECT extract_date, log_date, previous_date, sum(least(a, b))::BIGINT AS unchanged,
           sum(greatest(b - a, 0))::BIGINT AS added, sum(greatest(a - b, 0))::BIGINT AS removed
    FROM copies GROUP BY ALL
"""

EXTRACT_REPORT_REPLAY = f"""
    SELECT extract_date, user_id, {COUNTS}
    FROM (
        SELECT *, physical_odometer_km <= 0 AND coalesce(event_type, '-')
                      NOT IN ('DiagSyncClear', 'DiagMissingClear', 'MalSyncClear') AS is_exception,
               is_exception AND physical_odometer_km < 0 AS is_under_zero
        FROM {_VALID_LINES}
    )
    WHERE user_id IS NOT NULL AND log_date BETWEEN extract_date - 8 AND extract_date
    GROUP BY ALL
"""

USER_DIRECTORY_UPSERT = """
    SELECT id AS user_id, first_name, last_name, email, account_id,
           min(extract_date) OVER (PARTITION BY id) AS first_seen, extract_date AS last_seen,
           extract_date < max(extract_date) OVER () AS is_deleted
    FROM user_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date DESC) = 1
"""

USER_VERSION_HISTORY = """
    WITH dates AS (
        SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS step
        FROM (SELECT DISTINCT extract_date FROM user_extracts)
    ), sightings AS (
        SELECT *, step - row_number() OVER (
            PARTITION BY id, first_name, last_name, email, account_id ORDER BY step
        ) AS island
        FROM (SELECT DISTINCT * FROM user_extracts) JOIN dates USING (extract_date)
    ), versions AS (
        SELECT id, first_name, last_name, email, account_id, island,
               min(extract_date) AS valid_from, max(step) AS last_step
        FROM sightings GROUP BY ALL
    )
    SELECT id AS user_id, row_number() OVER (PARTITION BY id ORDER BY valid_from) AS version_no,
           first_name, last_name, email, account_id, valid_from, extract_date AS valid_to
    FROM versions LEFT JOIN dates ON step = last_step + 1
"""
