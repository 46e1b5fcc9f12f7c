"""DuckDB reference SQL for the exact analytics queries at the default dates, used by the tests.

The SQL implements each definition with plain windows and subqueries, independent of the Spark plan.
"""

from odowatch.plans.sql import (
    COUNTS,
    DATED,
    IDENTIFIED,
    IN_TRAILING_PERIOD,
    TRAILING_LOGS,
)

_MEMBERS = "(SELECT id AS user_id, account_id, email FROM fleet_users WHERE account_id IS NOT NULL)"
_USER_TOTALS = f"(SELECT user_id, {COUNTS} FROM {IDENTIFIED} GROUP BY ALL)"
_AFFECTED_USERS = "count(DISTINCT user_id) FILTER (is_exception)"

RAISES = f"(FROM {DATED} WHERE event_type IN ('DiagSync', 'DiagMissing', 'MalSync'))"
CLEARS = f"(FROM {DATED} WHERE NOT is_eligible)"

ACCOUNT_REPORT = f"""
    SELECT a.id AS account_id, a.name AS account_name, count(DISTINCT user_id) AS active_users,
           {_AFFECTED_USERS} AS affected_users, count(user_id) AS logs,
           count(*) FILTER (is_exception) AS exceptions,
           count(*) FILTER (is_under_zero) AS under_zero,
           exceptions / nullif(logs, 0) AS exception_rate
    FROM {TRAILING_LOGS}
    LEFT JOIN fleet_users u ON u.id = user_id
    FULL JOIN fleet_accounts a ON a.id = u.account_id
    GROUP BY a.id, a.name
"""

EXCEPTION_CUBE = f"""
    SELECT grouping(account_id, event_type, week_start)::BIGINT AS total_level,
           account_id, event_type, week_start, {COUNTS}, {_AFFECTED_USERS} AS affected_users
    FROM (SELECT *, date_trunc('week', log_date)::DATE AS week_start FROM {DATED})
    LEFT JOIN {_MEMBERS} USING (user_id)
    GROUP BY CUBE (account_id, event_type, week_start) HAVING count(*) > 0
"""

TOP_USERS_PER_ACCOUNT = f"""
    WITH main_types AS (
        SELECT user_id, event_type AS main_type FROM {IDENTIFIED} WHERE is_exception
        GROUP BY user_id, event_type
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type) = 1
    )
    SELECT account_id,
           row_number() OVER (PARTITION BY account_id ORDER BY exceptions DESC, user_id) AS place,
           user_id, email, logs, exceptions, main_type
    FROM {_USER_TOTALS} JOIN main_types USING (user_id) JOIN {_MEMBERS} USING (user_id)
    QUALIFY place <= 5
"""

ACCOUNT_AT_LOG_TIME = f"""
    SELECT e.account_id, count(*) AS logs, count(*) FILTER (is_exception) AS exceptions,
           count(*) FILTER (e.account_id IS DISTINCT FROM u.account_id) AS moved_logs
    FROM {DATED} l
    ASOF LEFT JOIN user_extracts e ON e.id = l.user_id AND e.extract_date <= l.log_date
    LEFT JOIN fleet_users u ON u.id = l.user_id
    GROUP BY e.account_id
"""

ACCOUNT_EXCEPTION_SPIKES = f"""
    WITH days AS (
        SELECT account_id, log_date, {COUNTS}
        FROM {DATED} JOIN {_MEMBERS} USING (user_id) GROUP BY ALL
    )
    SELECT d.account_id, d.log_date, d.logs, d.exceptions,
           sum(p.logs)::BIGINT AS prior_logs, sum(p.exceptions)::BIGINT AS prior_exceptions
    FROM days d
    JOIN days p ON p.account_id = d.account_id AND d.log_date - p.log_date BETWEEN 1 AND 8
    GROUP BY ALL
    HAVING d.exceptions >= 5 AND d.exceptions * prior_logs > 3 * prior_exceptions * d.logs
"""

PEER_RATE_RANKING = f"""
    SELECT *, count(*) OVER account AS peers,
           rank() OVER (account ORDER BY exception_rate) - 1 AS lower_peers,
           quantile_cont(exception_rate, 0.5) OVER account AS median_rate,
           quantile_cont(exception_rate, 0.9) OVER account AS p90_rate
    FROM (
        SELECT user_id, account_id, exceptions / logs AS exception_rate
        FROM {_USER_TOTALS} JOIN {_MEMBERS} USING (user_id)
    )
    WINDOW account AS (PARTITION BY account_id)
"""

ACTIVE_USER_TREND = f"""
    WITH days AS (
        SELECT log_date, count(*) AS logs, count(*) FILTER (is_exception) AS exceptions,
               count(DISTINCT user_id) AS active_users, {_AFFECTED_USERS} AS affected_users
        FROM {DATED} GROUP BY ALL
    )
    SELECT d.*, count(DISTINCT user_id) AS trailing_active_users,
           {_AFFECTED_USERS} AS trailing_affected_users
    FROM days d JOIN {DATED} l ON l.log_date BETWEEN d.log_date - 8 AND d.log_date
    GROUP BY ALL
"""

PERIOD_COMPARISON = f"""
    SELECT user_id, count(*) FILTER (is_current) AS logs,
           count(*) FILTER (is_current AND is_exception) AS exceptions,
           count(*) FILTER (NOT is_current) AS previous_logs,
           count(*) FILTER (NOT is_current AND is_exception) AS previous_exceptions,
           CASE WHEN logs = 0 THEN 'inactive'
                WHEN exceptions > 0 THEN if(previous_exceptions > 0, 'persistent', 'new')
                ELSE if(previous_exceptions > 0, 'resolved', 'clean') END AS trend
    FROM (SELECT *, {IN_TRAILING_PERIOD} AS is_current FROM {DATED})
    WHERE log_date BETWEEN DATE '2024-01-03' AND DATE '2024-01-20'
    GROUP BY user_id
"""

EXCEPTION_CONCENTRATION = f"""
    SELECT user_id, row_number() OVER ranking AS place, exceptions,
           (sum(exceptions) OVER ranking)::BIGINT AS running_exceptions,
           running_exceptions / sum(exceptions) OVER () AS running_share
    FROM {_USER_TOTALS} WHERE exceptions > 0
    WINDOW ranking AS (ORDER BY exceptions DESC, user_id)
"""

INACTIVE_USERS = f"""
    SELECT id AS user_id, email, account_id, max(create_date) AS last_log_at,
           DATE '2024-01-20' - last_log_at::DATE AS idle_days
    FROM fleet_users LEFT JOIN driver_history h ON h.user_id = id AND create_date < '2024-01-12'
    WHERE id NOT IN (SELECT user_id FROM {TRAILING_LOGS})
    GROUP BY id, email, account_id
"""

ACTIVITY_RETENTION = f"""
    WITH logs AS (
        SELECT *, date_trunc('week', log_date)::DATE AS log_week,
               min(log_week) OVER (PARTITION BY user_id) AS cohort_week
        FROM {DATED}
    ), members AS (
        SELECT user_id, cohort_week,
               bool_or(is_exception AND log_week = cohort_week) AS began_with_exception
        FROM logs GROUP BY ALL
    ), cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_week, began_with_exception) AS cohort_users
        FROM members
    )
    SELECT cohort_week, began_with_exception, (log_week - cohort_week) // 7 AS week_no,
           cohort_users, count(DISTINCT user_id) AS active_users
    FROM logs JOIN cohorts USING (user_id, cohort_week) GROUP BY ALL
"""

RULE_VARIANT_IMPACT = f"""
    SELECT user_id, {COUNTS},
           exceptions + count(*) FILTER (is_missing AND odometer_km <= 0) AS fallback_exceptions,
           under_zero + count(*) FILTER (is_missing AND odometer_km < 0) AS fallback_under_zero,
           count(*) FILTER (physical_odometer_km <= 0) AS any_type_exceptions
    FROM (SELECT *, coalesce(isnan(physical_odometer_km), true) AS is_missing FROM {IDENTIFIED})
    GROUP BY user_id
"""

DUPLICATE_LOG_IMPACT = """
    WITH logs AS (
        SELECT user_id, count(*) AS copies, physical_odometer_km <= 0 AND coalesce(event_type, '-')
                   NOT IN ('DiagSyncClear', 'DiagMissingClear', 'MalSyncClear') AS is_exception
        FROM driver_history WHERE user_id IS NOT NULL
        GROUP BY user_id, event_type, create_date, physical_odometer_km, odometer_km
    )
    SELECT user_id, sum(copies)::BIGINT AS logs, count(*) AS distinct_logs,
           sum(if(is_exception, copies, 0))::BIGINT AS exceptions,
           count(*) FILTER (is_exception) AS distinct_exceptions, max(copies) AS most_copies
    FROM logs GROUP BY user_id HAVING most_copies > 1
"""

LATE_LOG_RESTATEMENT = f"""
    SELECT run_date, user_id, count(*) FILTER (received_at <= cutoff) AS reported_logs,
           count(*) FILTER (received_at <= cutoff AND is_exception) AS reported_exceptions,
           count(*) AS logs, count(*) FILTER (is_exception) AS exceptions
    FROM (
        SELECT run_date, min(started_at) AS cutoff
        FROM report_runs WHERE outcome = 'ok' GROUP BY ALL
    )
    JOIN {DATED} ON log_date = run_date - 1
    GROUP BY ALL HAVING bool_or(received_at > cutoff)
"""

UNKNOWN_USER_TRACE = f"""
    SELECT user_id, count(*) AS logs, count(*) FILTER (is_exception) AS exceptions,
           max(create_date) AS last_log_at, extract_date AS last_seen, email, account_id
    FROM {IDENTIFIED}
    LEFT JOIN (
        FROM user_extracts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date DESC) = 1
    ) ON id = user_id
    WHERE user_id NOT IN (SELECT id FROM fleet_users)
    GROUP BY ALL
"""

DUPLICATE_USER_GROUPS = """
    WITH RECURSIVE people AS (
        SELECT id, account_id, nullif(translate(
            trim(COLUMNS('email|first_name|last_name'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
        FROM fleet_users
    ), links AS (
        SELECT a.id, b.id AS other FROM people a JOIN people b USING (email)
        UNION
        SELECT a.id, b.id FROM people a JOIN people b USING (first_name, last_name, account_id)
    ), reached(user_id, member) AS (
        SELECT id, id FROM people
        UNION
        SELECT user_id, other FROM reached JOIN links ON id = member
    )
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

EXCEPTION_TYPE_SETS = f"""
    WITH RECURSIVE failures AS (
        SELECT DISTINCT user_id, log_date, event_type FROM {DATED} WHERE is_exception
    ), affected AS (
        SELECT count(DISTINCT (user_id, log_date)) AS all_days FROM failures
    ), occurrences(user_id, log_date, event_types) AS (
        SELECT DISTINCT user_id, log_date, []::VARCHAR[] FROM failures
        UNION ALL
        SELECT user_id, log_date, list_append(event_types, event_type)
        FROM occurrences JOIN failures USING (user_id, log_date)
        WHERE event_types = [] OR event_type > event_types[-1]
        QUALIFY count(*) OVER (PARTITION BY event_types, event_type) * 50
            >= greatest(250, (SELECT all_days FROM affected))
    )
    SELECT event_types, count(*) AS user_days FROM occurrences WHERE event_types <> [] GROUP BY ALL
"""

EXCEPTION_ONSET_TRANSITIONS = f"""
    SELECT previous_type, event_type, count(*) AS pairs,
           count(*) FILTER (is_exception > was_exception) AS onsets,
           count(*) FILTER (is_exception < was_exception) AS recoveries
    FROM (
        SELECT *, lag(event_type) OVER timeline AS previous_type,
               lag(is_exception) OVER timeline AS was_exception
        FROM {DATED}
        WINDOW timeline AS (PARTITION BY user_id ORDER BY create_date, event_type, is_exception)
    )
    WHERE previous_type IS NOT NULL GROUP BY ALL
"""

_FACTOR = (
    "if(sum(exceptions) > 0, sum(exceptions) / sum(logs * factor), 0)::DOUBLE AS factor"
)
_FITTING_STEPS = ", ".join(f"""
    users_{step} AS (
        SELECT user_id, {_FACTOR} FROM cells JOIN types_{step - 1} USING (event_type) GROUP BY 1
    ), types_{step} AS (
        SELECT event_type, {_FACTOR} FROM cells JOIN users_{step} USING (user_id) GROUP BY 1
    )""" for step in range(1, 11))
USER_TYPE_EFFECTS = f"""
    WITH cells AS (SELECT user_id, event_type, {COUNTS} FROM {IDENTIFIED} GROUP BY ALL),
    types_0 AS (SELECT DISTINCT event_type, 1::DOUBLE AS factor FROM cells),
    {_FITTING_STEPS}
    SELECT 'user' AS kind, user_id, NULL::VARCHAR AS event_type, factor FROM users_10
    UNION ALL
    SELECT 'type', NULL, event_type, factor FROM types_10
"""

EXCEPTION_STREAKS = f"""
    WITH readings AS (
        SELECT *, sum(is_good::INT) OVER (
            PARTITION BY user_id ORDER BY create_date, is_exception ROWS UNBOUNDED PRECEDING
        ) - is_good::INT AS stretch
        FROM {DATED} WHERE is_exception OR is_good
    )
    SELECT user_id, min(create_date) AS started_at,
           max(create_date) FILTER (is_exception) AS ended_at,
           count(*) FILTER (is_exception) AS exceptions,
           min(create_date) FILTER (is_good) AS recovered_at
    FROM readings GROUP BY user_id, stretch HAVING exceptions > 0
"""

ODOMETER_JUMPS = f"""
    WITH steps AS (
        SELECT user_id, create_date, physical_odometer_km,
               lag(create_date) OVER timeline AS previous_at,
               lag(physical_odometer_km) OVER timeline AS previous_km
        FROM {DATED} WHERE is_good
        WINDOW timeline AS (PARTITION BY user_id ORDER BY create_date, physical_odometer_km)
    )
    SELECT *, if(physical_odometer_km < previous_km, 'rollback', 'leap') AS kind FROM steps
    WHERE physical_odometer_km - previous_km
        NOT BETWEEN 0 AND 10 + 200 * ((epoch_us(create_date) - epoch_us(previous_at)) / 3.6e9)
"""

ODOMETER_REPAIR = f"""
    WITH good AS (
        SELECT user_id, epoch_us(create_date) AS moment, max(physical_odometer_km) AS km
        FROM {DATED} WHERE is_good GROUP BY ALL
    ), bad AS (
        SELECT *, epoch_us(create_date) AS moment FROM {DATED} WHERE is_exception
    )
    SELECT bad.user_id, create_date, physical_odometer_km,
           coalesce(b.km + (a.km - b.km) * ((bad.moment - b.moment) / (a.moment - b.moment)),
                    b.km, a.km) AS repaired_km,
           if(b.km IS NULL, if(a.km IS NULL, 'none', 'after'),
              if(a.km IS NULL, 'before', 'both')) AS basis
    FROM bad
    ASOF LEFT JOIN good b ON b.user_id = bad.user_id AND b.moment <= bad.moment
    ASOF LEFT JOIN good a ON a.user_id = bad.user_id AND a.moment > bad.moment
"""

DAILY_DISTANCE_COMPARISON = f"""
    WITH days AS (
        SELECT user_id, log_date, count(*) AS readings,
               list_sort(list({{t: create_date, km: physical_odometer_km, app: odometer_km}})) s
        FROM {DATED} WHERE is_good AND isfinite(odometer_km) AND odometer_km > 0 GROUP BY ALL
    )
    SELECT user_id, log_date, readings, s[-1].km - s[1].km AS physical_km,
           s[-1].app - s[1].app AS app_km,
           abs(physical_km - app_km) > 1 + 0.05 * abs(physical_km) AS disagrees
    FROM days
"""

# Max-min formula for isotonic regression: the fitted value for day i is the maximum over starts
# s <= i of the minimum over ends e >= i of the weighted mean of days s through e.
ODOMETER_MONOTONE_FIT = f"""
    WITH days AS (
        SELECT user_id, log_date, count(*) AS readings, median(physical_odometer_km) AS median_km
        FROM {DATED} WHERE is_good GROUP BY ALL
    ), stretches AS (
        SELECT d.*, s.log_date AS first_day,
               sum(d.readings * d.median_km) OVER so_far / sum(d.readings) OVER so_far AS mean_km
        FROM days s JOIN days d ON d.user_id = s.user_id AND d.log_date >= s.log_date
        WINDOW so_far AS (PARTITION BY d.user_id, s.log_date ORDER BY d.log_date)
    ), lowest AS (
        SELECT *, min(mean_km) OVER (PARTITION BY user_id, first_day ORDER BY log_date DESC) AS km
        FROM stretches
    )
    SELECT user_id, log_date, readings, median_km, max(km) AS fitted_km FROM lowest GROUP BY ALL
"""

FAULT_EPISODES = f"""
    WITH marks AS (
        SELECT user_id, event_type AS fault, create_date, false AS is_clear FROM {RAISES}
        UNION ALL
        SELECT user_id, event_type[:-6], create_date, true FROM {CLEARS}
    ), numbered AS (
        SELECT *, sum(is_clear::INT) OVER (
            PARTITION BY user_id, fault ORDER BY create_date, is_clear ROWS UNBOUNDED PRECEDING
        ) - is_clear::INT AS episode
        FROM marks
    )
    SELECT user_id, fault, min(create_date) AS opened_at,
           min(create_date) FILTER (is_clear) AS cleared_at,
           count(*) FILTER (NOT is_clear) AS raises
    FROM numbered GROUP BY user_id, fault, episode HAVING raises > 0
"""

UNEXPLAINED_EXCEPTIONS = f"""
    WITH covers AS (
        SELECT r.user_id, r.create_date AS since, coalesce(c.create_date, 'infinity') AS through
        FROM (SELECT *, event_type || 'Clear' AS clearing_type FROM {RAISES}) r
        ASOF LEFT JOIN {CLEARS} c
          ON c.user_id = r.user_id AND c.event_type = clearing_type
         AND c.create_date >= r.create_date
    ), judged AS (
        SELECT user_id, EXISTS (
            FROM covers c WHERE c.user_id = l.user_id AND create_date BETWEEN since AND through
        ) AS is_covered
        FROM {DATED} l WHERE is_exception
    )
    SELECT user_id, count(*) AS exceptions, count(*) FILTER (is_covered) AS explained,
           count(*) FILTER (NOT is_covered) AS unexplained
    FROM judged GROUP BY ALL
"""
