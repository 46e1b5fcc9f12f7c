"""The nightly job: extract, validate, snapshot, and publish the trailing and daily reports."""

from datetime import date
from functools import partial

from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.functions.periods import Period
from odowatch.jobs import snapshots
from odowatch.jobs.publishing import (
    NIGHTLY_REPORTS,
    PublishedReport,
    ReportKind,
    get_delivery_paths,
    publish_report,
)
from odowatch.jobs.validation import require_unique_ids
from odowatch.plans.logs import flag_logs
from odowatch.plans.profiles import build_profiles
from odowatch.session import run_concurrently
from odowatch.sources.tables import Source


def run_nightly(
    source: Source,
    run_date: date,
    output_dir: str,
    rule: ExceptionRule = STANDARD_RULE,
    kinds: tuple[ReportKind, ...] = NIGHTLY_REPORTS,
) -> list[PublishedReport]:
    """Write the three snapshots and the reports for ``run_date`` to ``output_dir``.

    The source is read once, so snapshots and reports are consistent even while logs keep arriving.
    ``output_dir`` is left untouched if a user or account ID is null or duplicated. Rerunning a date
    overwrites the snapshots and that date's reports; reports for other dates are unchanged.
    """
    spark = source.spark
    period = Period.spanning(kind.period(run_date) for kind in kinds)
    users, accounts, history = run_concurrently(
        spark,
        lambda: snapshots.extract_snapshot(source.users(), snapshots.USERS),
        lambda: snapshots.extract_snapshot(source.accounts(), snapshots.ACCOUNTS),
        lambda: snapshots.extract_snapshot(source.history(period), snapshots.HISTORY),
    )
    run_concurrently(
        spark,
        partial(require_unique_ids, users, "users"),
        partial(require_unique_ids, accounts, "accounts"),
    )

    logs = flag_logs(history, rule)
    profiles = build_profiles(users, accounts)
    results = run_concurrently(
        spark,
        *(
            partial(publish_report, kind, logs, profiles, run_date, output_dir)
            for kind in kinds
        ),
        partial(snapshots.save_snapshot, users, snapshots.USERS, output_dir),
        partial(snapshots.save_snapshot, accounts, snapshots.ACCOUNTS, output_dir),
        partial(snapshots.save_snapshot, history, snapshots.HISTORY, output_dir),
    )
    get_delivery_paths(spark, run_date, output_dir, kinds)
    return results[: len(kinds)]
