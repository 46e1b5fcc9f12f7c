"""Identity resolution for deleted users and duplicate registrations."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.counts import log_counts
from odowatch.operators.components import connected_components
from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import filter_with_user


def trace_unknown_users(
    logs: DataFrame, users: DataFrame, user_extracts: DataFrame
) -> DataFrame:
    """Return user ids found in ``logs`` but not in ``users``, with their latest snapshot values."""
    unknown_users = (
        filter_with_user(logs)
        .groupBy("user_id")
        .agg(*log_counts(), F.max("create_date").alias("last_log_at"))
        .join(users.select(F.col("id").alias("user_id")), "user_id", "anti")
    )
    snapshots = user_extracts.select(
        F.col("id").alias("user_id"), "extract_date", "email", "account_id"
    )
    group_cols = ("user_id", "logs", "exceptions", "last_log_at")
    return (
        unknown_users.join(snapshots.distinct(), "user_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.max("extract_date").alias("last_seen"),
            F.max_by("email", "extract_date").alias("email"),
            F.max_by("account_id", "extract_date").alias("account_id"),
        )
    )


def group_duplicates(users: DataFrame) -> DataFrame:
    """Group users that match transitively on email, or on name and account.

    Users with the same match key are linked only to the smallest user id rather than pairwise, so
    even a very common email produces just one edge per user.
    """
    email, first_name, last_name = (
        _normalize_text(c) for c in ("email", "first_name", "last_name")
    )
    # The length prefix disambiguates the boundary between the names. Any null makes the key null.
    name_key = F.concat(
        "account_id",
        F.lit(" "),
        F.length(first_name),
        F.lit(" "),
        first_name,
        last_name,
    )
    match_keys = users.select(
        F.col("id").alias("node"),
        F.posexplode(F.array(email, name_key)).alias("kind", "trait"),
    ).filter(F.isnotnull("trait"))
    duplicate_keys = (
        match_keys.groupBy("kind", "trait")
        .agg(F.min("node").alias("peer"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = join_lookup(match_keys, duplicate_keys, ["kind", "trait"], "inner").select(
        "node", "peer"
    )

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_lookup(components, groups, ["component"])
    return users.join(members, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("user_id"),
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces, lowercase ASCII letters and convert empty strings to null."""
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )
