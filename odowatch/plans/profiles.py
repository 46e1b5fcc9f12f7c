"""User profiles, contact details and account memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.functions.flags import PLACEHOLDER

CONTACT_COLUMNS = ("email", "account_name", "first_name", "last_name")


def build_profiles(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join users to accounts to add each user's account name.

    Unmatched users get the placeholder name; ``has_account`` distinguishes this from an account
    that actually has that name. A matched account's name is preserved, even if null.
    """
    account_names = accounts.select(
        F.col("id").alias("account_id"), "name", F.lit(True).alias("matched")
    )
    has_account = F.isnotnull("matched")
    return users.join(account_names, "account_id", "left").select(
        F.col("id").alias("user_id"),
        "email",
        "first_name",
        "last_name",
        "account_id",
        F.when(has_account, F.col("name")).otherwise(PLACEHOLDER).alias("account_name"),
        has_account.alias("has_account"),
    )


def with_contacts(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add contact details by ``user_id``. They are null for users without a matching profile."""
    contacts = profiles.select("user_id", *CONTACT_COLUMNS)
    return df.join(contacts, "user_id", "left").select(*df.columns, *CONTACT_COLUMNS)


def get_account_memberships(users: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``user_id``, ``account_id`` and ``extra_cols`` for users with a non-null account ID."""
    members = users.filter(F.isnotnull("account_id"))
    return members.select(F.col("id").alias("user_id"), "account_id", *extra_cols)
