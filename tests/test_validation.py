"""Tests for source table key and schema validation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from odowatch.jobs.queries import source_validation
from odowatch.sources.tables import SchemaMismatchError
from tests import fleet
from tests.support import (
    SQL_STATEMENTS,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_invalid_keys_are_counted_without_join_fanout(spark, tmp_path):
    users = [*fleet.USERS, fleet.USERS[0], (None, "No", "Id", "", 10)]
    accounts = [*fleet.ACCOUNTS, (10, ""), (10, " "), (None, "No id")]
    data_dir = write_tables(
        tmp_path, history=fleet.HISTORY, users=users, accounts=accounts
    )
    actual = source_validation(spark, data_dir)
    assert_tables_equal(actual, run_sql(SQL_STATEMENTS["source_validation"], data_dir))
    expected_subset = {
        ("bad_user_id", 7, 3),
        ("bad_account_id", 6, 4),
        ("unknown_user", 16, 1),
    }
    assert expected_subset <= set(collect_sorted_rows(actual))


@pytest.mark.parametrize(
    "columns",
    [
        {"id": ["10"], "name": ["Acme"]},
        {"id": [10]},
        {"id": [10], "name": ["Acme"], "plan": [1]},
    ],
    ids=["other type", "missing column", "extra column"],
)
def test_mismatched_schema_is_rejected(spark, tmp_path, columns):
    data_dir = write_tables(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "fleet_accounts.parquet/first.parquet")
    with pytest.raises(SchemaMismatchError, match="fleet_accounts"):
        source_validation(spark, data_dir)
