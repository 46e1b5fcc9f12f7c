"""Spark settings that make small corpora exercise the large-data code paths."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from odowatch.llm.columns import BROADCAST_BYTES_SETTING
from tests.support import LARGE_DATA_CONF, session_settings


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    with session_settings(
        spark, {**LARGE_DATA_CONF, **small_batch_conf, BROADCAST_BYTES_SETTING: "-1"}
    ):
        yield
