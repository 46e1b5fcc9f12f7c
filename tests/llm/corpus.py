"""Helpers for building small synthetic test corpora."""

import re
from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea",
    "de": "sch ung ein ich keit ber ge zu ä ü ö tz pf ie au ß",
    "ru": "ст но то на ен ов ни ра во ко ль ый ся ш ж ч",
}

# Null, blank, Unicode and oversized inputs that operators may encounter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12345 67 ... !!!",
    "nul\0byte\0 and\u00a0no\u2003break \x1c\x85 here",
    "İSTANBUL ǅ ß 😀😀 你好世界 e\u0301",
    "w" * 300_000,
    "again and " * 150_000,
]


class TextGenerator:
    """Generates synthetic text with Zipf-distributed word frequencies, as in natural language."""

    def __init__(self, seed: int, language: str = "en"):
        self.random = Random(seed)
        syllables = SYLLABLES[language].split()
        spellings = (
            parts for length in (1, 2, 3) for parts in product(syllables, repeat=length)
        )
        self.vocabulary = list(map("".join, spellings))
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with nulls."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column whose name needs quoting, plus columns that collide with operator internals."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("a.b c", "_fields", *names)}
    )


def preserves_conflicting_columns(df: DataFrame, *names: str) -> bool:
    arrow_table = df.toArrow()
    return all(
        set(arrow_table[name].to_pylist()) == {"mine"}
        for name in ("a.b c", "_fields", *names)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
