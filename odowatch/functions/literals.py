"""Small lookup tables inlined in the query plan as literals to avoid a join."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal from one JSON string, avoiding `F.lit`'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def look_up_day(date_map: Mapping[date, date], day: Column) -> Column:
    """Look up ``day`` in ``date_map``, returning null if the key is missing."""
    entries = ", ".join(
        f"DATE '{key}', DATE '{value}'" for key, value in date_map.items()
    )
    return F.expr(f"CAST(map({entries}) AS MAP<DATE, DATE>)")[day]
