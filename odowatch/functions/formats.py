"""Number formatting for reports and snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from odowatch.functions.flags import PLACEHOLDER


def percent(count: Column, total: Column) -> Column:
    """Format ``count / total`` like ``33.3%``, or return the placeholder if ``total`` is 0.

    Uses integer arithmetic for exact half-up rounding.
    """
    per_mille = F.call_function("div", 2000 * count + total, 2 * total)
    whole = F.call_function("div", per_mille, F.lit(10))
    tenths = per_mille % 10
    formatted = F.concat(
        whole.cast("string"), F.lit("."), tenths.cast("string"), F.lit("%")
    )
    return F.when(total == 0, PLACEHOLDER).otherwise(formatted)


def format_reading(km: Column) -> Column:
    """Format a reading at full precision, returning null for NaN.

    Spark uses scientific notation from 1e7 upward, which snapshot importers treat as corrupt
    data. Magnitudes that a decimal can represent exactly are written in fixed-point notation.
    """
    magnitude = F.abs(km)
    is_scientific = magnitude.between(1e-4, 1e-3) | magnitude.between(1e7, 1e17)
    fixed_point = F.regexp_replace(
        km.cast("decimal(38,20)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.when(is_scientific, fixed_point).when(~F.isnan(km), km.cast("string"))
