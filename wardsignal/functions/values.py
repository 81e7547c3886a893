"""Column expressions for numeric values, indicators and risk scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsignal.functions import ColumnOrName, as_column
from wardsignal.functions.sql_text import text_sql

# An optional sign and ASCII digits with at most one decimal point, possibly padded with spaces.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *+\z"

MILLION = 1e6


def to_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Other formats return null, even castable ``1e2``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_millionths(value: ColumnOrName) -> Column:
    """Scale a value to millionths, the unit used to sum readings.

    A charted decimal is a whole number of millionths, and doubles add whole numbers exactly, so
    means do not depend on row order. Higher-precision or larger values are scaled without rounding,
    whereas a decimal type would truncate them or overflow.
    """
    value = as_column(value)
    scaled = value * MILLION
    rounded = F.rint(scaled)
    return F.when(rounded / MILLION == value, rounded).otherwise(scaled)


def mean_from_millionths(total: ColumnOrName, count: ColumnOrName) -> Column:
    return F.try_divide(total, as_column(count) * MILLION)


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the mean of the non-null values, independent of row order."""
    return mean_from_millionths(F.sum(to_millionths(value)), F.count(value))


def round_decimal(value: ColumnOrName, scale: int) -> Column:
    """Round half away from zero, even when 36.85 is represented as 36.849999999999994."""
    return F.round(F.round(value, 10), scale)


def null_as_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return F.coalesce(condition, F.lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return null_as_false(condition).cast("int")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def map_code_to_name(column: str, codes_by_name: Mapping[str, str]) -> Column:
    """Map the column's code to its name in ``codes_by_name``, or to null if there is no match."""
    cases = (
        f"WHEN {text_sql(code)} THEN {text_sql(name)}"
        for name, code in codes_by_name.items()
    )
    return F.expr(f"CASE {column} {' '.join(cases)} END")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true for the row."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def seeded_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values.

    Unlike ``rand``, the result is deterministic across task retries and repartitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(16**13)


def predicted_label(probability: ColumnOrName) -> Column:
    return (as_column(probability) > 0.5).cast("int")


def risk_score(probability: ColumnOrName) -> Column:
    """Scale a probability to an integer score from 0 to 10, rounding half up."""
    return F.round(as_column(probability) * 10).cast("int")
