"""String expressions for drug keys, call reasons and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsignal.functions import ColumnOrName

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_FREE_TEXT_MARKER = "other:"
_ORDER_KEY_PREFIX_LENGTH = 8


def extract_drug_name(order_key: ColumnOrName) -> Column:
    """Extract the drug from an order's catalog key by removing the vocabulary prefix."""
    return F.substr(order_key, F.lit(_ORDER_KEY_PREFIX_LENGTH + 1))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    return F.contains(F.lower(text), F.lower(F.lit(substring)))


def transition_label(from_col: ColumnOrName, to_col: ColumnOrName) -> Column:
    return F.concat(F.lit("from:["), from_col, F.lit("] to:["), to_col, F.lit("]"))


def concat_sorted_texts(strings: ColumnOrName) -> Column:
    """Join an array of strings in code point order, or return null if the array is empty."""
    return F.when(F.size(strings) > 0, F.array_join(F.sort_array(strings), " | "))


def tokenize_reasons(text: ColumnOrName) -> Column:
    """Split a call form's text into an array of individual reasons.

    A form lists the selected reasons separated by commas and may end in ``Other:`` and free text.
    The free text is kept as a single reason, truncated at a second ``Other:``.
    """
    parts = F.split(F.lower(text), _FREE_TEXT_MARKER)
    selected_reasons = F.transform(F.split(_unquote(F.get(parts, 0)), ","), _strip)
    free_text = F.get(parts, 1)
    other_reason = F.when(
        free_text != "", F.concat(F.lit(f"{_FREE_TEXT_MARKER} "), _unquote(free_text))
    )
    return F.filter(
        F.array_append(selected_reasons, other_reason), lambda reason: reason != ""
    )


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(_ASCII_WHITE_SPACE))


def _unquote(text: Column) -> Column:
    return F.btrim(_strip(text), F.lit('"'))
