"""Join and lookup helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter sets three bits of one 64-bit word per key. Once it reaches its maximum size,
# additional keys only raise the false positive rate.
_KEYS_PER_WORD = 4
_MOST_WORDS = 1_000_000


def apply_bloom_filter(
    rows: DataFrame, keys: Sequence[str], lookup_keys: DataFrame
) -> DataFrame:
    """Keep rows whose ``keys`` (SQL expressions) are in ``lookup_keys``, plus some false positives.

    Use this before an exact join to keep unmatched rows out of its shuffle. The filter is always
    small enough to broadcast, unlike ``lookup_keys``, which is read twice. Null matches null.
    """
    if [dtype for _, dtype in rows.selectExpr(*keys).dtypes] != [
        dtype for _, dtype in lookup_keys.dtypes
    ]:
        return rows  # Equal values of different types hash differently.
    num_words = min(lookup_keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def build_hash_exprs(columns: Sequence[str]) -> tuple[str, str]:
        digest = f"xxhash64({', '.join(columns)})"
        bits = (
            f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return f"pmod(shiftright({digest}, 18), {num_words:d})", f"({' | '.join(bits)})"

    key_masks = lookup_keys.selectExpr(*build_hash_exprs(lookup_keys.columns)).toDF(
        "_word", "_bits"
    )
    bloom_filter = key_masks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    word_index, bitmask = build_hash_exprs(keys)
    might_contain = F.expr(f"_word = {word_index} AND ({bitmask} & ~_bits) = 0")
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a derived lookup table whose first column is a stay or window id.

    AQE only splits a skewed join partition if both sides come directly from a shuffle, and a table
    that was just grouped by stay would skip its shuffle. Recomputing the id forces one. Spark
    still decides from the table's size whether to broadcast it instead.
    """
    id_column = lookup.columns[0]
    return rows.join(
        lookup.withColumn(id_column, F.expr(f"concat({id_column}, '')")), on, how
    )


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``by`` columns using null-safe equality."""
    renamed = lookup.withColumnsRenamed({key: f"_group_{key}" for key in by})
    conditions = [rows[key].eqNullSafe(renamed[f"_group_{key}"]) for key in by]
    return rows.join(renamed, conditions, how).drop(*(f"_group_{key}" for key in by))


def decode(
    rows: DataFrame,
    code_value: DataFrame,
    output_names: Mapping[str, str],
    text: str = "description",
) -> DataFrame:
    """Look up ``text`` in ``code_value`` for each coded column. Unknown codes yield null.

    ``output_names`` maps each coded column to its output column. If the lookup table is small,
    Spark broadcasts it once for all columns, which avoids shuffling the rows.
    """
    lookup = code_value.selectExpr("code_value AS _code", f"{text} AS _text")
    for column, name in output_names.items():
        renamed = lookup.toDF(f"_code_{name}", name)
        rows = rows.join(renamed, F.expr(f"{column} = _code_{name}"), "left")
    return rows.drop(*(f"_code_{name}" for name in output_names.values()))


def decode_wide(
    rows: DataFrame,
    code_value: DataFrame,
    prefixes: Mapping[str, str],
    fields: Sequence[str],
) -> DataFrame:
    """Like ``decode``, for dozens of coded columns: add ``<prefix>_<field>`` for all ``fields``.

    Each row is packed into three columns for the joins. Otherwise every join would copy all input
    and previously decoded columns, generating code too large for the JVM to compile.
    """
    lookup = code_value.select("code_value", F.struct(*fields)).toDF("code", "entry")
    packed = rows.select(F.struct("*"), F.array(*prefixes), F.array()).toDF(
        "row", "codes", "entries"
    )
    for i in range(len(prefixes)):
        joined = packed.join(lookup, F.expr(f"codes[{i}] = code"), "left")
        packed = joined.selectExpr(
            "row", "codes", "concat(entries, array(entry)) AS entries"
        )
    indexed_prefixes = list(enumerate(prefixes.values()))
    output_exprs = (
        f"entries[{i}].{field} AS {prefix}_{field}"
        for field in fields
        for i, prefix in indexed_prefixes
    )
    return packed.selectExpr("row.*", *output_exprs)


def filter_known_codes(
    rows: DataFrame, key: str, code_value: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``columns`` all hold codes found in ``code_value``. Null counts as unknown.

    The columns are unpivoted so that one join checks them all. Rows with the same ``key`` are
    assumed to be duplicates.
    """
    codes = rows.select(key, F.explode(F.array(*columns)).alias("code_value"))
    invalid_keys = (
        codes.join(code_value, "code_value", "left_anti").select(key).distinct()
    )
    return rows.join(invalid_keys, key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates. Raise an error if their columns differ."""
    return reduce(DataFrame.unionByName, dfs)
