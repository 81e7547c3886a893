"""Finding, merging and replacing spans of text with built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.tables import stage_lookup_table, deduplicate_by_id

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Rule:
    """A kind of span: the leftmost, non-overlapping matches of a Java regular expression.

    The pattern must not match the empty string. A match that ``accepts`` turns down is dropped,
    and no shorter match is tried in its place.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def ascii_lower(text: Column | str) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_spans(
    texts: DataFrame, rules: Sequence[Rule], only_if: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per match: ``doc_id``, ``kind``, ``value`` and where it lies.

    ``start`` and ``stop`` count code points from 0, ``byte_start`` and ``byte_stop`` UTF-8 bytes;
    stops are exclusive. ``only_if`` holds, by kind, a test that a row must pass to be searched.
    """
    searches, is_accepted = [], F.lit(True)
    for rule in rules:
        has_match = (only_if or {}).get(rule.kind, F.lit(True)) & F.col("text").rlike(
            rule.pattern
        )
        pieces = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("value"),
        )
        searches.append(F.struct(F.lit(rule.kind), F.when(has_match, pieces)))
        if rule.accepts:
            is_accepted &= (F.col("kind") != rule.kind) | rule.accepts(F.col("value"))

    # A match ends where the lengths of all gaps and matches so far add up to.
    so_far = "OVER (PARTITION BY doc_id, kind ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    return (
        texts.select("doc_id", F.inline(F.array(*searches)).alias("kind", "pieces"))
        .select("doc_id", "kind", F.posexplode("pieces"))
        .filter("col.value IS NOT NULL")
        .selectExpr(
            *("doc_id", "kind", "pos", "col.value"),
            "length(col.gap) + length(col.value) AS characters",
            "octet_length(col.gap) + octet_length(col.value) AS bytes",
        )
        .selectExpr(
            "*",
            f"sum(characters) {so_far} AS stop",
            f"sum(bytes) {so_far} AS byte_stop",
        )
        .filter(is_accepted)
        .selectExpr(
            *("doc_id", "kind", "value", "stop - length(value) AS start", "stop"),
            *("byte_stop - octet_length(value) AS byte_start", "byte_stop"),
        )
    )


def collect_document_spans(
    texts: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Each ``doc_id`` of ``texts`` with its ``spans``, by start and then in the order of ``kinds``.

    ``spans`` are rows of ``find_spans`` with a ``replacement``. Their values are not passed on.
    """
    rank = F.array_position(F.lit(list(kinds)), F.col("kind")).alias("rank")
    span = F.struct(
        "kind", "start", "stop", "byte_start", "byte_stop", "replacement"
    ).alias("span")
    ordered = F.sort_array(F.collect_list(F.struct("start", rank, span)))
    found = spans.groupBy("doc_id").agg(ordered["span"].alias("spans"))
    joined = texts.select("doc_id").join(found, "doc_id", "left")
    return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents with each of their ``spans`` in ``findings`` replaced.

    Overlapping spans are replaced from the left, and one that lies within another disappears in
    it. A changed text's ``n_chars``, if there is such a column, is counted again. Everything else
    stays as it is, null texts included.
    """
    reached = f"max(byte_stop) OVER (PARTITION BY doc_id ORDER BY start, -stop, kind {_PRECEDING_ROWS_FRAME})"
    edit = (
        "struct(greatest(byte_start, reached) AS start, byte_stop AS stop, replacement)"
    )
    edits = stage_lookup_table(
        findings.selectExpr("doc_id", "inline(spans)")
        .selectExpr("*", f"coalesce({reached}, 0) AS reached")
        .filter("byte_stop > reached")
        .groupBy("doc_id")
        .agg(F.expr(f"sort_array(collect_list({edit})) AS edits"))
    )
    edited = replace_byte_ranges(
        F.col("data"), F.col("edits"), lambda edit: edit["replacement"]
    )
    changed = {"text": F.col("edited"), "n_chars": F.length("edited")}
    own = {name: F.col("row")[name] for name in documents.columns}
    return (
        deduplicate_by_id(documents, "doc_id", "text")
        .selectExpr("doc_id", "struct(*) AS row")
        .join(edits, "doc_id", "left")
        .withColumn("data", F.col("row.text").cast("binary"))
        .withColumn("edited", F.when(F.isnotnull("edits"), edited))
        .select(
            *(
                (F.coalesce(changed[name], value) if name in changed else value).alias(
                    name
                )
                for name, value in own.items()
            )
        )
    )


def replace_byte_ranges(
    data: Column, edits: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The bytes ``data`` as a string, with sorted, disjoint ``start`` to ``stop`` ranges replaced.

    Cutting bytes takes constant time, whereas cutting a string walks it from its beginning.
    """

    def kept_before(index: Column, stop: Column) -> Column:
        start = F.coalesce(F.get(edits, index - 1)["stop"], F.lit(0))
        return F.substring(data, start + 1, stop - start).cast("string")

    heads = F.transform(
        edits, lambda e, i: F.concat(kept_before(i, e["start"]), replacement(e))
    )
    return F.concat(F.array_join(heads, ""), kept_before(F.size(edits), F.length(data)))


def compute_covered_ranges(spans: DataFrame, weight: str = "1") -> DataFrame:
    """Per ``doc_id``, the maximal ranges from ``start`` to ``stop`` that ``spans`` cover.

    A place is covered if the ``weight`` of the spans over it adds up to more than 0, so a span of
    weight -1 cuts a hole into one of weight 1.
    """
    in_order = "OVER (PARTITION BY doc_id ORDER BY place)"
    return (
        spans.selectExpr("doc_id", "start", "stop", f"{weight} AS weight")
        .repartition("doc_id")
        .selectExpr("doc_id", "stack(2, start, weight, stop, -weight) AS (place, step)")
        .groupBy("doc_id", "place")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .selectExpr("*", f"sum(step) {in_order} AS depth")
        .filter("(depth > 0) != (depth - step > 0)")
        .selectExpr(
            "doc_id", "depth", "place AS start", f"lead(place) {in_order} AS stop"
        )
        .filter("depth > 0")
        .drop("depth")
    )


def collect_document_ranges(ranges: DataFrame, name: str) -> DataFrame:
    """Each ``doc_id`` of ``ranges`` with its ``start`` and ``stop`` pairs as the array ``name``."""
    listed = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return ranges.groupBy("doc_id").agg(listed.alias(name))
