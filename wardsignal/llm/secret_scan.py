"""Scan documents for credentials using a trigram index and only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query, which is evaluated as intersections and
unions of posting lists. The regex then runs only on the candidate documents. A rule with no
required trigrams falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.spans import Rule, ascii_lower, find_spans, collect_document_spans
from wardsignal.llm.tables import (
    get_document_texts,
    keeps_only_result,
    stage_lookup_table,
)
from wardsignal.llm.trigram_query import MATCH_ALL, Query, build_trigram_query

MASK = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,32}-----",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[0-9]{8,}-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
RULES = GENERIC_RULES + FORMAT_RULES

# Posting lists are stored as bitmaps, one per block of 64 consecutive ids.
_BLOCK_SQL = "shiftright(doc_id, 6) AS block"
_BIT_MASK_SQL = "shiftleft(1L, int(doc_id & 63))"


@keeps_only_result
def find_secrets(
    documents: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the ``spans`` matching ``rules`` per ``doc_id``, for masking with ``spans.redact``.

    ``index`` is the persisted output of ``build_trigram_index`` for the same documents. If omitted,
    the posting lists the rules need are built on the fly. Spans of different kinds may overlap.
    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    maximum text.
    """
    texts_df = scan_df = get_document_texts(documents)
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) != len(rules):
        raise ValueError("each rule needs a kind of its own")
    queries = {kind: query for kind, query in queries.items() if query != MATCH_ALL}
    if queries:
        blocks_df = find_candidate_blocks(
            _index_texts(texts_df) if index is None else index, queries
        )
        scan_df = texts_df.selectExpr("*", _BLOCK_SQL).join(
            stage_lookup_table(blocks_df), "block", "left"
        )
    is_candidate = {
        kind: F.coalesce(F.col("passing")[kind], F.lit(0)).bitwiseAND(
            F.expr(_BIT_MASK_SQL)
        )
        != 0
        for kind in queries
    }
    spans_df = find_spans(scan_df, rules, is_candidate).withColumn(
        "replacement", F.lit(MASK)
    )
    return collect_document_spans(texts_df, spans_df, [rule.kind for rule in rules])


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index with a ``holders`` bitmap per 3-byte ``trigram`` and id ``block``.

    ASCII letters are lowercased. Persist the index to test new rules without a full text scan.
    """
    index = _index_texts(get_document_texts(documents))
    return index.filter("octet_length(trigram) = 3 AND is_valid_utf8(trigram)")


def find_candidate_blocks(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each candidate ``block`` with a ``passing`` struct of id bitmaps, one per query."""
    # Spark pushes this filter down to the scan, so an on-the-fly index is only partially built.
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    bitmaps = {
        name: _query_bitmap(query, F.col("lists")) for name, query in queries.items()
    }
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.expr("map_from_entries(collect_list(struct(trigram, holders))) AS lists")
        )
        .filter(reduce(lambda a, b: a.bitwiseOR(b), bitmaps.values()) != 0)
        .select(
            "block",
            F.struct(*(b.alias(name) for name, b in bitmaps.items())).alias("passing"),
        )
    )


def _index_texts(texts_df: DataFrame) -> DataFrame:
    return (
        texts_df.select("doc_id", ascii_lower("text").cast("binary").alias("data"))
        .selectExpr("*", "explode(sequence(1, greatest(length(data) - 2, 1))) AS at")
        .selectExpr("doc_id", "string(substring(data, at, 3)) AS trigram")
        .groupBy("trigram", F.expr(_BLOCK_SQL))
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS holders"))
    )


def _query_bitmap(query: Query | str, posting_lists: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at(posting_lists, F.lit(query)), F.lit(0))
    bitmaps = [_query_bitmap(subquery, posting_lists) for subquery in query.parts]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b), bitmaps
    )
