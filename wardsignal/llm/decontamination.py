"""Benchmark passages in documents, by a prefix-filtered set join in built-in functions only.

A window of a benchmark item is a set of word shingles, each at its offset. If a document must hold
k of its m shingles, it must hold one of any m - k + 1 of them. So the shingles are ordered by how
rare they are in the corpus, and only that prefix is joined with the documents. Each pair that is
found fixes where the window would start. It is dropped if the document is too short or the window
would reach past either end, and is otherwise verified shingle by shingle, on the words themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsignal.llm.spans import (
    ascii_lower,
    compute_covered_ranges,
    collect_document_ranges,
)
from wardsignal.llm.tables import get_document_texts, keeps_only_result, materialize

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# The Bloom filter of the benchmark's shingles has at most this many rows of 64 bits.
_FILTER_ROWS = 2**20


@keeps_only_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    percent: int = 100,
) -> DataFrame:
    """Finds where documents hold ``window_words`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and of other than ASCII characters, with A to Z in
    lower case. An item of fewer words is one window, and one without words is ignored. A window
    occurs where at least ``percent`` of its shingles stand in place: at 100, word for word.

    Returns per ``doc_id``: ``n_words``; ``hits``, the maximal word ranges from ``start`` to
    ``stop`` that occurrences cover; ``n_hit``, the words in them; and the sorted ``item_ids``.

    A null text has no words. Documents without an id are left out, and a repeated id counts once,
    with its greatest text. Every item is searched for, but a null ``item_id`` is not listed.
    """
    if not 1 <= shingle_words <= window_words or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be from 1 to window_words, and percent from 1 to 100"
        )
    item_windows = materialize(_extract_item_windows(benchmark, window_words))
    shingles = materialize(_extract_window_shingles(item_windows, shingle_words))
    places = materialize(
        _find_candidate_positions(get_document_texts(documents), shingles)
    )
    found = places.filter("shingle IS NOT NULL")

    prefixes = materialize(_select_prefix_shingles(shingles, found, percent))
    occurrences = materialize(
        _verify_occurrences(found, prefixes, window_words - shingle_words)
    )
    items = (
        occurrences.select("doc_id", "passage")
        .distinct()
        .join(item_windows, "passage")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        places.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(
            collect_document_ranges(compute_covered_ranges(occurrences), "hits"),
            "doc_id",
            "left",
        )
        .join(items, "doc_id", "left")
        .selectExpr(
            *("doc_id", "n_words", "coalesce(hits, array()) AS hits"),
            "coalesce(aggregate(hits, 0L, (n, hit) -> n + hit.stop - hit.start), 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each item's distinct windows; ``passage`` is a window's words with spaces between them."""
    return (
        benchmark.select("item_id", _words(F.col("text").cast("string")))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS at",
        )
        .selectExpr(
            "item_id",
            f"array_join(slice(words, at + 1, {window_words}), ' ') AS passage",
        )
        .distinct()
    )


def _extract_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    return (
        item_windows.select("passage")
        .distinct()
        .selectExpr("passage", "split(passage, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {shingle_words}) AS width",
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS shift")
        .withColumn(
            "shingle", F.expr("array_join(slice(words, shift + 1, width), ' ')")
        )
        .drop("words")
    )


def _find_candidate_positions(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Each ``pos`` at which a document may hold a ``shingle`` of the benchmark, in one scan.

    Every document also gets a row for its ``n_words``, whose ``shingle`` may be null. Shingles are
    tested against a Bloom filter of fixed size, so a larger benchmark only lets more of them pass.
    """
    row = F.expr(f"pmod(xxhash64(shingle), {_FILTER_ROWS}) AS filter_row")
    bits = F.expr(
        "shiftleft(1L, int(shiftrightunsigned(xxhash64(shingle), 58)))"
        " | shiftleft(1L, int(shiftrightunsigned(xxhash64(shingle), 52) & 63))"
    )
    bloom_filter = F.broadcast(shingles.groupBy(row).agg(F.bit_or(bits).alias("bits")))
    is_likely = F.col("bits").bitwiseAND(bits) == bits
    widths = [width for (width,) in shingles.select("width").distinct().collect()]
    return (
        texts.select("doc_id", _words(F.col("text")))
        .select("*", F.posexplode_outer("words"))
        .select(
            "doc_id",
            F.expr("bigint(size(words)) AS n_words"),
            "pos",
            _explode_shingles(widths),
        )
        .select("*", row)
        .join(bloom_filter, "filter_row", "left")
        .filter(is_likely | F.expr("coalesce(pos, 0) = 0"))
        .select(
            "doc_id",
            "n_words",
            "pos",
            F.when(is_likely, F.col("shingle")).alias("shingle"),
        )
    )


def _explode_shingles(widths: Sequence[int]) -> Column:
    """A row for each width's shingle at ``pos``; it is null if the words run out."""
    shingles = [
        F.expr(" || ' ' || ".join(f"get(words, pos + {step})" for step in range(width)))
        for width in widths or [1]
    ]
    return F.explode_outer(F.array(*shingles)).alias("shingle")


def _select_prefix_shingles(
    shingles: DataFrame, found: DataFrame, percent: int
) -> DataFrame:
    """One row for each of a window's rarest shingles, beside all of its ``members``."""
    frequencies = found.groupBy("shingle").agg(F.count("*").alias("frequency"))
    member = F.expr("struct(coalesce(frequency, 0) AS frequency, shift, shingle)")
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("passage", "length")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .selectExpr("*", f"int((size(members) * {percent} + 99) div 100) AS needed")
        .selectExpr("*", "inline(slice(members, 1, size(members) - needed + 1))")
        .filter("frequency > 0")
    )


def _verify_occurrences(found: DataFrame, prefixes: DataFrame, reach: int) -> DataFrame:
    """The verified occurrences. No shingle of a window lies over ``reach`` words from another."""
    around = Window.partitionBy("doc_id").orderBy("pos").rangeBetween(-reach, reach)
    in_place = """
        filter(members, member -> exists(
            nearby, held -> held.pos = start + member.shift AND held.shingle = member.shingle))
    """
    return (
        found.withColumn(
            "nearby", F.collect_list(F.struct("pos", "shingle")).over(around)
        )
        .join(prefixes, "shingle")
        .withColumn("start", F.expr("bigint(pos - shift)"))
        .filter("n_words >= length AND size(nearby) >= needed")
        .filter("start >= 0 AND start + length <= n_words")
        .filter(f"size({in_place}) >= needed")
        .selectExpr("doc_id", "passage", "start", "start + length AS stop")
    )
