"""Exact Jaccard join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending frequency. If two sets share at least k shingles, their prefixes
excluding the last k - m share at least m. The classic prefix filter uses m = 1. Here m is chosen
per document: a longer prefix scans more postings but leaves fewer candidates to verify, and both
costs are estimated from shingle frequencies.

Documents with identical sets are deduplicated before the join. A shingle unique to one set sorts
first and can never match, so it is counted and dropped. Shingles that occur in exactly the same
sets, such as those from boilerplate, form a bundle with a single join key. Shingles and bundles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix_hashes,
    split_batches,
    hash_words,
)
from wardsignal.llm.components import connected_components
from wardsignal.llm.shared_keys import find_shared_postings
from wardsignal.llm.tables import (
    get_document_texts,
    keeps_only_result,
    find_exact_duplicates,
    stage_lookup_table,
    materialize,
)

_SLICE_BYTES = 2 * 2**20
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_POSTINGS_PER_SALT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard join.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    The other settings affect only performance. ``max_matches`` caps the number of prefix shingles
    a candidate can be required to share. A shingle in more than ``crowd`` prefixes is a hot key.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 8
    crowd: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.words, self.percent, self.max_matches, self.crowd) < 1
            or self.percent > 100
        ):
            raise ValueError("the settings must be positive, and percent at most 100")


@keeps_only_result
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``class_id`` and ``component_id`` for each ``doc_id``.

    ``class_id`` is the smallest id with an identical shingle set, and ``component_id`` is the
    smallest id in the connected component. Text is split on ASCII whitespace, with A-Z lowercased.
    A text shorter than the shingle length forms a single shingle. A text that is null or has no
    words has no shingles and no links. Rows with a null id are dropped, and duplicate ids keep
    their greatest text. Long texts are processed in full, other columns are ignored, and empty
    input produces an empty result.

    Large near-duplicate groups are never expanded into all pairs. Their documents are first
    verified against the representative of each hot shingle, and the join then skips pairs already
    connected that way.
    """
    classes, sets = _build_shingle_sets(get_document_texts(documents), similarity)
    postings = materialize(_build_prefix_postings(sets, similarity))
    cluster_assignments = _cluster_by_hot_shingles(postings, sets, similarity)
    clustered_postings = materialize(
        postings.join(cluster_assignments, "doc_id", "left").withColumn(
            "team", F.coalesce("team", "doc_id")
        )
    )
    cross_cluster_links = _verify_pairs(
        _generate_candidate_pairs(clustered_postings, similarity), sets, similarity
    )
    links = cross_cluster_links.select("a", "b").union(cluster_assignments)
    components = connected_components(links).withColumnRenamed("node", "class_id")
    return classes.join(components, "class_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "class_id",
        "coalesce(component_id, class_id) AS component_id",
    )


@keeps_only_result
def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every linked pair of class ids ``a`` < ``b``, with ``n_common`` and ``n_union``.

    Input is handled as in ``near_duplicate_groups``. The output is quadratic in the size of a
    near-duplicate group, so prefer that function when only the groups are needed.
    """
    _, sets = _build_shingle_sets(get_document_texts(documents), similarity)
    postings = materialize(
        _build_prefix_postings(sets, similarity).withColumn("team", F.col("doc_id"))
    )
    return _verify_pairs(
        _generate_candidate_pairs(postings, similarity), sets, similarity
    )


def _build_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and the sets of classes with enough shared shingles to link.

    Each set row has ``n_shingles``; its shared ``shingles`` by ascending frequency, their
    ``bundles``, and the number of other sets containing each (``others``); the parities of those
    shingles in 256 hash slots; and its ``typicality``, which is proportional to its cosine
    similarity with the sum of all other sets.
    """
    summarize = partial(_summarize_shingle_sets, words=similarity.words)
    summaries = materialize(
        texts.mapInArrow(summarize, "doc_id long, n_shingles long, digest binary")
    )
    duplicates = stage_lookup_table(
        find_exact_duplicates(summaries.filter("n_shingles > 0"))
    )
    shared_postings = materialize(
        find_shared_postings(
            texts.join(duplicates, "doc_id", "left_anti"),
            partial(_emit_shingle_postings, words=similarity.words),
            ["key", "doc_id"],
            expected=summaries.agg(F.sum("n_shingles")).first()[0] or 0,
        )
    )
    # Most shared shingles occur in exactly two sets; those are omitted from the frequency table.
    shingle_aggs = F.count("*").alias("count"), F.expr(
        "bit_xor(xxhash64(doc_id)) AS bundle"
    )
    frequent_shingles = materialize(
        shared_postings.groupBy("key").agg(*shingle_aggs).filter("count > 2")
    )
    parity_exprs = [
        f"bit_xor(if(key & 3 = {word}, shiftleft(1L, int(key >> 2 & 63)), 0)) AS {name}"
        for word, name in enumerate(_PARITY_COLUMNS)
    ]
    sets = materialize(
        shared_postings.join(frequent_shingles, "key", "left")
        .selectExpr("doc_id", "key", "bundle", "coalesce(count, 2) - 1 AS others")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(struct(others, coalesce(bundle, key) AS bundle, key)) AS held"
            ),
            F.sum("others").alias("reach"),
            *map(F.expr, parity_exprs),
        )
        .join(summaries.drop("digest"), "doc_id")
        .filter(f"100 * size(held) >= {similarity.percent} * n_shingles")
        .withColumn("held", F.sort_array("held"))
        .selectExpr(
            *(
                "doc_id",
                "n_shingles",
                "held.key AS shingles",
                "held.others AS others",
                *_PARITY_COLUMNS,
            ),
            *("held.bundle AS bundles", "reach / sqrt(n_shingles) AS typicality"),
        )
    )
    classes = summaries.join(duplicates, "doc_id", "left")
    return classes.withColumn("class_id", F.coalesce("first_id", "doc_id")), sets


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one posting for each bundle in each set's prefix.

    ``weight`` is the bundle's shingle count within the prefix, and ``rest`` counts the shingles
    from that bundle onward. A pair uses the ``matches`` value of its larger set, so each prefix is
    long enough for the set's own value against smaller sets. Its leading postings, flagged
    ``serves_larger``, cover any value that a larger set may use.
    """
    percent = similarity.percent
    max_matches = similarity.max_matches
    overlap_with_smaller = f"int((n_shingles * {percent} + 99) div 100)"
    overlap_with_larger = (
        f"int((n_shingles * {2 * percent} + {99 + percent}) div {100 + percent})"
    )
    prefix_length = f"n_shared + least(greatest(matches - overlap, {max_matches} - {overlap_with_larger}), 0)"
    boundaries = "filter(sequence(0, length), i -> i IN (0, length) OR bundles[i] != bundles[i - 1])"
    bundle_runs = """transform(slice(borders, 2, length), (stop, i) -> named_struct(
        'key', bundles[stop - 1], 'weight', stop - borders[i], 'rest', n_shared - borders[i]))"""
    return (
        sets.selectExpr(
            "*", "size(bundles) AS n_shared", f"{overlap_with_smaller} AS overlap"
        )
        .withColumn(
            "matches",
            optimal_prefix_matches(F.col("others"), F.col("overlap"), max_matches),
        )
        .withColumn("length", F.expr(prefix_length))
        .withColumn("borders", F.expr(boundaries))
        .selectExpr(
            *(
                "doc_id",
                "n_shingles",
                "n_shared",
                "matches",
                "typicality",
                *_PARITY_COLUMNS,
            ),
            f"inline({bundle_runs})",
        )
        .withColumn(
            "serves_larger", F.expr(f"rest + {max_matches} > {overlap_with_larger}")
        )
    )


def optimal_prefix_matches(
    frequencies: Column, min_overlap: Column, max_matches: int
) -> Column:
    """Return the number of prefix matches, up to ``max_matches``, with the lowest estimated cost.

    ``frequencies`` holds, in ascending order, the number of other sets containing each of a set's
    shingles, and a similar set must share ``min_overlap`` of them. If the prefix for m matches
    scans p postings, at most p / m sets become candidates, and verifying each one reads all
    shingles. The estimate is the sum of the scan and verification costs.
    """

    def estimate_cost(matches: Column) -> Column:
        prefix = F.slice(frequencies, 1, F.size(frequencies) - min_overlap + matches)
        n_postings = F.aggregate(prefix, F.lit(0.0), lambda total, count: total + count)
        return F.struct(
            n_postings * (1 + F.size(frequencies) / matches), matches.alias("matches")
        )

    match_counts = F.sequence(F.lit(1), F.least(min_overlap, F.lit(max_matches)))
    return F.array_min(F.transform(match_counts, estimate_cost))["matches"]


def _cluster_by_hot_shingles(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``doc_id`` linked to hot-shingle representatives to one of them, as ``team``."""
    representatives = materialize(
        postings.groupBy("key")
        .agg(
            F.expr("max(struct(typicality, doc_id)) AS leader"),
            F.count("*").alias("length"),
        )
        .filter(F.col("length") > similarity.crowd)
    )
    candidates = postings.join(representatives, "key").selectExpr(
        "doc_id AS a", "leader.doc_id AS b", "leader"
    )
    return materialize(
        _verify_pairs(candidates.distinct(), sets, similarity)
        .groupBy(F.col("a").alias("doc_id"))
        .agg(F.max("leader")["doc_id"].alias("team"))
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that share as many prefix shingles as the larger set requires."""
    percent = similarity.percent
    total_size = "(x.n_shingles + y.n_shingles)"
    min_overlap = f"(({percent} * {total_size} + {99 + percent}) div {100 + percent})"
    n_matched = (
        f"least(x.weight, y.weight, least(x.rest, y.rest) + x.matches - {min_overlap})"
    )
    # Each differing parity bit implies at least one shingle in the symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS
    )
    return (
        _self_join_postings(postings, similarity)
        .filter(
            "x.team != y.team AND (x.n_shingles, x.doc_id) > (y.n_shingles, y.doc_id)"
        )
        .filter(f"least(x.n_shared, y.n_shared) >= {min_overlap} AND {n_matched} > 0")
        .filter(f"x.n_shared + y.n_shared - ({hamming_distance}) >= 2 * {min_overlap}")
        .selectExpr(
            "least(x.doc_id, y.doc_id) AS a",
            "greatest(x.doc_id, y.doc_id) AS b",
            *("x.matches", f"{n_matched} AS matched"),
        )
        .groupBy("a", "b", "matches")
        .agg(F.sum("matched").alias("matched"))
        .filter("matched >= matches")
        .select("a", "b")
    )


def _self_join_postings(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Join each posting ``x`` to same-bundle postings ``y`` that may belong to a smaller match.

    Hot keys are split in three ways to reduce skew. Sets are indexed by size ``band``, and a
    posting probes only the bands its prefix position allows. The key's largest cluster is joined
    only to the other clusters, using negative salts. Those clusters are replicated to every
    ``salt``, which spreads a long posting list across several tasks.
    """
    hot_keys = materialize(
        postings.groupBy("key", "team")
        .count()
        .groupBy("key")
        .agg(
            F.expr("max(struct(count, team)).team AS largest"),
            F.sum("count").alias("length"),
        )
        .filter(F.col("length") > similarity.crowd)
        .selectExpr("key", "largest", f"length div {_POSTINGS_PER_SALT} + 1 AS salts")
    )
    annotated = postings.join(hot_keys, "key", "left")
    percent = similarity.percent

    def add_join_keys(
        df: DataFrame,
        size_bounds: list[str],
        largest_cluster_salts: str,
        other_salts: str,
    ) -> DataFrame:
        min_band, max_band = (
            f"floor(ln({size}) / {math.log(101 / percent) / 3}D)"
            for size in size_bounds
        )
        bands = f"if(salts IS NULL, array(0L), sequence({min_band}, {max_band}))"
        salts = f"if(salts IS NULL, array(0L), if(team = largest, {largest_cluster_salts}, {other_salts}))"
        banded = df.withColumn("band", F.expr(f"explode({bands})"))
        return banded.selectExpr(*postings.columns, "band", f"explode({salts}) AS salt")

    doc_salt = "pmod(xxhash64(doc_id), salts)"
    match_size_bounds = [
        f"(n_shingles * {percent} + 99) div 100",
        f"least({100 + percent}L * (rest + matches - 1) div {percent} - n_shingles, n_shingles)",
    ]
    larger_side = annotated.filter(" <= ".join(match_size_bounds))
    probes = add_join_keys(
        larger_side,
        match_size_bounds,
        f"array(-1 - {doc_salt})",
        "sequence(0, salts - 1)",
    )
    replicated_salts = f"array_append(sequence(-salts, -1), {doc_salt})"
    index = add_join_keys(
        annotated.filter("serves_larger"),
        ["n_shingles"] * 2,
        f"array({doc_salt})",
        replicated_salts,
    )
    return probes.alias("x").join(index.alias("y"), ["key", "band", "salt"])


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs ``a``, ``b`` that meet the threshold, adding ``n_common`` and ``n_union``."""
    joined = pairs
    for side in "ab":
        side_sets = sets.select("doc_id", "n_shingles", "shingles").toDF(
            side, f"n_{side}", f"of_{side}"
        )
        joined = joined.join(side_sets, side)
    return (
        joined.selectExpr("*", "bigint(size(array_intersect(of_a, of_b))) AS n_common")
        .filter(
            f"{100 + similarity.percent} * n_common >= {similarity.percent} * (n_a + n_b)"
        )
        .selectExpr(*pairs.columns, "n_common", "n_a + n_b - n_common AS n_union")
    )


def _summarize_shingle_sets(texts: Batches, *, words: int) -> Batches:
    for batch in split_batches(texts, "text", _SLICE_BYTES):
        text_indices, shingles = _distinct_shingles(batch["text"], words)
        sizes = np.bincount(text_indices, minlength=len(batch))
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b])
            for a, b in pairwise(lengths_to_offsets(sizes))
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _emit_shingle_postings(texts: Batches, *, words: int) -> Batches:
    for batch in split_batches(texts, "text", _SLICE_BYTES):
        text_indices, shingles = _distinct_shingles(batch["text"], words)
        yield pa.record_batch(
            {"key": shingles, "doc_id": batch["doc_id"].to_numpy()[text_indices]}
        )


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, shingle hash) pairs as two parallel arrays."""
    text_indices, hashes = hash_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.zeros(len(hashes) + words * len(texts), np.uint64)
    padded[np.arange(len(hashes)) + words * text_indices] = hashes
    rolling_hashes = padded
    for step in range(1, words):
        rolling_hashes = mix_hashes(rolling_hashes[:-1]) + padded[step:]

    sizes = np.maximum(word_counts - words + 1, word_counts > 0)
    shingles = rolling_hashes[
        concat_ranges(lengths_to_offsets(word_counts + words)[:-1], sizes)
    ].view(np.int64)
    for start, stop in pairwise(lengths_to_offsets(sizes)):
        shingles[start:stop].sort()
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    distinct_indices = find_run_starts(text_indices, shingles)
    return text_indices[distinct_indices], shingles[distinct_indices]
