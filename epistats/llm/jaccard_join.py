"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are ordered by ascending frequency. Two sets can only be similar if their prefixes in that
order overlap, so only prefixes are joined. Length, positional and suffix filters then prune most
candidate pairs, and each remaining pair is verified once (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008).

Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle size yields one shingle. Null or blank texts have no shingles and never match, and rows
with a null integer ``doc_id`` never match either. Rows are deduplicated by id, keeping the one with
the greatest text.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.llm.frames import checkpoint, deduplicate_by_id, total
from epistats.llm.shingle_sets import build_rarity_ordered_sets
from epistats.operators.graph import connected_components
from epistats.operators.joins import join_exploded, lookup
from epistats.operators.keys import first_per_key

SHINGLE_WORDS = 5
THRESHOLD = 0.8

SUFFIX_PARTS = 16
POSTINGS_PER_KEY = 512

# While unresolved pairs per posting exceed PAIRS_PER_POSTING, candidates are sampled in passes,
# with the sample growing by a factor of PARTNER_GROWTH each pass. Neither affects the result.
PAIRS_PER_POSTING = 4
PARTNER_GROWTH = 4

PAIR_COLUMNS = ["left_id", "right_id"]


class SimilarityGraph(NamedTuple):
    """All similar pairs, stored by equivalence class to avoid quadratic growth on duplicates.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``, the smallest id in its
    class. All members of a class are similar to each other. ``pairs`` lists the similar classes,
    with ``left_id`` < ``right_id``, and the ``similarity`` between their members.
    """

    members: DataFrame
    pairs: DataFrame


def _ceil_multiply(share: Fraction, count: int) -> int:
    return -(-share.numerator * count // share.denominator)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted token arrays.

    Both are split at the same pivots, and each pair of parts overlaps by at most the smaller size.
    """
    pivots = np.arange(0, len(left), len(left) // SUFFIX_PARTS + 1)
    right_sizes = np.diff(np.searchsorted(right, left[pivots]), append=len(right))
    return np.minimum(np.diff(pivots, append=len(left)), right_sizes).sum()


def _verify_jaccard(
    left: np.ndarray,
    left_size: int,
    right: np.ndarray,
    right_size: int,
    threshold: Fraction,
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below the threshold.

    The arrays hold only tokens shared with other sets, while the sizes count all tokens.
    """
    min_overlap = _ceil_multiply(threshold / (1 + threshold), left_size + right_size)
    prefix_ends = (
        left[-_ceil_multiply(threshold, left_size)],
        right[-_ceil_multiply(threshold, right_size)],
    )
    left_split, right_split = (
        tokens.searchsorted(min(prefix_ends), "right") for tokens in (left, right)
    )
    overlap = _intersection_size(left[:left_split], right[:right_split])
    if overlap + _suffix_bound(left[left_split:], right[right_split:]) < min_overlap:
        return None
    overlap += _intersection_size(left[left_split:], right[right_split:])
    return (
        overlap / (left_size + right_size - overlap) if overlap >= min_overlap else None
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each pair's ``similarity``, which is null below the threshold."""

    def iter_sets(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, int]]:
        tokens = (row.values.to_numpy() for row in batch[f"{side}_tokens"])
        return zip(tokens, batch[f"{side}_size"].to_pylist())

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(iter_sets(batch, "left"), iter_sets(batch, "right"))
            similarities = [
                _verify_jaccard(*left, *right, threshold) for left, right in set_pairs
            ]
            yield batch.select(PAIR_COLUMNS).append_column(
                "similarity", pa.array(similarities, pa.float64())
            )

    for side in ("left", "right"):
        column_names = (f"{side}_id", f"{side}_size", f"{side}_tokens")
        side_sets = sets.select("doc_id", "n_shingles", "tokens").toDF(*column_names)
        pairs = lookup(pairs, side_sets, [f"{side}_id"], "inner")
    return checkpoint(
        pairs.mapInArrow(verify, "left_id long, right_id long, similarity double")
    )


def _build_equivalence_classes(
    docs: DataFrame, size: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and the shingle set of each class that may have a match."""
    all_sets = checkpoint(build_rarity_ordered_sets(docs, size, threshold))
    sets = checkpoint(
        first_per_key(all_sets.dropna(subset="twins"), ["twins"], ["doc_id"])
    )
    representatives = sets.select("twins", F.col("doc_id").alias("class_id"))
    grouped = lookup(
        all_sets.dropna(subset="twins"), representatives, ["twins"], "inner"
    )
    singletons = all_sets.filter(F.col("twins").isNull()).withColumn(
        "class_id", F.col("doc_id")
    )
    return (
        grouped.unionByName(singletons).select("doc_id", "n_shingles", "class_id"),
        sets,
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index from prefix tokens to the sets (``own``) that may match on them.

    If a token is the first that two sets share, their overlap is at most the number of tokens
    remaining in either. That caps the size of a matching set at ``reach``: this is the length
    filter at a set's first token, and the tighter positional filter at later ones. Each token's
    ``hub`` is the set with the highest reach-to-size ratio, and ``count`` is the length of its
    posting list. Every set starts in its own ``group``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = f"slice(tokens, 1, size(tokens) - ({numerator} * n_shingles - 1) div {denominator})"
    max_match_size = F.expr(
        f"bigint(shared - place) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    postings = sets.selectExpr(
        "doc_id",
        "n_shingles AS size",
        "size(tokens) AS shared",
        f"posexplode({prefix}) AS (place, token)",
    ).select(
        "token",
        F.struct("doc_id", "size", max_match_size, F.expr("doc_id AS group")).alias(
            "own"
        ),
    )
    posting = F.col("own")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("count"),
        F.min(posting["size"]).alias("least_size"),
        F.max(posting.reach).alias("most_reach"),
        F.max(
            F.struct(posting.reach / posting["size"], -posting.doc_id, posting)
        ).own.alias("hub"),
    )
    with_stats = lookup(
        postings, token_stats.filter("count > 1").hint("merge"), ["token"], "inner"
    )
    candidates = with_stats.filter("own.reach >= least_size AND own.size <= most_reach")
    return checkpoint(candidates.select("token", "own", "hub", "count"))


def _select_candidate_pairs(df: DataFrame, other_col: str) -> DataFrame:
    """Return distinct cross-group pairs of ``own`` and ``other_col`` that meet both size bounds."""
    size_filter = f"own.size <= {other_col}.reach AND {other_col}.size <= own.reach"
    candidates = df.filter(f"own.group != {other_col}.group AND {size_filter}")
    id_cols = ("own.doc_id", f"{other_col}.doc_id")
    return (
        candidates.select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF(*PAIR_COLUMNS)
        .distinct()
    )


def _prefix_join(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes to postings on token to get candidate pairs, salting long posting lists."""
    num_salts = F.ceil(F.col("count") / POSTINGS_PER_KEY)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("key")
    salt = F.pmod(F.xxhash64("own.doc_id"), num_salts).alias("key")
    left = probes.select("token", "own", all_salts)
    right = postings.select("token", salt, F.col("own").alias("other"))
    return _select_candidate_pairs(
        join_exploded(left, right, ["token", "key"]), "other"
    )


def _components_from_pairs(scored_pairs: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a pair with a non-null similarity."""
    edges = scored_pairs.dropna().select(PAIR_COLUMNS)
    return connected_components(
        edges.union(edges.select(PAIR_COLUMNS[::-1])).toDF("source", "target")
    )


def _filter_unresolved_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Update each posting's group and keep the posting lists that span multiple groups.

    ``is_loose`` flags postings outside the largest group in their list, so every cross-group pair
    includes at least one flagged posting.
    """
    posting = F.col("own")
    with_components = lookup(
        postings.withColumn("node", posting.doc_id), components, ["node"]
    )
    updated_posting = posting.withField("group", F.coalesce("component", "node")).alias(
        "own"
    )
    postings = checkpoint(with_components.select("token", updated_posting))
    group_counts = postings.groupBy("token", posting.group.alias("group")).count()
    token_stats = group_counts.groupBy("token").agg(
        F.count("*").alias("groups"),
        F.sum("count").alias("count"),
        F.max(F.struct("count", "group")).group.alias("largest"),
    )
    with_stats = lookup(
        postings, token_stats.filter("groups > 1").hint("merge"), ["token"], "inner"
    )
    is_outside_largest = (posting.group != F.col("largest")).alias("is_loose")
    return checkpoint(with_stats.select("token", "own", "count", is_outside_largest))


def _sample_candidate_pairs(postings: DataFrame, sample_size: float) -> DataFrame:
    """Pair each ``is_loose`` posting with about ``sample_size`` candidates from its list."""
    uniform_hash = F.xxhash64("own.doc_id") / 2.0**64 + 0.5
    sampled = postings.filter(uniform_hash * F.col("count") <= sample_size)
    capped_count = {"count": F.least("count", F.lit(sample_size))}
    probes = postings.filter("is_loose")
    return _prefix_join(
        probes.withColumns(capped_count), sampled.withColumns(capped_count)
    )


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched ``node``'s ``component``, skipping pairs that are already connected.

    Every posting is first compared with its token's hub, which clusters near-duplicates in about
    one verification per member. Postings outside the largest group are then compared with growing
    samples of their posting lists, until they join that group or exhaust the list. This takes few
    passes and misses no edge between groups.
    """
    postings = _build_prefix_index(sets, threshold)
    scored_pairs = _verified(_select_candidate_pairs(postings, "hub"), sets, threshold)
    pair_budget = PAIRS_PER_POSTING * postings.count()
    sample_size = 1
    postings = postings.filter("own.doc_id != hub.doc_id")
    components = _components_from_pairs(scored_pairs)
    while sample_size < inf:
        postings = _filter_unresolved_postings(postings, components)
        num_unresolved = total(
            postings.filter("is_loose"), F.col("count").cast("double")
        )
        if not num_unresolved:
            break
        sample_size = (
            sample_size * PARTNER_GROWTH if num_unresolved > pair_budget else inf
        )
        new_pairs = _sample_candidate_pairs(postings, sample_size).join(
            scored_pairs, PAIR_COLUMNS, "left_anti"
        )
        scored_pairs = scored_pairs.union(_verified(new_pairs, sets, threshold))
        postings = postings.filter(F.col("count") > sample_size)
        components = _components_from_pairs(scored_pairs)
    return components


def _compute_components(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    members, sets = _build_equivalence_classes(docs, size, threshold)
    nodes = _cluster_sets(sets, threshold)
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    class_components = lookup(nodes, component_ids, ["component"]).selectExpr(
        "node AS class_id", "component_id"
    )
    component = F.coalesce("component_id", "class_id").alias("component_id")
    return lookup(members, class_components, ["class_id"]).select(
        "doc_id", "n_shingles", component
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A threshold must lie above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarityGraph:
    """Find all pairs of documents with a similarity of ``threshold`` or more."""
    exact_threshold = _to_fraction(threshold)
    members, sets = _build_equivalence_classes(
        deduplicate_by_id(docs), shingle_words, exact_threshold
    )
    postings = _build_prefix_index(sets, exact_threshold)
    return SimilarityGraph(
        members,
        _verified(_prefix_join(postings, postings), sets, exact_threshold).dropna(),
    )


def count_links(graph: SimilarityGraph) -> DataFrame:
    """Add each member's degree as ``n_links``, without expanding classes into pairs."""
    class_sizes = graph.members.groupBy("class_id").agg(F.count("*").alias("n_links"))
    symmetric_edges = graph.pairs.select(PAIR_COLUMNS).union(
        graph.pairs.select(PAIR_COLUMNS[::-1])
    )
    neighbour_sizes = lookup(
        symmetric_edges.toDF("own", "class_id"), class_sizes, ["class_id"]
    ).drop("class_id")
    degrees = (
        class_sizes.union(neighbour_sizes)
        .groupBy("class_id")
        .agg((F.sum("n_links") - 1).alias("n_links"))
    )
    return lookup(graph.members, degrees, ["class_id"]).fillna(0, "n_links")


def find_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. Other input columns are ignored.
    """
    return _compute_components(
        deduplicate_by_id(docs), shingle_words, _to_fraction(threshold)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _compute_components(
        docs, shingle_words, _to_fraction(threshold)
    ).filter("component_id < doc_id")
    return lookup(
        docs, checkpoint(duplicates.select("doc_id")), ["doc_id"], "left_anti"
    )
