"""Exact Jaccard similarity self-join on word n-gram sets, using vertical partitioning.

1. Deduplicate identical sets and rank all n-grams globally by frequency.
2. Range-partition the ranks into fragments, which splits each set into segments.
3. Generate candidate pairs that could connect separate components (see `candidates`).
4. Compute each pair's overlap per fragment and sum the partial overlaps.

Steps 3 and 4 repeat until no candidates remain. No connection between components is missed, yet a
cluster of near-duplicates needs only a few comparisons per member rather than all pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wardline.llm.candidates import (
    generate_cross_component_pairs,
    meets_jaccard_threshold,
    prefix_length,
    signature,
    generate_leader_pairs,
)
from wardline.llm.components import connected_components, with_root
from wardline.llm.ngram_order import NgramSets
from wardline.llm.shuffles import DOC_KEY, KeyedTexts, assign_doc_keys, staged
from wardline.operators.merging import filter_by_ids

NGRAM_WORDS = 5
MIN_PERCENT = 80
N_FRAGMENTS = 8
# Initial number of candidates per set, and the factor it grows by on each iteration.
FIRST_PARTNERS = 2
CANDIDATE_GROWTH_FACTOR = 16


def jaccard_components(
    docs: DataFrame, n: int = NGRAM_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `n_shingles` and `component_id`.

    Each document is represented by the distinct `n`-word shingles of its full text, or by a single
    shingle if it has fewer than `n` words. Text is split on ASCII whitespace and ASCII-lowercased.
    Two documents are connected if their Jaccard similarity is at least `min_percent` percent.
    `component_id` is the smallest ID in the document's connected component.

    Returns one row per input row, so empty input yields no rows. Null text or text without words
    has no shingles and matches nothing. A row with a null ID also matches nothing and gets a null
    component. Rows that share an ID are treated as separate documents.
    """
    components = _assign_components(assign_doc_keys(docs), n, min_percent)
    return components.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = NGRAM_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ID in each component (see `jaccard_components`).

    All columns are preserved. Rows with the same ID and text are deduplicated, and rows with a
    null ID are always kept.
    """
    texts = assign_doc_keys(docs)
    representatives = _assign_components(texts, n, min_percent).where(
        struct(*DOC_KEY) == col("first")
    )
    keyed_docs = docs.select(struct("*").alias("doc"), "doc_id", texts.variant)
    representative_docs = keyed_docs.join(
        staged(representatives.select(*DOC_KEY)), DOC_KEY, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    deduplicated = (
        representative_docs.withColumn("turn", row_number)
        .where("turn = 1")
        .select("doc.*")
    )
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _assign_components(texts: KeyedTexts, n: int, percent: int) -> DataFrame:
    """Return each row's key, `n_shingles` and `first`, the smallest key in its component."""
    if n < 1 or not 0 < percent <= 100:
        raise ValueError(
            "N-grams need a word, and the similarity must be from 1 to 100 percent"
        )
    ngrams = NgramSets(texts, n)
    doc_summaries = ngrams.describe()
    distinct_sets = staged(
        doc_summaries.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min(struct(*DOC_KEY)).alias("first"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    sets = _filter_candidate_sets(
        distinct_sets, ngrams.shared_ranks(doc_summaries), percent
    )

    sets_with_root = staged(
        with_root(distinct_sets, _cluster_sets(sets, percent), "set_id", "root")
    )
    representatives = staged(
        sets_with_root.groupBy("root").agg(F.min("first").alias("first"))
    )
    components_by_digest = sets_with_root.select("digest", "root").join(
        representatives, "root"
    )
    component_key = coalesce(
        when(col("doc_id").isNotNull(), col("first")), struct(*DOC_KEY)
    )
    return doc_summaries.join(components_by_digest, "digest", "left").select(
        *DOC_KEY, col("size").alias("n_shingles"), component_key.alias("first")
    )


def _filter_candidate_sets(
    distinct_sets: DataFrame, shared_ranks: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with enough shared n-grams for a possible match; `n_own` counts unshared n-grams."""
    has_prefix = prefix_length(percent) > 0
    sets = (
        shared_ranks.join(distinct_sets.select("first.*", "set_id", "size"), DOC_KEY)
        .where(has_prefix)
        .select("set_id", "size", sort_array("ranks").alias("ranks"))
    )
    return staged(
        sets.withColumns(
            {
                "n_own": col("size") - size("ranks"),
                "prefix": F.slice("ranks", 1, greatest(prefix_length(percent), lit(0))),
                "signature": signature("ranks"),
            }
        )
    )


def _cluster_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Compute the connected components of the set similarity graph."""
    segments = _split_into_segments(sets)
    compared_pairs = staged(generate_leader_pairs(sets, percent))
    roots = connected_components(_similar(compared_pairs, segments, percent))
    max_candidates, pending = FIRST_PARTNERS, None
    while pending is None or not pending.isEmpty():
        candidates = staged(
            generate_cross_component_pairs(
                sets, roots, percent, max_candidates, pending
            )
        )
        pairs = staged(candidates.select("left", "right").subtract(compared_pairs))
        if not pairs.isEmpty():
            roots = connected_components(_similar(pairs, segments, percent), roots)
        compared_pairs = compared_pairs.union(pairs)
        max_candidates = max_candidates * CANDIDATE_GROWTH_FACTOR
        pending = candidates.where("has_more")
    return roots


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split each set's `ranks` by `fragment`, choosing pivots that roughly balance the fragments."""
    sampled_rank = col("ranks")[pmod(F.hash("set_id"), size("ranks"))]
    quantiles = [i / N_FRAGMENTS for i in range(1, N_FRAGMENTS)]
    pivots = sorted(
        set(sets.agg(percentile_approx(sampled_rank, quantiles)).first()[0] or [])
    )

    def filter_ranks(low: int, high: int):
        return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

    ranks_by_fragment = array(*map(filter_ranks, [-1, *pivots], [*pivots, 2**63 - 1]))
    segments = sets.select(
        "set_id", "size", posexplode(ranks_by_fragment).alias("fragment", "ranks")
    )
    return staged(segments.where(size("ranks") > 0))


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose overlap, summed across fragments, meets the Jaccard threshold."""
    left, right = (
        segments.toDF(side, f"{side}_size", "fragment", f"{side}_ranks")
        for side in ("left", "right")
    )
    partial_overlap = size(array_intersect("left_ranks", "right_ranks"))
    return (
        pairs.join(left, "left")
        .join(filter_by_ids(right, pairs, "right"), ["right", "fragment"])
        .groupBy("left", "right", "left_size", "right_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .where(
            meets_jaccard_threshold(
                col("overlap"), col("left_size"), col("right_size"), percent
            )
        )
        .select("left", "right")
    )
