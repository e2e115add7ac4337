"""Generate candidate pairs of n-gram sets by prefix filtering, without enumerating all pairs.

Each set has a `set_id`, a `size` and the sorted `ranks` of the n-grams it shares with other sets.
The first common n-gram of two similar sets must occur early in both, so each set is indexed only
by its prefix, and candidates are generated within the resulting posting lists.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardline.llm.arrays import (
    unpack_string_array,
    unpack_list_array,
    list_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
)
from wardline.llm.components import with_root
from wardline.llm.hashing import mix_bits
from wardline.llm.shuffles import staged
from wardline.operators.merging import filter_by_ids
from wardline.session import shuffle_partitions

SIGNATURE_WORDS = 16
# Long posting lists are compared in tiles with about this many sets per side.
TILE_SIDE = 1024
TILE_ROWS_PER_TASK = 200_000
PAIR_BATCH_SIZE = 100_000


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Check whether Jaccard similarity meets the threshold. Accepts Columns or numpy arrays."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def prefix_length(threshold_pct: int) -> Column:
    """Return the number of leading `ranks` that could be the first match with a similar set."""
    return F.size("ranks") - expr(f"(size * {threshold_pct:d} + 99) div 100") + 1


def signature(ranks: Column | str) -> Column:
    """Return a bitmap holding the parity of a set's rank count in each hash bucket.

    The Hamming distance between two signatures is a lower bound on the number of differing n-grams.
    """

    def compute_signatures(rank_lists: pa.Array) -> pa.Array:
        words = np.zeros((len(rank_lists), SIGNATURE_WORDS), np.uint64)
        for chunk in slice_by_weight(unpack_list_array(rank_lists)[1], 1 << 20):
            values, lengths = unpack_list_array(rank_lists[chunk])
            word_indices, bits = np.divmod(
                mix_bits(values) % (64 * SIGNATURE_WORDS), 64
            )
            np.bitwise_xor.at(
                words[chunk], (list_parent_indices(lengths), word_indices), 1 << bits
            )
        return pa.array([row.tobytes() for row in words], pa.binary())

    return arrow_udf(compute_signatures, "binary")(ranks)


def generate_leader_pairs(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs (`left`, `right`) of each set and the leaders of its posting lists.

    The leader is the set with the largest fraction of n-grams remaining from that rank onward,
    such as the original of many edited copies. The number of pairs is linear, and they connect
    nearly all sets in a near-duplicate cluster.
    """
    postings_df = _build_prefix_postings(sets_df)
    leader = F.max(struct(col("rest") / col("size"), "set_id", "size", "rest"))
    leaders_df = postings_df.groupBy("rank").agg(
        leader.alias("leader"), count("*").alias("n")
    )
    pairs_df = postings_df.join(staged(leaders_df.where("n > 1")), "rank").where(
        "set_id <> leader.set_id"
    )
    max_overlap = least("rest", "leader.rest")
    candidates_df = pairs_df.where(
        meets_jaccard_threshold(
            max_overlap, col("size"), col("leader.size"), threshold_pct
        )
    )
    return candidates_df.select(*_order_pair("set_id", "leader.set_id")).distinct()


def generate_cross_component_pairs(
    sets_df: DataFrame,
    roots_df: DataFrame,
    threshold_pct: int,
    top_k: int,
    pending_df: DataFrame | None,
) -> DataFrame:
    """Return candidate pairs (`left`, `right`) that could merge two connected components.

    In each posting list, sets outside the largest component are compared with all others using
    size and signature filters. Each tile emits only the `top_k` candidates per set, since one is
    usually enough to connect it; `has_more` flags truncated results. Pass the flagged pairs as
    `pending_df` in a later call to search only the posting lists of their sets.
    """
    postings_df = _build_prefix_postings(
        with_root(sets_df, roots_df, "set_id", "root"), "root"
    )
    if pending_df is not None:
        ids_df = pending_df.select(explode(array("left", "right")).alias("set_id"))
        ranks_df = (
            _build_prefix_postings(filter_by_ids(sets_df, ids_df, "set_id"))
            .select("rank")
            .distinct()
        )
        postings_df = postings_df.join(staged(ranks_df), "rank", "left_semi")
    list_stats_df = (
        postings_df.groupBy("rank", "root")
        .count()
        .groupBy("rank")
        .agg(
            F.max(struct("count", "root")).root.alias("main_root"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
            F.sum("count").alias("n_all"),
        )
        .where("n_outside > 0")
    )
    list_stats_df = staged(list_stats_df)
    n_tile_rows, n_tile_cols = (
        ceil(col(name) / TILE_SIDE) for name in ("n_outside", "n_all")
    )
    n_rows = list_stats_df.agg(
        F.sum(n_tile_rows * col("n_all") + n_tile_cols * col("n_outside"))
    ).first()[0]
    n_tasks = max(
        shuffle_partitions(sets_df.sparkSession), (n_rows or 0) // TILE_ROWS_PER_TASK
    )

    # Replicate each posting: `seat` >= 0 covers a column of tiles (build side), and `seat` < 0
    # covers a row of tiles (probe side).
    first_replica = when(col("root") != col("main_root"), -n_tile_cols).otherwise(0)
    replica = col("seat")
    set_hash = xxhash64("set_id")
    tile_row = when(replica < 0, pmod(set_hash, n_tile_rows)).otherwise(replica)
    tile_col = when(replica < 0, -1 - replica).otherwise(pmod(set_hash, n_tile_cols))
    tiles_df = (
        postings_df.join(list_stats_df, "rank")
        .join(sets_df.select("set_id", "n_own", "signature"), "set_id")
        .withColumn("seat", explode(sequence(first_replica, n_tile_rows - 1)))
        .select(
            xxhash64("rank", tile_row, tile_col).alias("tile"),
            (replica < 0).alias("probes"),
            *("set_id", "root", "size", "rest", "n_own", "signature"),
        )
        .withColumn("task", pmod("tile", lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, "task")
    )
    candidates_df = tiles_df.groupBy("task").applyInArrow(
        lambda rows: _compare_tiles(rows, threshold_pct, top_k),
        "one long, other long, has_more boolean",
    )
    return candidates_df.groupBy(*_order_pair("one", "other")).agg(
        F.max("has_more").alias("has_more")
    )


def _build_prefix_postings(sets_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode prefixes to one row per `rank`; `rest` counts the set's n-grams from that rank on."""
    entries = posexplode("prefix").alias("place", "rank")
    n_remaining = col("size") - col("n_own") - col("place")
    exploded_df = sets_df.select("set_id", "size", "n_own", *extra_cols, entries)
    return exploded_df.select(
        "rank", "set_id", "size", n_remaining.alias("rest"), *extra_cols
    )


def _order_pair(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("left"), greatest(one, other).alias("right")


def _compare_tiles(rows: pa.Table, threshold_pct: int, top_k: int) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("probes", "tile", "set_id")])
    tile, is_probe, set_id, root, size, n_remaining, n_unshared = (
        column.to_numpy() for column in rows.columns[:7]
    )
    signatures = unpack_string_array(rows["signature"].combine_chunks())[0].view(
        np.uint64
    )
    signatures = signatures.reshape(-1, SIGNATURE_WORDS)

    probe_indices = np.flatnonzero(is_probe)
    build_tiles = tile[~is_probe]
    build_starts = np.searchsorted(build_tiles, tile[probe_indices])
    n_pairs = np.searchsorted(build_tiles, tile[probe_indices], "right") - build_starts
    results = [np.zeros((3, 0), np.int64)]
    for batch in slice_by_weight(n_pairs, PAIR_BATCH_SIZE):
        probe = np.repeat(probe_indices[batch], n_pairs[batch])
        build = concat_ranges(build_starts[batch], n_pairs[batch])
        max_overlap = np.minimum(n_remaining[probe], n_remaining[build])
        is_eligible = meets_jaccard_threshold(
            max_overlap, size[probe], size[build], threshold_pct
        ) & (root[probe] != root[build])
        probe = probe[is_eligible]
        build = build[is_eligible]

        min_distance = np.bitwise_count(signatures[probe] ^ signatures[build]).sum(
            axis=1, dtype=int
        )
        min_distance += n_unshared[probe] + n_unshared[build]
        max_overlap = (size[probe] + size[build] - min_distance) // 2
        candidates = np.flatnonzero(
            meets_jaccard_threshold(
                max_overlap, size[probe], size[build], threshold_pct
            )
        )
        candidates = candidates[
            np.lexsort((min_distance[candidates], probe[candidates]))
        ]
        n_candidates = np.diff(find_run_offsets(probe[candidates]))
        pairs = [
            set_id[probe[candidates]],
            set_id[build[candidates]],
            np.repeat(n_candidates > top_k, n_candidates),
        ]
        results.append(np.array(pairs)[:, concat_ranges(0, n_candidates) < top_k])
    probe, build, has_more = np.unique(np.hstack(results), axis=1)
    return pa.table({"one": probe, "other": build, "has_more": has_more.astype(bool)})
