"""Extract the main text of web pages using a style tree for each site.

The DOM trees of a host's pages are merged node by node. A node with the same child layout on
every page has zero presentation entropy, and a node whose phrases are evenly distributed across
all pages has zero content importance. These nodes are site boilerplate, which `pruning` removes.

The merge uses two aggregations keyed by node, so even a heavily skewed host is distributed across
all tasks. Pages are scanned twice, which is cheaper than storing or shuffling their trees. The
most frequent nodes are broadcast. If some exceed the broadcast limit, a third scan lists each
page's remaining nodes and joins only those, so no task needs the full tree of a large site.
"""

import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardline.llm.arrays import lookup_sorted
from wardline.llm.dom import Page, parse_page
from wardline.llm.pruning import Importance, select_main_text
from wardline.llm.shuffles import staged
from wardline.llm.tasks import (
    Batches,
    collect_top_by_weight,
    map_chunks,
    null_to_empty,
    broadcast_model,
)

# Maximum number of nodes to broadcast, at 32 bytes each. Less frequent nodes are joined instead.
MAX_BROADCAST_NODES = 1_000_000

_PHRASE_END_PATTERN = re.compile(r"[.!?|·•] ")
_FEATURES_SCHEMA = pa.schema(
    {"site": pa.int64(), "node": pa.int64(), "feature": pa.int32(), "size": pa.int32()}
)
_UNMATCHED_NODES_SCHEMA = pa.schema(
    {"site": pa.int64(), "page": pa.int64(), "nodes": pa.list_(pa.int64())}
)
_ROOT = 0


def extract_main_text(
    pages: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Extract the main content from each page's full `html`, returning `page_id`, `url`, `text`.

    The text has one block per line. Character references are decoded, and whitespace within a
    block is collapsed to a single space.

    Returns one row per input row, including duplicates and rows with a null ID. Pages with null
    or empty HTML, or only boilerplate, get empty text. Pages whose URL is null or has no host
    belong to no site and are evaluated on their markup alone. Empty input returns no rows.
    """
    nodes = staged(build_style_trees(pages))
    top_nodes = collect_top_by_weight(nodes, col("n_pages"), max_broadcast_nodes)
    common = broadcast_model(pages.sparkSession, _CommonNodeIndex(top_nodes))
    html_df = pages.select(
        "page_id", "url", _site_key(), null_to_empty("html").alias("text")
    )
    schema = html_df.drop("site").schema
    if len(top_nodes) < nodes.count():
        html_df = _with_rare_nodes(html_df, nodes, common)
    return map_chunks(html_df, partial(_prune_boilerplate, common), schema)


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Compute `n_pages` and importance scores for each `node` on at least two pages of a `site`.

    The `presentation` and `content` scores both range from 0 to 1.
    """
    valid_pages = pages.select(_site_key(), col("html").alias("text")).dropna()
    features = map_chunks(
        valid_pages,
        _extract_feature_batches,
        "site long, node long, feature int, size int",
    )
    n, size = col("count"), col("size")
    nodes = staged(
        features.groupBy(*features.columns)
        .count()
        .groupBy("site", "node")
        .agg(
            F.sum(when(size == 0, n)).alias("n_pages"),
            F.sum(when(size == 0, n * log(n))).alias("style_sameness"),
            try_divide(F.sum(size * n * log(n)), F.sum(size * n)).alias(
                "phrase_entropy"
            ),
        )
        .where("n_pages > 1")
    )
    site_totals = nodes.where(col("node") == _ROOT).select(
        "site", col("n_pages").alias("n_all")
    )
    n_pages = col("n_pages")
    n_site_pages = col("n_all")
    return nodes.join(site_totals, "site").select(
        "site",
        "node",
        "n_pages",
        (1 - col("style_sameness") / (n_pages * log(n_pages))).alias("presentation"),
        coalesce(1 - col("phrase_entropy") / log(n_site_pages), lit(1.0)).alias(
            "content"
        ),
    )


class _CommonNodeIndex:
    """Importance scores for a subset of style tree nodes, sorted for lookup by site and node."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("site", "ascending"), ("node", "ascending")])
        self.sites = nodes["site"].to_numpy()
        self.keys = nodes["node"].to_numpy()
        self.values = np.column_stack(
            [nodes[name].to_numpy() for name in Importance._fields]
        )

    def of(self, site: int | None, page: Page) -> dict[int, Importance]:
        if site is None:
            return {}
        site_slice = slice(
            *(np.searchsorted(self.sites, site, side) for side in ("left", "right"))
        )
        keys = np.array([node.key for node in page.nodes], np.int64)
        matched, indices = lookup_sorted(self.keys[site_slice], keys)
        scores = map(Importance._make, self.values[site_slice][indices].tolist())
        return dict(zip(keys[matched].tolist(), scores))


def _with_rare_nodes(
    pages: DataFrame, nodes: DataFrame, common: Broadcast
) -> DataFrame:
    """Add a `rare` column listing each page's style tree nodes that were not broadcast."""
    # Hashing the ID spreads duplicate pages across tasks. Hash collisions only add unused nodes.
    pages = pages.withColumn("page", xxhash64("page_id", "url", "text"))
    valid_pages = pages.select("site", "page", "text").dropna()
    schema = "site long, page long, nodes array<long>"
    rare_nodes = (
        map_chunks(valid_pages, partial(_find_unmatched_nodes, common), schema)
        .select("site", "page", explode("nodes").alias("node"))
        .join(nodes, ["site", "node"])
        .groupBy("site", "page")
        .agg(collect_set(struct("node", *Importance._fields)).alias("rare"))
    )
    return pages.join(staged(rare_nodes), ["site", "page"], "left")


def _site_key() -> Column:
    """Hash the URL's host, ignoring case, port and `www.`. Return null if there is no host."""
    host = regexp_extract(
        lower("url"), r"^[^/?#]*//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return when(host != "", xxhash64(host)).alias("site")


def _extract_page_features(page: Page) -> set[tuple[int, int, int]]:
    """Return distinct (node, hash, size) features for layouts (size 0) and phrases (length)."""
    features = {(node.key, _short_hash("/".join(node.style)), 0) for node in page.nodes}
    features.update(
        (node.key, _short_hash(phrase), len(phrase))
        for node, text in page.blocks
        for phrase in _PHRASE_END_PATTERN.split(text)
        if phrase
    )
    return features


def _short_hash(text: str) -> int:
    return zlib.crc32(text.encode()) >> 1


def _extract_feature_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows = [
            (site, *feature)
            for site, html in zip(batch["site"].to_pylist(), batch["text"].to_pylist())
            for feature in _extract_page_features(parse_page(html))
        ]
        yield pa.record_batch(list(zip(*rows)), _FEATURES_SCHEMA)


def _find_unmatched_nodes(common: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        sites, pages = batch["site"].to_pylist(), map(
            parse_page, batch["text"].to_pylist()
        )
        unmatched_keys = [
            list(
                {node.key for node in page.nodes}.difference(
                    common.value.of(site, page)
                )
            )
            for site, page in zip(sites, pages)
        ]
        yield pa.record_batch(
            [batch["site"], batch["page"], unmatched_keys], _UNMATCHED_NODES_SCHEMA
        )


def _prune_boilerplate(common: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        sites, pages = batch["site"].to_pylist(), map(
            parse_page, batch["text"].to_pylist()
        )
        rare_node_lists = (
            batch["rare"].to_pylist()
            if "rare" in batch.column_names
            else [None] * len(batch)
        )
        texts = [
            select_main_text(
                page,
                common.value.of(site, page)
                | _index_importance_by_node(rare_nodes or []),
            )
            for site, page, rare_nodes in zip(sites, pages, rare_node_lists)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _index_importance_by_node(rows: list[dict]) -> dict[int, Importance]:
    return {
        row["node"]: Importance(row["presentation"], row["content"]) for row in rows
    }
