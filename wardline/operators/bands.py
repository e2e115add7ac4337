"""Exact ROC AUC for score sets too large to store as one row per score.

Scores are range-partitioned into bands and shuffled as arrays. Pairs across bands are counted from
per-band class counts, and pairs within a band by sorting that band. Band edges only affect how the
work is distributed, not the resulting AUC.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import LongType, StructField, StructType

from wardline.functions.numbers import ratio

BAND_CHUNK_SCHEMA = (
    "band long, positives long, positive_scores array<double>, "
    "negatives long, negative_scores array<double>"
)


def band_edges(sample: np.ndarray, n_bands: int) -> np.ndarray:
    """Return ascending edges that split the sampled distribution into bands of similar size."""
    return np.unique(np.sort(sample)[np.arange(1, n_bands) * len(sample) // n_bands])


def split_into_bands(
    scores: np.ndarray, labels: np.ndarray, edges: np.ndarray
) -> pa.Table:
    """Return one chunk (a `BAND_CHUNK_SCHEMA` row) for each non-empty band.

    Each edge gets its own odd-numbered band. Its scores are all tied, so only their counts are
    stored, which keeps a very frequent score from overloading a task.
    """
    scores_by_class = {
        "positive": np.sort(scores[labels == 1]),
        "negative": np.sort(scores[labels == 0]),
    }
    band_ids = {
        name: edges.searchsorted(sorted_scores, "left")
        + edges.searchsorted(sorted_scores, "right")
        for name, sorted_scores in scores_by_class.items()
    }
    nonempty_bands = np.flatnonzero(
        np.bincount(np.concatenate(list(band_ids.values())))
    )
    chunks = {"band": nonempty_bands}
    for name, sorted_scores in scores_by_class.items():
        counts = np.bincount(band_ids[name], minlength=2 * len(edges) + 1)[
            nonempty_bands
        ]
        offsets = np.append(0, np.cumsum(counts * (nonempty_bands % 2 == 0))).astype(
            np.int32
        )
        chunks[f"{name}s"] = counts
        chunks[f"{name}_scores"] = pa.ListArray.from_arrays(
            offsets, sorted_scores[band_ids[name] % 2 == 0]
        )
    return pa.table(chunks)


def roc_areas(chunks: DataFrame, group_cols: Sequence[str], n_tasks: int) -> DataFrame:
    """Compute `roc_auc` per group, as in `ranking.areas`. A group's chunks must share edges."""
    keys = [*group_cols, "band"]

    def summarize_band(band: pa.Table) -> pa.Table:
        positive_scores, negative_scores = (
            np.sort(pc.list_flatten(band[name]).to_numpy())
            for name in ("positive_scores", "negative_scores")
        )
        n_concordant = negative_scores.searchsorted(positive_scores, "left").sum()
        n_discordant = positive_scores.searchsorted(negative_scores, "left").sum()
        class_counts = {
            name: [pc.sum(band[name]).as_py()] for name in ("positives", "negatives")
        }
        return pa.table(
            {
                **{key: band[key][:1] for key in keys},
                **class_counts,
                "lead": [n_concordant - n_discordant],
            }
        )

    count_fields = (
        StructField(name, LongType()) for name in ("positives", "negatives", "lead")
    )
    schema = StructType([*chunks.select(*keys).schema, *count_fields])
    band_stats = (
        chunks.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(summarize_band, schema)
    )

    positives = col("positives")
    negatives = col("negatives")
    tp = F.sum(positives).over(Window.partitionBy(*group_cols).orderBy(desc("band")))
    pair_counts = band_stats.withColumn(
        "won", negatives * (tp - positives / 2) + col("lead") / 2
    )
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return pair_counts.groupBy(*group_cols).agg(
        ratio(F.sum("won"), n_pairs).alias("roc_auc")
    )
