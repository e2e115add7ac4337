"""Document log-likelihood scoring with a neural language model trained on a corpus.

Spark counts every token in the corpus. The most frequent tokens get dedicated symbols in a
`LogBilinear` network. The rest are grouped into suffix classes with one symbol per class, whose
probability is split among its tokens by their exact counts. A single unknown token keeps its
smoothed probability in every context, so the model is normalized over the full vocabulary plus
that token. Tokens are identified by their 64-bit hashes.
"""

import copy
import math
import zlib
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from wardline.functions.numbers import fill_zero
from wardline.llm.arrays import (
    to_list_array,
    to_struct_array,
    unpack_string_array,
    lookup_sorted,
)
from wardline.llm.bilinear import LogBilinear
from wardline.llm.hashing import hash_bytes
from wardline.llm.shuffles import staged
from wardline.llm.tasks import (
    Batches,
    collect_top_by_weight,
    map_chunks,
    null_to_empty,
    apply_text_udf,
    broadcast_model,
)
from wardline.llm.words import LOWER_CASE, split_words

SMOOTHING = 0.1
N_SYMBOLS = 128 * 128
# Number of suffix classes for tokens without a dedicated symbol, assigned by hashing the suffix.
N_SUFFIXES = 4096
SUFFIX_BYTES = 3
# Maximum number of token counts to broadcast. Counts for rarer tokens are fetched with a join.
MAX_BROADCAST_TOKENS = 1 << 19
# Approximate number of tokens in the single-task warm-up. All tasks then start from the same
# pretrained embeddings, without which averaging their weights would be meaningless.
WARM_UP_TOKENS = 2_000_000

# End-of-sequence token appended to every text.
EOS_TOKEN = 0

_CHUNKS_PER_AGGREGATION = 16
_SCORES_SCHEMA = "n_tokens long, base double, lift double, unlisted array<struct<token:long, gain:float>>"


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes (with `EOS_TOKEN` after each text), suffix classes and text offsets."""
    words = split_words(texts, LOWER_CASE)
    data, byte_offsets = unpack_string_array(words.values)
    suffix_lengths = np.minimum(np.diff(byte_offsets), SUFFIX_BYTES)
    suffix_ids = (
        hash_bytes(data, byte_offsets[1:] - suffix_lengths, suffix_lengths) % N_SUFFIXES
    ).astype(np.int32)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], EOS_TOKEN)
    suffix_ids = np.insert(suffix_ids, words.bounds[1:], EOS_TOKEN)
    return tokens, suffix_ids, words.bounds + np.arange(len(words.bounds))


class Lexicon:
    """Token-to-symbol mapping, with counts for the most frequent tokens.

    `top_tokens` must be sorted by descending count. `suffix_counts` is the total smoothed count of
    each suffix class. `masses` holds the smoothed count of each symbol: dedicated token symbols
    first, followed by the suffix classes of the remaining tokens.
    """

    def __init__(self, top_tokens: pa.Table, suffix_counts: np.ndarray, n_symbols: int):
        tokens, suffix_ids, counts = (
            top_tokens[name].to_numpy() for name in ("token", "ending", "n")
        )
        self.ranks = np.argsort(tokens)
        token_masses = counts[:n_symbols] + SMOOTHING
        self.tokens, self.counts, self.n_own = (
            tokens[self.ranks],
            counts[self.ranks],
            len(token_masses),
        )

        suffix_masses = suffix_counts - np.bincount(
            suffix_ids[:n_symbols], token_masses, N_SUFFIXES
        )
        used_suffixes = np.argsort(-suffix_masses, kind="stable")[
            : np.count_nonzero(suffix_masses >= 1)
        ]
        self.masses = (
            np.append(token_masses, suffix_masses[used_suffixes])
            if suffix_counts.any()
            else np.array([SMOOTHING])
        )
        # Unused suffix classes occur only for unknown tokens. As context, map them to the rarest symbol.
        self.ending_symbols = np.full(N_SUFFIXES, len(self.masses) - 1)
        self.ending_symbols[used_suffixes] = len(token_masses) + np.arange(
            len(used_suffixes)
        )

    def look_up(
        self, tokens: np.ndarray, suffix_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens not in the lexicon have a count of 0."""
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        found, indices = lookup_sorted(self.tokens, unique_tokens)
        ranks = np.full(len(unique_tokens), self.n_own)
        counts = np.zeros(len(unique_tokens), np.int64)
        ranks[found], counts[found] = self.ranks[indices], self.counts[indices]
        ranks = ranks[inverse]
        return (
            np.where(ranks < self.n_own, ranks, self.ending_symbols[suffix_ids]),
            counts[inverse],
        )


@dataclass(frozen=True)
class CorpusModel:
    """Corpus token counts (`token`, `n`), plus the bounded-size lexicon and network to broadcast."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    network: LogBilinear


def fit_corpus_model(
    docs: DataFrame,
    n_symbols: int = N_SYMBOLS,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> CorpusModel:
    """Count tokens and train the network on all texts, including duplicate rows.

    Text is split on ASCII whitespace and ASCII-lowercased. Every text ends with an EOS token, even
    if it is null or empty. Each task trains on its own partition and the weights are averaged, so
    the network, unlike the counts, depends slightly on the partitioning.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    partial_counts = map_chunks(texts, _count_tokens, "token long, ending int, n long")
    counts = staged(
        partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))
    )
    suffix_totals = np.zeros((N_SUFFIXES, 2), np.int64)
    for suffix_id, *sums in (
        counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    ):
        suffix_totals[suffix_id] = sums
    n_tokens, n_distinct = suffix_totals.sum(axis=0).tolist()

    top_tokens = collect_top_by_weight(counts, col("n"), broadcast_tokens)
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    lexicon = Lexicon(
        top_tokens, suffix_totals[:, 0] + SMOOTHING * suffix_totals[:, 1], n_symbols
    )
    network = LogBilinear(lexicon.masses)

    if n_tokens:
        n_buckets = math.ceil(n_tokens / WARM_UP_TOKENS)
        warm_up_sample = texts.where(
            pmod(xxhash64("text"), lit(n_buckets)) == 0
        ).distinct()
        _train(
            warm_up_sample.repartition(1).sortWithinPartitions(F.hash("text")),
            lexicon,
            network,
        )
        _train(texts, lexicon, network)
    return CorpusModel(counts, n_tokens, n_distinct, lexicon, network)


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score each document and return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. Both scores are log10 probabilities of the full
    text: `score` uses the network, and `base_score` uses only the smoothed unigram counts. A model
    fitted on an empty corpus scores every text as 0.

    Each row is scored independently, including duplicates and rows with a null ID. Null or empty
    text is scored as a single EOS token. Empty input yields no rows.
    """
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    model_broadcast = broadcast_model(docs.sparkSession, (model.lexicon, model.network))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        lexicon, network = model_broadcast.value
        tokens, suffix_ids, offsets = tokenize_texts(texts)
        symbols, counts = lexicon.look_up(tokens, suffix_ids)
        log_lifts = network.log_lifts(symbols, offsets) / math.log(10)
        missing_indices = np.flatnonzero(counts == 0)
        deferred_lifts = to_struct_array(
            token=tokens[missing_indices],
            gain=log_lifts[missing_indices].astype(np.float32),
        )
        log_lifts[missing_indices] = 0
        return to_struct_array(
            n_tokens=np.diff(offsets),
            base=np.add.reduceat(
                np.log10((counts + SMOOTHING) / smoothed_total), offsets[:-1]
            ),
            lift=np.add.reduceat(log_lifts, offsets[:-1]),
            unlisted=to_list_array(
                deferred_lifts, np.searchsorted(missing_indices, offsets)
            ),
        )

    scored_docs = docs.select(
        "doc_id", apply_text_udf("text", score_batch, _SCORES_SCHEMA).alias("scores")
    )
    row_id = monotonically_increasing_id().alias("row_no")
    raw_scores = staged(scored_docs.select("doc_id", "scores.*", row_id))

    # Tokens missing from the lexicon were scored as unknown. Correct those seen in the corpus.
    corrections = (
        raw_scores.select("row_no", inline("unlisted"))
        .join(model.counts, "token")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("n") / SMOOTHING + 1)).alias("more"),
            F.sum("gain").alias("gain"),
        )
    )
    base_score = col("base") + fill_zero("more")
    raw_scores = raw_scores.withColumn("n_listed", col("n_tokens") - size("unlisted"))
    return raw_scores.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + fill_zero("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("lift") + fill_zero("gain")).alias("score"),
    )


def _count_tokens(batches: Batches) -> Batches:
    keys = ["token", "ending"]
    token_batches = (
        pa.record_batch(list(tokenize_texts(batch["text"])[:2]), keys)
        for batch in batches
    )
    while chunks := list(islice(token_batches, _CHUNKS_PER_AGGREGATION)):
        groups = pa.Table.from_batches(chunks).group_by(keys, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select([*keys, "count_all"])
        yield from counts.rename_columns([*keys, "n"]).to_batches()


def _train(texts: DataFrame, lexicon: Lexicon, network: LogBilinear) -> None:
    """Train for one epoch and update `network` with the token-weighted mean of the task weights."""
    model_broadcast = broadcast_model(texts.sparkSession, (lexicon, network))
    n_rows, n_cols = network.weights.shape

    def train_partition(batches: Batches) -> Batches:
        local_lexicon = model_broadcast.value[0]
        local_network = copy.copy(model_broadcast.value[1])
        n_tokens = 0
        for batch in batches:
            tokens, suffix_ids, offsets = tokenize_texts(batch["text"])
            # Seed from the data so that task retries are deterministic.
            rng = np.random.default_rng(zlib.crc32(tokens))
            local_network.train(
                local_lexicon.look_up(tokens, suffix_ids)[0], offsets, rng
            )
            n_tokens += len(tokens)
        if n_tokens:
            values = to_list_array(
                local_network.weights.ravel(), np.arange(n_rows + 1) * n_cols
            )
            columns = {
                "row": np.arange(n_rows),
                "n": np.full(n_rows, n_tokens),
                "values": values,
            }
            yield pa.record_batch(columns)

    partition_weights = map_chunks(
        texts, train_partition, "row long, n long, values array<float>"
    )
    means = (F.sum(col("values")[i] * col("n")) / F.sum("n") for i in range(n_cols))
    rows, *columns = (
        column.to_numpy()
        for column in partition_weights.groupBy("row").agg(*means).toArrow()
    )
    network.weights[rows] = np.column_stack(columns)
    model_broadcast.destroy()
