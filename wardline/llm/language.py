"""Language identification: pick the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from wardline.llm.arrays import to_struct_array, slice_by_weight, iter_key_counts
from wardline.llm.ppm import MAX_ORDER, ContextTree, extract_grams
from wardline.llm.tasks import (
    Batches,
    map_chunks,
    null_to_empty,
    apply_text_udf,
    broadcast_model,
)
from wardline.sources.tables import materialize, union_all

UNDETERMINED = "und"
ORDER = 3
# Maximum n-grams per broadcast, at up to 48 bytes each. A larger tree is broadcast on its own.
MAX_GRAMS = 1_000_000
# At or above this score, a language is at least as likely as all others combined.
MIN_SCORE = 0.5

_CHUNKS_PER_AGGREGATION = 32
_PREDICTION_SCHEMA = "bits double, lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one PPM context tree per language, sorted by language name.

    Texts are scored against one language group from `groups` at a time.
    """

    order: int
    trees: Mapping[str, ContextTree]
    groups: list[list[str]]

    def only(self, group: list[str]) -> "LanguageModel":
        """Return a model restricted to the languages in `group`, with their trees in memory."""
        return LanguageModel(
            self.order, {lang: self.trees[lang] for lang in group}, [group]
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        grams, offsets = extract_grams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        is_nonempty = np.diff(offsets) > 0
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits_per_byte = tree.code_lengths(unique_grams)[inverse]
            bits[is_nonempty, column] = np.add.reduceat(
                bits_per_byte, offsets[:-1][is_nonempty]
            )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(texts)[has_letter]
            labels[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
            min_bits[has_letter] = bits.min(axis=1)
        return to_struct_array(
            bits=min_bits, lang_pred=pa.array(labels, pa.string()), score=scores
        )


class _LazyContextTrees(Mapping):
    """Mapping from language to context tree, loaded from materialized n-gram counts on access."""

    def __init__(self, counts: DataFrame, languages: list[str]):
        self.counts, self.languages = counts, languages

    def __getitem__(self, lang: str) -> ContextTree:
        if lang not in self.languages:
            raise KeyError(lang)
        table = (
            self.counts.where(col("lang") == lang)
            .select("order", "gram", "n")
            .toArrow()
        )
        return ContextTree(*(column.to_numpy() for column in table.columns))

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def __len__(self) -> int:
        return len(self.languages)


def fit_languages(
    docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicates.

    Contexts are up to `order` bytes long, and no n-grams are pruned. Languages are packed into
    groups of up to `max_grams` n-grams, which affects the number of scoring passes but not the
    predictions.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts = map_chunks(
        labelled, partial(_count_grams, order), "lang string, gram long, n long"
    )
    total = F.sum("n").alias("n")
    max_order_counts = materialize(partial_counts.groupBy("lang", "gram").agg(total))

    grams_by_order = array(
        *(col("gram") % (1 << 8 * (k + 1)) for k in range(order + 1))
    )
    counts = (
        max_order_counts.select(
            "lang", "n", posexplode(grams_by_order).alias("order", "gram")
        )
        .groupBy("lang", "order", "gram")
        .agg(total)
    )
    counts = materialize(counts.sortWithinPartitions("lang"))
    tree_sizes = dict(counts.groupBy("lang").count().collect())
    languages = sorted(tree_sizes)
    groups = slice_by_weight(
        np.array([tree_sizes[lang] for lang in languages], np.int64), max_grams
    )
    trees = _LazyContextTrees(counts, languages)
    return LanguageModel(order, trees, [languages[group] for group in groups])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text and return `doc_id`, `lang_pred` and `score`.

    The score is the language's posterior probability under a uniform prior. Ties go to the
    language whose name sorts first. Null text or text without letters gets `und` and a score of 0,
    as does every text if the model has no languages.

    Each row is classified independently by its text, including duplicates and rows with a null ID.
    Empty input yields no rows.
    """
    return _with_prediction(docs, model).select(
        "doc.doc_id", "guess.lang_pred", "guess.score"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose identified language scores at least `min_score`, preserving all columns."""
    is_confident = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return _with_prediction(docs, model).where(is_confident).select("doc.*")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row as a `doc` struct, with its best prediction across all groups in `guess`."""
    spark = docs.sparkSession
    digest = sha2(null_to_empty("text"), 256).alias("digest")
    group_models = (
        broadcast_model(spark, model.only(group)) for group in model.groups or [[]]
    )

    def predict_group(group_model: Broadcast) -> DataFrame:
        prediction = apply_text_udf(
            "text", lambda texts: group_model.value.predict(texts), _PREDICTION_SCHEMA
        )
        return docs.select(struct("*").alias("doc"), digest, prediction.alias("guess"))

    scored_docs = predict_group(next(group_models))
    other_predictions = []
    for group_model in group_models:
        other_predictions.append(
            materialize(
                predict_group(group_model).drop("doc").dropDuplicates(["digest"])
            )
        )
        group_model.destroy()
    if not other_predictions:
        return scored_docs
    candidates = union_all(other_predictions).where(col("guess.score") > 0)
    candidates = materialize(
        candidates.groupBy("digest").agg(collect_list("guess").alias("rivals"))
    )
    best = _select_best_prediction(sort_array(array_append("rivals", col("guess"))))
    prediction = when(col("rivals").isNotNull(), best).otherwise(col("guess"))
    return scored_docs.join(candidates, "digest", "left").withColumn(
        "guess", prediction
    )


def _select_best_prediction(predictions: Column) -> Column:
    """Take the first of the sorted group predictions and renormalize its score over all groups."""
    best = predictions[0]
    normalizer = aggregate(
        predictions,
        lit(0.0),
        lambda acc, pred: acc + F.pow(2, best.bits - pred.bits) / pred.score,
    )
    return best.withField("score", 1 / normalizer)


def _count_grams(order: int, batches: Batches) -> Batches:
    """Count the highest-order n-grams per language, pre-aggregating several chunks at a time."""
    while chunks := list(islice(batches, _CHUNKS_PER_AGGREGATION)):
        for lang in pa.Table.from_batches(chunks)["lang"].unique():
            text_arrays = (
                batch["text"].filter(pc.equal(batch["lang"], lang)) for batch in chunks
            )
            for grams, counts in iter_key_counts(
                extract_grams(texts, order)[0] for texts in text_arrays
            ):
                columns = {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams,
                    "n": counts,
                }
                yield pa.record_batch(columns)
