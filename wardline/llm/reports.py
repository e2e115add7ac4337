"""Report jobs that each run one operator on a corpus directory and return a summary row per text.

Large outputs, such as token ids and spans, are reported as SHA-256 digests so that two runs over
a corpus are cheap to compare. Call the operators directly for the full results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from wardline.llm.bpe import (
    decode_token_ids,
    default_tokenizer_path,
    encode_documents,
    load_tokenizer,
)
from wardline.llm.credentials import GENERIC_RULES, find_secrets
from wardline.llm.decontamination import find_contamination
from wardline.llm.extraction import extract_main_text
from wardline.llm.fingerprints import fingerprint, fit_rarity_ranks
from wardline.llm.jaccard import jaccard_components
from wardline.llm.language import fit_languages, identify_languages
from wardline.llm.license_templates import MENTIONS
from wardline.llm.licenses import find_licenses
from wardline.llm.likelihood import fit_corpus_model, score_documents
from wardline.llm.substrings import remove_duplicate_substrings
from wardline.llm.tables import BENCHMARK, DOCUMENTS, PAGES, read_and_rebalance
from wardline.sources.tables import read_table


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and from which items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each web page, with site boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, PAGES))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, at 85% Jaccard similarity on word 4-grams."""
    return jaccard_components(
        read_and_rebalance(spark, data_dir, DOCUMENTS), n=4, min_percent=85
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. The 20% `held_out` split is not trained on."""
    docs_df = read_and_rebalance(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(5)
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts for the generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        _sha256(format_spans(filter_spans(*generic_kinds))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability. The 10% `held_out` split is not trained on."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(10)
    model = fit_corpus_model(docs_df.where(~held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity digest, comparable within the same corpus."""
    docs_df = read_and_rebalance(spark, data_dir, DOCUMENTS)
    return docs_df.select(
        "doc_id", fingerprint("text", fit_rarity_ranks(docs_df)).alias("fingerprint")
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_path or default_tokenizer_path())
    return encode_documents(
        read_and_rebalance(spark, data_dir, DOCUMENTS), tokenizer
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(decode_token_ids(spark, "ids", tokenizer)).alias("decoded_sha256"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in duplicate passages, and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, bare license mentions and best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    mentions = F.filter(
        matches, lambda match: match.label.isin([label for label, _ in MENTIONS])
    )
    return find_licenses(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        _array_size(mentions).alias("n_base"),
        array_min(mentions.start).alias("first_word"),
        array_max(mentions.start).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the first of `n_folds` folds. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
