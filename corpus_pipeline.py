"""Pipeline that turns a table of raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last return the `documents` schema. Results are materialized to shared storage between stages,
so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from wardline.llm.bpe import (
    decode_token_ids,
    default_tokenizer_path,
    encode_documents,
    load_tokenizer,
)
from wardline.llm.cli import main
from wardline.llm.credentials import redact_secrets
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.jaccard import drop_near_duplicates
from wardline.llm.language import fit_languages, keep_identified
from wardline.llm.shuffles import staged
from wardline.llm.tables import BENCHMARK, DOCUMENTS, read_and_rebalance
from wardline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    The model is trained on rows with a `lang` label; if there are none, all rows are dropped. The
    filter depends only on `text`: other columns may be null, and duplicates get the same result.
    """
    return keep_identified(_select_document_columns(docs), fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (word 5-gram Jaccard >= 0.8) and keep the lowest id per cluster.

    Duplicate rows are kept once. Rows with no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages from `sf_dir`.

    The filter depends only on `text`. Rows with null or empty text are kept.
    """
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, BENCHMARK)
    )


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = _select_document_columns(docs).withColumn(
        "text", redact_secrets("text")
    )
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` per row; null or empty text yields no tokens.

    `decoded_sha256` hashes the decoded text so that consumers can verify their tokenizer matches.
    """
    tokenizer = load_tokenizer(spark, default_tokenizer_path())
    return encode_documents(docs, tokenizer).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(decode_token_ids(spark, "ids", tokenizer), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", blank_out_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_and_rebalance(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the columns in the `documents` schema."""
    return docs.select(*DOCUMENTS.types)


if __name__ == "__main__":
    main(jobs=[run])
