"""Divide-and-conquer BPE encoding, plus decoding, using a tokenizer file from `tokenizers`.

Long texts are recursively bisected into short chunks, ignoring word boundaries. Spark distributes
the chunks across tasks, `leaves` encodes them, and `splicing` merges the resulting tokens.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    collect_list,
    count,
    explode,
    length,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from wardline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_list_array,
    slice_by_weight,
)
from wardline.llm.leaves import TOKEN_IDS_TYPE, LeafEncoder
from wardline.llm.splicing import EncodedSegment, merge_segments
from wardline.llm.tasks import (
    CHUNK_BYTES,
    null_to_empty,
    apply_text_udf,
    broadcast_model,
)
from wardline.sources.storage import read_bytes, subpath

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_CHUNK_CHARS = 1 << 14


def default_tokenizer_path() -> str:
    """Return the URI of the word-level BPE tokenizer in `TOKENIZER_DIR`."""
    directory = os.environ["TOKENIZER_DIR"]
    uri = directory if "://" in directory else f"file://{os.path.abspath(directory)}"
    return subpath(uri, TOKENIZER_FILE)


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from any file system and disable truncation and padding."""
    tokenizer = Tokenizer.from_buffer(read_bytes(spark, path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, piece_chars: int = MAX_CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text, without adding special tokens.

    Texts of up to `piece_chars` code points are encoded as a single chunk, without a shuffle.
    Each input row produces one output row, including duplicates and rows with a null ID. Null or
    empty text produces no tokens, and an empty DataFrame produces no rows.
    """
    encoder = broadcast_model(docs_df.sparkSession, LeafEncoder(tokenizer))
    ids = apply_text_udf(
        "text", lambda texts: encoder.value.encode(texts), "array<int>"
    ).alias("ids")
    texts_df = docs_df.select("doc_id", null_to_empty("text").alias("text"))
    is_long = length("text") > piece_chars

    def split_texts(long_texts: pa.Array) -> pa.Array:
        chunks = [
            list(_bisect_text(text, piece_chars)) for text in long_texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    exploded_chunks = posexplode_outer(
        apply_text_udf("text", split_texts, "array<string>")
    ).alias("place", "text")
    chunks_df = texts_df.where(is_long).select(
        "doc_id", sha2("text", 256).alias("digest"), exploded_chunks
    )
    # This shuffle distributes each text's chunks and ensures duplicate rows are encoded only once.
    deduped_df = chunks_df.groupBy(*chunks_df.columns).agg(
        count("*").cast("int").alias("n_rows")
    )
    merged_df = (
        deduped_df.select(
            "doc_id", "digest", "n_rows", struct("place", "text", ids).alias("piece")
        )
        .groupBy("doc_id", "digest", "n_rows")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .select(
            array_repeat("doc_id", "n_rows").alias("rows"),
            _merge_encoded_chunks("pieces", encoder),
        )
        .select(explode("rows").alias("doc_id"), "ids")
    )
    return texts_df.where(~is_long).select("doc_id", ids).unionByName(merged_df)


def decode_token_ids(
    spark: SparkSession, ids: Column | str, tokenizer: Tokenizer
) -> Column:
    """Decode in-vocabulary token IDs to text, keeping special tokens.

    If the tokenizer has no decoder, the raw token strings are joined with spaces.
    Null and empty arrays decode to an empty string.
    """
    decoder = broadcast_model(spark, _Decoder(tokenizer))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_weight(unpack_list_array(batch)[1], CHUNK_BYTES // 4):
                yield decoder.value.decode(batch[chunk])

    return arrow_udf(decode, "string")(ids)


def _bisect_text(text: str, piece_chars: int) -> Iterator[str]:
    if len(text) <= piece_chars:
        yield text
    else:
        yield from _bisect_text(text[: len(text) // 2], piece_chars)
        yield from _bisect_text(text[len(text) // 2 :], piece_chars)


def _merge_encoded_chunks(chunks_col: str, encoder: Broadcast) -> Column:
    def merge_row(row: pa.ListScalar) -> np.ndarray:
        segments = [
            EncodedSegment(chunk["text"].as_py(), chunk["ids"].values.to_numpy())
            for chunk in row
        ]
        return merge_segments(segments, encoder.value.encode_few).ids

    def merge_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(merge_row, batch), TOKEN_IDS_TYPE)

    return arrow_udf(merge_batches, "array<int>")(chunks_col).alias("ids")


class _Decoder:
    """Wraps the tokenizer's decoder, falling back to a vocabulary lookup if it has none."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = None if tokenizer.decoder is None else tokenizer
        n_ids = max(tokenizer.get_vocab().values()) + 1
        self.spellings = pa.array(map(tokenizer.id_to_token, range(n_ids)), pa.string())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = unpack_list_array(id_lists)
        if self.tokenizer is None:
            return pc.binary_join(
                to_list_array(self.spellings.take(ids), lengths_to_offsets(lengths)),
                " ",
            )
        rows = to_list_array(ids, lengths_to_offsets(lengths)).to_pylist()
        texts = [self.tokenizer.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())
