import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    sha256,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm.bpe import decode_token_ids, encode_documents
from wardline.llm.leaves import LeafEncoder
from wardline.llm.reports import token_report
from wardline.llm.splicing import EncodedSegment, merge_segments

# Fragments whose tokenization depends on the surrounding context.
TEXT_FRAGMENTS = [
    *(
        "a",
        "a" * 70,
        "ab" * 45,
        "the",
        "'",
        "'re",
        "'s",
        "!" * 50,
        "'" * 9,
        "1",
        " ",
        " " * 90,
    ),
    *(
        "<|endoftext|>",
        "<|end",
        "e\u0301",
        "\u0316" * 80,
        "\u0301",
        "Σ",
        "İ",
        "😀",
        "漢字",
        "\u00a0",
    ),
    *("\u1100", "\u1161", "\u11a8", "\n", "\x1c", "\x85"),
]


def load_named_tokenizer(name="word_bpe_49k") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json")))


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def tokenizer(request):
    return load_named_tokenizer(request.param)


def awkward_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 2 + seed % 9), k=50))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merge_segments_handles_arbitrary_split_points(tokenizer):
    def encode(texts):
        return [
            np.array(reference_round_trip(tokenizer, text)[0], np.int32)
            for text in texts
        ]

    for seed in range(200):
        text = awkward_text(seed)
        offsets = [
            0,
            *sorted(random.Random(seed).sample(range(len(text)), 5)),
            len(text),
        ]
        texts = [text[start:end] for start, end in zip(offsets, offsets[1:])]
        merged = merge_segments(list(map(EncodedSegment, texts, encode(texts))), encode)
        assert merged.ids.tolist() == reference_round_trip(tokenizer, text)[0], seed


def assert_encoder_matches_reference(tokenizer, texts):
    encoded = LeafEncoder(tokenizer).encode(pa.array(texts, pa.string())).to_pylist()
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    rows = zip(texts, encoded, expected, strict=True)
    assert [text for text, ids, encoding in rows if ids != encoding.ids] == []


def test_only_word_tokenizer_uses_batched_merges():
    assert LeafEncoder(load_named_tokenizer()).merges is not None
    assert LeafEncoder(load_named_tokenizer("byte_bpe_50k")).merges is None


def test_encoder_matches_reference_across_unicode_characters():
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    texts = [f"{char} A{char}{char}b 1{char}-{char}" for char in characters]
    assert_encoder_matches_reference(load_named_tokenizer(), texts)


def test_tied_merges_apply_leftmost_first(tokenizer):
    rng = random.Random(0)
    texts = [
        unit * repeats
        for unit in ("a", "ha", "!", "é", "7")
        for repeats in range(1, 60)
    ]
    for alphabet in ("ab", "ol", "eint", "aA.!1", "thÉß漢"):
        texts += ["".join(rng.choices(alphabet, k=1 + n % 50)) for n in range(500)]
    assert_encoder_matches_reference(
        tokenizer, texts + list(map(awkward_text, range(100)))
    )


@pytest.mark.parametrize(
    "texts", [[], [""], [" ", "a"], ["it's"], ["<|endoftext|>", ""]]
)
def test_encoder_handles_degenerate_batches(texts):
    assert_encoder_matches_reference(load_named_tokenizer(), texts)


def test_round_trip_matches_reference_on_edge_cases(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, *((seed, awkward_text(seed)) for seed in range(30))]
    rows += [
        (-1, generate_text(30_000, 0)),
        (-2, "a" * 20_001),
        *[(None, generate_text(200, 1))] * 2,
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), tokenizer, piece_chars=500
    )
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("back", decode_token_ids(spark, "ids", tokenizer)),
        expected,
    )


def test_handles_empty_input_and_null_token_ids(spark, tokenizer):
    assert encode_documents(create_documents_df(spark, []), tokenizer).collect() == []
    no_tokens_df = create_documents_df(spark, [(None,), ([],)], "tokens array<int>")
    assert no_tokens_df.select(
        decode_token_ids(spark, "tokens", tokenizer)
    ).collect() == [("",), ("",)]


def test_token_report_matches_reference(spark, sample_dir):
    tokenizer, expected = load_named_tokenizer(), []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(tokenizer, text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(token_report(spark, sample_dir), expected)
