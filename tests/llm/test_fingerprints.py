import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from wardline.llm.arrays import unpack_string_array
from wardline.llm.fingerprints import (
    MAX_SCORE,
    WINDOW_BYTES,
    compute_entropy_scores,
    fingerprint,
    fit_rarity_ranks,
    fingerprint_similarity,
)


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity_ranks(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, *((n, generate_text(500, n)) for n in range(20))]
        )
    )


def test_rolling_entropy_matches_per_window_entropy():
    texts = [
        "a" * 40,
        "short",
        "",
        generate_text(30, seed=0) + " é😀",
        "".join(map(chr, range(48, 90))),
    ]
    expected = []
    for text_bytes in map(str.encode, texts):
        for start in range(len(text_bytes)):
            window = text_bytes[start : start + WINDOW_BYTES]
            probabilities = [n / WINDOW_BYTES for n in Counter(window).values()]
            score = -MAX_SCORE * sum(
                p * math.log(p, WINDOW_BYTES) for p in probabilities
            )
            is_full_window = len(window) == WINDOW_BYTES
            expected.append(
                pytest.approx(score, abs=10) if is_full_window else MAX_SCORE + 1
            )
    assert (
        compute_entropy_scores(*unpack_string_array(pa.array(texts))).tolist()
        == expected
    )


def test_entropy_scores_are_ranked_by_frequency(spark):
    ranks = fit_rarity_ranks(
        create_documents_df(
            spark, [(1, "a" * 500), (2, "".join(map(chr, range(48, 90))))]
        )
    )
    assert (ranks[0], ranks[MAX_SCORE]) == (MAX_SCORE, MAX_SCORE - 1)


def test_fingerprint_depends_only_on_text(spark, rarity):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        generate_text(n, seed=n) for n in range(1, 60)
    ]
    docs = create_documents_df(spark, enumerate(texts + texts[::-1] + texts[::3]))
    rows = docs.select("text", fingerprint("text", rarity)).collect()
    pairs = {(text or "", digest) for text, digest in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert ("", "") in pairs


def test_similarity_is_symmetric_and_reflects_text_overlap(spark, rarity):
    long_text = generate_text(200_000, seed=1)
    cases = [
        (generate_text(400, 1), generate_text(400, 1), 1, 1),
        (
            generate_text(400, 1),
            f"{generate_text(300, 1)} {generate_text(100, 2)}",
            0.6,
            0.9,
        ),
        (
            generate_text(400, 1),
            f"{generate_text(300, 2)} {generate_text(100, 1)}",
            0.1,
            0.4,
        ),
        (generate_text(400, 1), generate_text(400, 2), 0, 0.05),
        (
            long_text,
            f"{generate_text(100_000, 1)} {generate_text(100_000, 2)}",
            0.45,
            0.55,
        ),
        ("short", long_text, 0, 0),
        ("short", None, 0, 0),
        (None, "", 1, 1),
    ]
    pairs_df = create_documents_df(
        spark, cases, "one string, other string, low double, high double"
    )
    digests = [fingerprint(name, rarity) for name in ("one", "other")]
    scores = pairs_df.select(
        "low",
        fingerprint_similarity(*digests),
        fingerprint_similarity(*digests[::-1]),
        "high",
    ).collect()
    assert all(
        low <= forward == reverse <= high for low, forward, reverse, high in scores
    ), scores


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert docs.select(fingerprint("text", fit_rarity_ranks(docs))).collect() == []
