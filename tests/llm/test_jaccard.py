import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    generate_text,
    spaced_words,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm import candidates, jaccard, ngram_order
from wardline.llm.components import connected_components
from wardline.llm.jaccard import drop_near_duplicates, jaccard_components
from wardline.llm.reports import near_duplicate_report


def ngrams(text, n):
    words = spaced_words(lower_ascii(text))
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return {tuple(words[start : start + n]) for start in starts}


def reference_jaccard_components(rows, n, threshold_pct):
    shingles = [ngrams(text, n) for _, text in rows]
    components = {i: {i} for i in range(len(rows))}
    eligible_indices = [i for i in components if shingles[i] and rows[i][0] is not None]
    for left, right in combinations(eligible_indices, 2):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[i]), min(rows[member][0] for member in components[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = ["new"] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicates(n_docs, seed):
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(length, seed + length, n_different=30) for length in (12, 40, 90)
    ]
    while len(texts) < n_docs:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(7), rng))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_handles_edge_cases_and_pairs_at_exact_threshold(spark):
    words = generate_text(24, seed=0).split()
    long_text = generate_text(100_000, seed=1)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (1, " ".join(words)),
            (2, " ".join(words[:20]).upper()),
            (3, " ".join(words[5:])),
        ),
        *(
            (4, "One  ID"),
            (5, "a row without an id"),
            (6, long_text),
            (7, long_text + " more"),
        ),
    ]
    expected = reference_jaccard_components(rows, 5, 80)
    assert {(2, 16, 1), (3, 15, 3), (9005, 1, 4), (9005, 1, 9005), (None, 1, None)} <= {
        *expected
    }
    assert_same_rows(jaccard_components(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("n, percent", [(4, 85), (2, 70)])
def test_matches_reference_with_tiling_hot_ngrams_and_short_signatures(
    spark, monkeypatch, n, percent
):
    monkeypatch.setattr(candidates, "TILE_SIDE", 7)
    monkeypatch.setattr(candidates, "SIGNATURE_WORDS", 1)
    monkeypatch.setattr(jaccard, "FIRST_PARTNERS", 1)
    monkeypatch.setattr(ngram_order, "PROBE_EVERY", 4)
    monkeypatch.setattr(ngram_order, "HOT_DOCUMENTS", 40)
    rows = generate_near_duplicates(400, seed=n)
    result_df = jaccard_components(create_documents_df(spark, rows), n, percent)
    assert_same_rows(result_df, reference_jaccard_components(rows, n, percent))


def test_large_cluster_verifies_few_pairs_per_document(spark, monkeypatch):
    pair_counts = []
    original_similar = jaccard._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard, "_similar", spy_similar)
    rng = random.Random(0)
    base_text = generate_text(300, seed=0)
    rows = [
        (n, f"{apply_random_edits(base_text, 2, rng)} copy{n}") for n in range(3000)
    ]
    components_df = (
        jaccard_components(create_documents_df(spark, rows))
        .select("component_id")
        .distinct()
    )
    assert components_df.collect() == [(0,)] and sum(pair_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2, generate_text(99, 0)),
        (1, generate_text(100, 0)),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    rows.remove((2, generate_text(99, 0)))
    rows.remove((9004, "the same row twice"))
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows)


def test_connected_components_handles_long_chain(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = create_documents_df(
        spark, [*zip(nodes, nodes[1:]), (70, 80), (90, 90)], "left long, right long"
    )
    expected = [*((node, 0) for node in range(1, 60)), (80, 70)]
    assert_same_rows(connected_components(edges_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_report_matches_reference(spark, sample_dir):
    expected = reference_jaccard_components(
        stored(sample_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_same_rows(near_duplicate_report(spark, sample_dir), expected)
