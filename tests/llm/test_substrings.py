import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    sha256,
    spaced_words,
    stored,
)
from tests.support import assert_same_rows
from wardline.llm.reports import repeated_passage_report
from wardline.llm.substrings import DIFFERENCE_COVERS, remove_duplicate_substrings


def reference_substring_dedup(rows, window=20):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        words, removed_positions = spaced_words(text), removed_by_doc.setdefault(
            (doc_id, text), set()
        )
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
    for doc_id, text in rows:
        words, removed_positions = spaced_words(text), removed_by_doc.get(
            (doc_id, text), ()
        )
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(retained_words)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [20, 50, 3])
def test_removes_duplicate_substrings_at_any_offset(spark, window):
    rng, rows = random.Random(window), []
    for passage_id in range(600):
        passage = generate_text(window - 1 + passage_id % 3, seed=passage_id)
        for doc_id in rng.sample(range(passage_id, 6000, 600), 2):
            prefix, suffix = (
                generate_text(rng.randrange(32), rng.random()) for _ in range(2)
            )
            rows.append((doc_id, f"{prefix}\n{passage}\t{suffix}"))
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows), window),
        reference_substring_dedup(rows, window),
    )


def test_edge_cases_match_reference(spark):
    passage = generate_text(25, seed=0)
    rows = [
        *EDGE_CASE_ROWS,
        *((None, passage), (1, passage), (1, passage), (2, passage), (2, passage)),
        *(
            (3, passage.upper()),
            (4, "la " * 5000),
            (5, " ".join([generate_text(100_000, seed=1)] * 2)),
        ),
        *(
            (doc_id, f"{generate_text(doc_id % 17, doc_id)} {passage}")
            for doc_id in range(10, 500)
        ),
    ]
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows)),
        reference_substring_dedup(rows),
    )


def test_keeps_one_occurrence_when_texts_share_a_doc_id(spark):
    rows = [(1, f"{word} {generate_text(20, seed=0)}") for word in ("one", "other")]
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows)).select(
            "n_removed"
        ),
        [(0,), (20,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_repeated_passage_report_matches_reference(spark, larger_dir):
    expected = reference_substring_dedup(
        stored(larger_dir, "documents", "doc_id", "text")
    )
    digests = [
        (*counts, sha256(deduplicated_text)) for *counts, deduplicated_text in expected
    ]
    assert_same_rows(repeated_passage_report(spark, larger_dir), digests)
