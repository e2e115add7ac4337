import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, stored
from tests.support import assert_same_rows
from wardline.llm.language import fit_languages, identify_languages, keep_identified
from wardline.llm.reports import language_report

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = [
    "the cat sat on the mat with the other cats",
    "where there is a will there is a way",
]
GERMAN = ["die Katze saß auf der Matte", "wo ein Wille ist, ist auch ein Weg für sie"]
TRAINING_ROWS = [
    *((text, "en") for text in ENGLISH),
    *((text, "de") for text in GERMAN),
    *((None, "fr"), ("", "es"), ("no label", None)),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def iter_contexts_and_bytes(text, order):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield [padded[start:pos] for start in range(pos - order, pos + 1)], padded[pos]


def reference_code_length(training_texts, text, order):
    counts, bits = defaultdict(Counter), 0.0
    for training_text in training_texts:
        for contexts, byte in iter_contexts_and_bytes(training_text, order):
            for context in contexts:
                counts[context][byte] += 1
    for contexts, byte in iter_contexts_and_bytes(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = len(byte_counts) + sum(
                n for b, n in byte_counts.items() if b not in excluded
            )
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = ["the way of the cat", "", "Straße 😀 und Weg", "t", ""]
    expected = [
        [
            reference_code_length(training_texts, text, model.order)
            for training_texts in (GERMAN, ENGLISH)
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_grams", [40, 10_000])
def test_probabilities_sum_to_one_in_pruned_trees(spark, max_grams):
    pruned_model = fit_languages(
        create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), 3, max_grams
    )
    for tree in pruned_model.trees.values():
        for context in (b"the", b"xhe", b"\xff\xff\xff", b"qqq"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_trees_exceeding_broadcast_limit_are_not_pruned(spark):
    grouped_model = fit_languages(
        create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), 3, 40
    )
    text = "the Weg of a cat"
    expected = [
        reference_code_length(training_texts, text, 3)
        for training_texts in (GERMAN, ENGLISH)
    ]
    assert grouped_model.code_lengths(pa.array([text]))[0] == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [1, 400])
def test_grouping_languages_does_not_change_results(spark, max_grams):
    relabelled_rows = [(text, "en-twin") for text in ENGLISH]
    training_df = create_documents_df(
        spark,
        [*TRAINING_ROWS, *relabelled_rows, ("de kat zat op de mat", "nl")],
        LABELLED_SCHEMA,
    )
    baseline_model = fit_languages(training_df)
    grouped_model = fit_languages(training_df, 3, max_grams)
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "at"), (2, "the cat"), (3, "de kat"), (4, "ein Weg")],
    )
    for transform in (identify_languages, keep_identified):
        assert_same_rows(
            transform(docs, grouped_model), transform(docs, baseline_model).collect()
        )
    assert len(grouped_model.groups) > len(baseline_model.groups) == 1


def test_handles_edge_cases(spark, model):
    long_text = "the other way " * 1000 + "auch ein Weg " * 100_000
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 😀"), (2, long_text)]
    )
    rows = identify_languages(docs, model).collect()
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert_same_rows(
        undetermined, [(doc_id, 0.0) for doc_id in (9001, 9002, 9003, None, 1)]
    )
    assert (2, "de", 1.0) in rows and len(rows) == len(EDGE_CASE_ROWS) + 2
    identified_df = keep_identified(docs, model)
    assert identified_df.columns == docs.columns and identified_df.count() == len(
        rows
    ) - len(undetermined)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        create_documents_df(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "sam")]), tied_model
    ).collect() == [(1, "x", 0.5)]


def test_handles_empty_documents_or_training_data(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_languages(create_documents_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        create_documents_df(spark, [(1, "a")]), empty_model
    ).collect() == [(1, "und", 0)]


def test_held_out_accuracy(spark, larger_dir):
    labels = dict(stored(larger_dir, "documents", "doc_id", "lang"))
    rows = language_report(spark, larger_dir).where("held_out").collect()
    assert 0.15 < len(rows) / len(labels) < 0.25
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.95
