import math
import zlib
from collections import Counter

import numpy as np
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
from wardline.llm.bilinear import (
    CONTEXT_SIZE,
    EMBEDDING_DIM,
    NOISE_SAMPLES,
    LogBilinear,
)
from wardline.llm.likelihood import fit_corpus_model, score_documents
from wardline.llm.reports import likelihood_report


def tokens(text):
    return [*spaced_words(lower_ascii(text)), None]


def reference_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(math.log10((n + 0.1) / total) for n in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), base_score


def make_random_network():
    rng = np.random.default_rng(0)
    network = LogBilinear(rng.uniform(1, 50, 30))
    network.weights[:] = rng.normal(0, 0.4, network.weights.shape)
    return network, rng


def test_next_symbol_probabilities_sum_to_one():
    network, _ = make_random_network()
    sequences = np.array([[3, 7, symbol] for symbol in range(30)])
    log_lifts = network.log_lifts(sequences.ravel(), np.arange(0, 91, 3))[2::3]
    frequencies = np.diff(network.cumulative) / network.cumulative[-1]
    assert np.ptp(log_lifts) > 1 and frequencies @ np.exp(log_lifts) == pytest.approx(
        1, abs=1e-5
    )


def test_contrastive_loss_gradients_match_finite_differences():
    network, rng = make_random_network()
    vectors = network.weights[:, :-1].astype(float)
    contexts = network.first_input + rng.integers(0, 31, (2, 3, CONTEXT_SIZE))
    targets = rng.integers(0, 30, (2, 3))
    shared_samples = rng.integers(0, 35, (2, 4))
    token_mask = np.array([[True, True, True], [True, True, False]])

    def compute_loss(vectors):
        total = 0
        for group, token in np.argwhere(token_mask):
            predicted = (
                vectors[contexts[group, token]].ravel()
                @ vectors[network.first_matrix :]
            )
            candidates = vectors[[targets[group, token], *shared_samples[group]]]
            odds = np.exp(candidates @ predicted) / NOISE_SAMPLES
            total += np.log1p(1 / odds[:2]).sum() + np.log1p(odds[2:]).sum()
        return total

    gradient = np.zeros_like(vectors)
    step = rng.normal(0, 1e-6, vectors.shape)
    for row_indices, row_gradients in network.gradients(
        vectors, contexts, targets, shared_samples, token_mask
    ):
        np.add.at(
            gradient, row_indices.ravel(), row_gradients.reshape(-1, EMBEDDING_DIM)
        )
    central_difference = (
        compute_loss(vectors + step) - compute_loss(vectors - step)
    ) / 2
    assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-5)


def test_network_learns_word_order(spark):
    def make_sequence(start, step):
        return " ".join(f"w{(start + step * n) % 50}" for n in range(200 + start))

    model = fit_corpus_model(
        create_documents_df(spark, [(n, make_sequence(n, 1)) for n in range(400)])
    )
    eval_df = create_documents_df(
        spark, [(1, make_sequence(0, 1)), (2, make_sequence(0, -1))]
    )
    ascending, descending = score_documents(eval_df, model).orderBy("doc_id").collect()
    assert ascending.base_score == pytest.approx(descending.base_score)
    assert descending.score < ascending.base_score < 4 * ascending.score < 0


@pytest.mark.parametrize("broadcast_tokens", [3, 100_000])
def test_edge_case_counts_are_exact_for_any_broadcast_size(spark, broadcast_tokens):
    train_rows = [*EDGE_CASE_ROWS, (1, generate_text(100_000, seed=0))]
    rows = [*train_rows, (2, "THE unknown W1")]
    model = fit_corpus_model(
        create_documents_df(spark, train_rows), 100, broadcast_tokens
    )
    scores = score_documents(create_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [row[:4] for row in scores], reference_base_scores(train_rows, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("broadcast_tokens", [3, 100_000])
def test_distinguishes_words_without_dedicated_symbols(spark, broadcast_tokens):
    words = [f"w{n}" for n in range(50)]
    train_df = create_documents_df(
        spark, [(n, " ".join((words * 8)[n % 50 :])) for n in range(400)]
    )
    model = fit_corpus_model(train_df, 2, broadcast_tokens)
    eval_df = create_documents_df(
        spark, [(1, " ".join(words * 4)), (2, " ".join(words[::-1] * 4))]
    )
    ascending, descending = sorted(score_documents(eval_df, model).collect())
    assert descending.score < ascending.base_score < 4 * ascending.score < 0
    assert model.lexicon.masses.sum() == pytest.approx(
        model.n_tokens + 0.1 * 51, abs=1e-3
    )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_corpus_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    assert score_documents(
        create_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0, 0)]


def test_report_scores_beat_unigram_baseline_on_held_out_documents(spark, larger_dir):
    docs = stored(larger_dir, "documents", "doc_id", "text")
    train_rows = [row for row in docs if zlib.crc32(str(row[0]).encode()) % 10]
    report_df = likelihood_report(spark, larger_dir)
    baseline_df = report_df.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(baseline_df, reference_base_scores(train_rows, docs))
    held_out = report_df.where("held_out").collect()
    assert len(held_out) == len(docs) - len(train_rows)
    assert held_out[0].train_tokens == sum(len(tokens(text)) for _, text in train_rows)
    assert sum(row.score - row.base_score for row in held_out) > 0
