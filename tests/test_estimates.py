"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import as_tuples, assert_same_rows, run_sql, run_reference_query
from wardline.operators import bootstrap, estimates
from wardline.plans import audits, insights
from wardline.sources.tables import small_table

SCORE_SCHEMA = "model string, probability double, actual long"


def generate_noisy_scores(n: int, decimals: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    probabilities = rng.random(n).round(decimals)
    return probabilities, (rng.random(n) < probabilities).astype(int)


def test_approx_distinct_keys_within_tolerance(spark, odd_dir):
    for name, n_rows, approx_keys in audits.approx_distinct_keys(
        spark, odd_dir
    ).collect():
        assert n_rows == run_sql(odd_dir, f"FROM {name}").num_rows
        deduplicated = run_reference_query(odd_dir, f"dedup_{name}")
        assert approx_keys == pytest.approx(deduplicated.num_rows, rel=0.02)


def test_approx_patients_per_diagnosis_within_tolerance(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        """
        SELECT left(diag_code, 3), count(DISTINCT patient_nbr)
        FROM diagnoses JOIN encounters USING (encounter_id)
        WHERE diag_code IS NOT NULL AND patient_nbr IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = dict(audits.approx_patients_per_diagnosis(spark, odd_dir).collect())
    assert estimated == pytest.approx(dict(as_tuples(exact)), rel=0.05, abs=2)


def test_counts_all_patients_for_skewed_encounter_key(spark):
    encounters_df = spark.range(200_000).selectExpr(
        "1L AS encounter_id", "id AS patient_nbr"
    )
    diagnoses_df = spark.range(200_000).selectExpr(
        "1L AS encounter_id", "string(id % 900) diag_code"
    )
    estimated = dict(
        estimates.estimate_patients_per_diagnosis(diagnoses_df, encounters_df).collect()
    )
    assert estimated == pytest.approx(
        dict.fromkeys(map(str, range(900)), 200_000), rel=0.05
    )


def test_approx_frequent_diagnoses_match_exact_counts(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        """
        SELECT left(diag_code, 3), count(*) AS n, (SELECT count(diag_code) FROM diagnoses) AS total
        FROM diagnoses WHERE diag_code IS NOT NULL GROUP BY 1 HAVING 200 * n >= total
        """,
    )
    assert_same_rows(audits.approx_frequent_diagnoses(spark, odd_dir), exact)


def test_approx_feature_quantiles_within_rank_tolerance(spark, larger_dir):
    feature_values = (
        run_reference_query(larger_dir, "numeric_feature_values").to_pandas().dropna()
    )
    quantiles = insights.approx_feature_quantiles(spark, larger_dir).collect()
    assert len(quantiles) == 75
    for name, percentile, n, value in quantiles:
        values = feature_values.value[feature_values.column_name == name]
        assert n == len(values) and (values == value).any()
        tolerance = 0.001 * n + 1
        min_rank = (values < value).sum() + 1
        max_rank = (values <= value).sum()
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_bootstrap_interval_matches_delong_interval(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "SCORES_PER_SEGMENT", 256)
    models = {
        "tied": generate_noisy_scores(2_000, decimals=1),
        "fine": generate_noisy_scores(2_000, decimals=9),
    }
    rows = [(name, *row) for name, scores in models.items() for row in zip(*scores)]
    scores_df = small_table(spark, [*rows, ("one class", 0.5, 1)], SCORE_SCHEMA)
    intervals = as_tuples(bootstrap.roc_auc_interval(scores_df, "model"))
    assert ("one class", None, None, None) in intervals
    for name, auc, lower, upper in (row for row in intervals if row[0] in models):
        concordance = brute_force.pairwise_concordance(*models[name])
        std_error = (
            sum(
                means.var(ddof=1) / len(means)
                for means in (concordance.mean(0), concordance.mean(1))
            )
            ** 0.5
        )
        assert auc == pytest.approx(concordance.mean(), rel=1e-12)
        assert (lower, upper) == pytest.approx(
            (auc - 1.96 * std_error, auc + 1.96 * std_error), abs=std_error
        )
    assert_same_rows(
        bootstrap.roc_auc_interval(scores_df.repartition(5), "model"), intervals
    )
