import numpy as np
import pytest

from tests import brute_force
from tests.support import SAVED_MODEL_TABLES, read_rows, write_rows
from wardline.model import importance
from wardline.plans.scoring import permutation_importance
from wardline.sources.schemas import COHORT, SAVED_CATEGORIES, SAVED_SCALING


def test_permutation_importance_matches_single_node_reference(
    spark, odd_dir, data_dir, monkeypatch
):
    monkeypatch.setattr(importance, "ROWS_PER_LOT", 100)
    for table in SAVED_MODEL_TABLES:
        write_rows(data_dir, table, read_rows(odd_dir, table))
    # Sort by label so that permuting only nearby rows in the file would understate the AUC drop.
    cohort = sorted(read_rows(odd_dir, COHORT), key=lambda row: row[2])
    write_rows(
        data_dir, COHORT, [(n, *row[1:-1], "223") for n, row in enumerate(cohort)]
    )

    feature_indices = {
        name: [index] for name, index, *_ in read_rows(data_dir, SAVED_SCALING)
    }
    for name, offset, _, categories in read_rows(data_dir, SAVED_CATEGORIES):
        feature_indices[name] = list(range(offset, offset + len(categories)))
    weights = brute_force.load_saved_weights(data_dir)
    rng = np.random.default_rng(0)
    x, y = brute_force.design_matrix(data_dir, "apply_saved_preprocessor", 334)

    def compute_permuted_auc(columns: list[int]) -> float:
        permuted = x.copy()
        permuted[:, columns] = rng.permutation(x[:, columns])
        logits = brute_force.logits(weights, permuted).round(12)
        return brute_force.roc_auc(1 / (1 + np.exp(-logits)), y)

    result = {
        row.column_name: row
        for row in permutation_importance(spark, data_dir).collect()
    }
    assert result.keys() == feature_indices.keys()
    assert result["diag_3"].auc_drop == 0
    for name, (_, baseline_auc, auc_drop) in result.items():
        assert baseline_auc == pytest.approx(compute_permuted_auc([]), rel=1e-12)
        expected = baseline_auc - np.mean(
            [compute_permuted_auc(feature_indices[name]) for _ in range(20)]
        )
        assert auc_drop == pytest.approx(expected, abs=0.5 / len(y) ** 0.5)
