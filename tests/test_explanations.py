import numpy as np
import pytest
from staycourse.explain.background import Background


def weighted_fit(features, scores, weights, penalty):
    """Fit weighted ridge regression with an unpenalized intercept and return the coefficients and loss."""
    n_rows, n_features = features.shape
    design = np.column_stack([features, np.ones(n_rows)]) * np.sqrt(weights)[:, None]
    augmented_design = np.vstack(
        [design, np.sqrt(penalty) * np.eye(n_features, n_features + 1)]
    )
    solution, (loss,), *_ = np.linalg.lstsq(
        augmented_design, np.append(scores * np.sqrt(weights), np.zeros(n_features))
    )
    return solution[:-1], loss


def test_conditions_use_extra_decimals_only_when_bin_edge_requires_them():
    conditions = Background(
        {"age": [27.0, 33.825], "sex_enc": None}, 0, None
    ).conditions()
    assert conditions == {
        "age": ["age <= 27.00", "27.00 < age <= 33.825", "age > 33.825"]
    }
