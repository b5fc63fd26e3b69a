"""Brute-force reference implementations used to verify the distributed metrics and models."""

import numpy as np
import pandas as pd

from staycast.columns import CLASSES, LABEL, PREDICTION, PROBABILITIES


def pairwise_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    return (
        np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])).mean() + 1
    ) / 2


def macro_auc(predictions: pd.DataFrame) -> float:
    """Return the mean one-vs-rest ``pairwise_auc`` over the three classes."""
    actual = predictions[LABEL].to_numpy()
    scores = predictions[list(PROBABILITIES)].to_numpy()
    return np.mean(
        [pairwise_auc(scores[:, label], actual == label) for label in CLASSES]
    )


def has_valid_predictions(predictions: pd.DataFrame) -> bool:
    """Check that each row's probabilities form a distribution and its prediction is the argmax (first class on ties)."""
    probs = predictions[list(PROBABILITIES)].to_numpy()
    is_argmax = predictions[PREDICTION] == probs.argmax(axis=1)
    return (
        (probs >= 0).all()
        and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-12)
        and is_argmax.all()
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores indexed ``[row, class]`` to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_reference_tree(
    codes: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    min_rows: int,
    l2: float,
) -> np.ndarray:
    """Fit a greedy tree by exhaustive split search and return each row's Newton step."""

    def node_score(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + l2)

    splits = (
        [bins <= threshold for bins in codes for threshold in np.unique(bins)]
        if depth
        else []
    )
    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_rows
    ]
    best_split = max(
        valid_splits,
        key=lambda left: node_score(left) + node_score(~left),
        default=None,
    )
    steps = np.full(len(gradient), -gradient.sum() / (hessian.sum() + l2))
    if best_split is not None and node_score(best_split) + node_score(
        ~best_split
    ) > node_score(best_split | ~best_split):
        for mask in (best_split, ~best_split):
            steps[mask] = fit_reference_tree(
                codes[:, mask], gradient[mask], hessian[mask], depth - 1, min_rows, l2
            )
    return steps


def reference_boosting_scores(
    codes: np.ndarray, targets: np.ndarray, weights: np.ndarray, settings
) -> np.ndarray:
    """Fit boosted trees one at a time and return the training scores, indexed ``[row, class]``."""
    scores = np.zeros((len(targets), len(CLASSES)))
    for _ in range(settings.max_rounds):
        for label, p in enumerate(softmax(scores).T):
            derivatives = weights * (p - (targets == label)), weights * p * (1 - p)
            steps = fit_reference_tree(
                codes, *derivatives, settings.depth, settings.min_leaf_rows, settings.l2
            )
            scores[:, label] += settings.learning_rate * steps
    return scores
