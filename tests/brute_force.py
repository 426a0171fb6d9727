"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def log_loss(probabilities: Sequence[float], labels: Sequence[int]) -> float:
    """Compute the mean negative log-likelihood of the labels."""
    likelihoods = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(np.clip(likelihoods, 1e-15, 1 - 1e-15)).mean())


def head_count_auc(kills: pd.DataFrame) -> float:
    """Compute the AUC of a baseline that favours the team with more living players."""
    advantage = (kills["attacker_alive_count"] + 1 - kills["user_alive_count"]).fillna(
        0
    )
    return auc(
        advantage.where(kills["attacker_team_name"] == "T", -advantage),
        kills["t_won_round"],
    )


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimize logistic loss plus half their squared L2 norm."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + weights
        )
    return weights


def fit_isotonic(win_counts: Sequence[int], row_counts: Sequence[int]) -> list[float]:
    """Fit isotonic regression with the max-min formula over all intervals containing each point."""
    n = len(row_counts)
    cum_wins = np.cumsum([0, *win_counts])
    cum_rows = np.cumsum([0, *row_counts])
    return [
        max(
            (
                (cum_wins[i + 1 :] - cum_wins[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(n)
    ]


def components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
