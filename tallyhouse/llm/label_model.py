"""A generative label model for weak supervision: how labeling functions (LFs) fire given the latent true label.

Each LF's firing rate depends on the label and on one other LF, its parent. The parents form a tree of the strongest
dependencies (Chow and Liu, 1968), so correlated LFs are not double-counted. Labels, rates and tree are estimated
jointly by expectation-maximisation (EM) from the number of texts with each vote mask (one bit per LF).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.voters import LabelingFunction

# EM stops once every posterior changes by less than this. Without gold labels that can take hundreds of iterations.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 2000

# Prior probability that an LF fires when its vote would be incorrect and correct, respectively.
_PRIOR_RATES = (0.01, 0.5)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[label, parent fired, lf]`` is the firing probability. The root LF has parent -1."""

    voters: Sequence[LabelingFunction]
    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: dict[str, float]
    correlations: dict[tuple[str, str], float]

    def posterior(self, vote_masks: Sequence[int]) -> np.ndarray:
        """Return the posterior probability that a text is toxic for each vote mask."""
        votes = _unpack_votes(vote_masks, len(self.voters))
        rates = self.rates[
            :, votes[:, self.parents] * (self.parents >= 0), np.arange(len(self.voters))
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        log_odds = (
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_votes(vote_masks: Sequence[int], num_lfs: int) -> np.ndarray:
    return np.asarray(vote_masks, np.int64)[:, None] >> np.arange(num_lfs) & 1


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree that maximises mutual information conditional on the label."""
    independent = (
        joint.sum(2, keepdims=True)
        * joint.sum(1, keepdims=True)
        / joint.sum((1, 2), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum((0, 1, 2))
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edges.argmax(), edges.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _m_step(
    lfs: Sequence[LabelingFunction], votes: np.ndarray, weights: np.ndarray
) -> LabelModel:
    """Estimate the most probable model from ``weights[label, mask]``, the expected text count per label and mask."""
    lf_indices = np.arange(len(lfs))
    lf_labels = np.array([lf.says_toxic for lf in lfs], int)
    states = np.stack([1 - votes, votes]).astype(float)
    prior = np.take(_PRIOR_RATES, np.stack([1 - lf_labels, lf_labels]))
    prior = np.stack([1 - prior, prior], axis=1)
    # joint[label, state of u, state of v, u, v] holds text counts, smoothed with one prior pseudo-count per label.
    joint = np.einsum("yb,sbu,tbv->ystuv", weights, states, states, optimize=True)
    joint += np.einsum("ysu,ytv->ystuv", prior, prior)

    parents = _build_chow_liu_tree(joint)
    contingency = joint[..., parents, lf_indices]
    contingency[..., 0] = contingency[..., 0].sum(axis=1, keepdims=True) / 2
    fire_counts = contingency[:, :, 1].sum(axis=1)
    phi_denominator = np.sqrt(contingency.sum(1).prod(1) * contingency.sum(2).prod(1))
    phi = (
        contingency[:, 0, 0] * contingency[:, 1, 1]
        - contingency[:, 0, 1] * contingency[:, 1, 0]
    ) / phi_denominator
    class_priors = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
    return LabelModel(
        lfs,
        float(class_priors[1]),
        parents,
        contingency[:, :, 1] / contingency.sum(axis=2),
        {
            lf.name: float(fire_counts[lf_labels[i], i] / fire_counts[:, i].sum())
            for i, lf in enumerate(lfs)
        },
        {
            (lfs[parents[i]].name, lfs[i].name): float(class_priors @ phi[:, i])
            for i in lf_indices[1:]
        },
    )


def fit_label_model(
    lfs: Sequence[LabelingFunction],
    vote_counts: Sequence[tuple[int, float | None, int]],
) -> LabelModel:
    """Fit the model to rows of ``(vote mask, gold label or None, number of texts)``.

    Gold labels are optional. If present, they are weighted at least as heavily as all unlabeled texts combined, so the
    latent class stays aligned with toxicity at any corpus size. ``accuracies`` holds each LF's accuracy when it fires,
    and ``correlations`` the correlation between each LF and its parent, conditional on the label.
    """
    vote_masks = [mask for mask, _, _ in vote_counts]
    gold_labels, counts = (
        np.array([row[column] for row in vote_counts], float) for column in (1, 2)
    )
    is_labeled = ~np.isnan(gold_labels)
    counts[is_labeled] *= max(
        1, counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1)
    )

    votes = _unpack_votes(vote_masks, len(lfs))
    margin = votes @ np.array([1 if lf.says_toxic else -1 for lf in lfs])
    toxic_probs = 1 / (1 + np.exp(1.5 - 1.5 * margin)) * (margin > 0)
    for _ in range(_MAX_ITERATIONS):
        labels = np.where(is_labeled, gold_labels, toxic_probs)
        model = _m_step(lfs, votes, counts * np.stack([1 - labels, labels]))
        previous_probs = toxic_probs
        toxic_probs = model.posterior(vote_masks)
        if np.abs(toxic_probs - previous_probs).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return model
