"""Linear-chain conditional random field (CRF) over hashed features, with BIO tags."""

from dataclasses import dataclass

import numpy as np

from rationcast.llm.learning import Weights, minimise

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FEATURE_SLOTS = 1 << 16

# Weights are quantised to integers at this scale so that sums don't depend on summation order.
_SCORE_SCALE = 256
_FORBIDDEN_SCORE = -(1 << 20)

_LANE_TOKENS = 128
_CHAINS_PER_BATCH = 256


@dataclass(frozen=True)
class ChainModel:
    """CRF weights: emission scores by (feature slot, tag) and transition scores by tag pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
        """Predict a tag per token (column of ``features``), forcing separators to ``OUTSIDE``."""
        scores = np.zeros((features.shape[1], len(TAGS)), np.int32)
        for slots in features:
            scores += self.emissions.take(slots, axis=0)
        scores[is_separator, BEGIN:] = _FORBIDDEN_SCORE
        return viterbi(scores, self.transitions)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for one chain, starting from the ``OUTSIDE`` state.

    The chain is split into lanes that are decoded together with vectorised operations. The first
    pass computes each lane's best score between every pair of tags, which determines the tags at
    lane boundaries. The second pass starts from those tags and backtracks within each lane. The
    result is exact, and the number of array operations doesn't grow with the chain length.
    """
    split_at = len(scores) - len(scores) % _LANE_TOKENS
    parts = [
        scores[:split_at].reshape(-1, _LANE_TOKENS, len(TAGS)),
        scores[None, split_at:],
    ]
    parts = [
        np.ascontiguousarray(part.transpose(1, 2, 0)) for part in parts if part.size
    ]
    lane_scores = [
        matrix
        for lanes in parts
        for matrix in _lane_transition_scores(lanes, transitions)
    ]
    boundary_tags = _lane_boundary_tags(lane_scores)
    tags = [np.zeros(0, np.int8)]
    for lanes in parts:
        n_lanes = lanes.shape[2]
        tags.append(
            _backtrack(
                lanes,
                transitions,
                boundary_tags[:n_lanes],
                boundary_tags[1 : n_lanes + 1],
            )
        )
        boundary_tags = boundary_tags[n_lanes:]
    return np.concatenate(tags)


def _viterbi_step(
    best: np.ndarray, transitions: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Advance by one token. The trailing axes of ``best`` and ``scores`` are (tag, lane)."""
    return (best[..., None, :] + transitions[:, :, None]).max(axis=-3) + scores


def _lane_transition_scores(
    lanes: np.ndarray, transitions: np.ndarray
) -> list[list[list[int]]]:
    """Return the best path scores, indexed by [lane][last tag in lane][tag before lane]."""
    best = transitions[:, :, None] + lanes[0]
    for scores in lanes[1:]:
        best = _viterbi_step(best, transitions, scores)
    return best.transpose(2, 1, 0).tolist()


def _lane_boundary_tags(lane_scores: list[list[list[int]]]) -> np.ndarray:
    """Return the tag before the first lane and the last tag of each lane on the best path."""
    best, backpointers = (0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE), []
    for matrix in lane_scores:
        totals = [
            [prev_score + score for prev_score, score in zip(best, row)]
            for row in matrix
        ]
        best = [max(candidates) for candidates in totals]
        backpointers.append(
            [candidates.index(top) for candidates, top in zip(totals, best)]
        )
    tags = [best.index(max(best))]
    for prev_tags in reversed(backpointers):
        tags.append(prev_tags[tags[-1]])
    return np.array(tags[::-1])


def _backtrack(
    lanes: np.ndarray,
    transitions: np.ndarray,
    prev_tags: np.ndarray,
    last_tags: np.ndarray,
) -> np.ndarray:
    trellis = [transitions[prev_tags].T + lanes[0]]
    for scores in lanes[1:]:
        trellis.append(_viterbi_step(trellis[-1], transitions, scores))
    tags = [last_tags]
    for path_scores in reversed(trellis[:-1]):
        tags.append((path_scores + transitions.take(tags[-1], axis=1)).argmax(axis=0))
    return np.array(tags[::-1], np.int8).T.ravel()


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on scores of shape (token, chain, tag).

    Returns the marginal tag probabilities in the same shape and the expected transition counts.
    """
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_trans = np.exp(transitions)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    scales = np.empty((*exp_scores.shape[:2], 1))
    expected_counts = np.zeros_like(exp_trans)
    for token, emission in enumerate(exp_scores):
        unscaled_alpha = (
            emission * (alpha[token - 1] @ exp_trans) if token else emission
        )
        scales[token] = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[token] = unscaled_alpha / scales[token]
    for token in range(len(exp_scores) - 1, 0, -1):
        weighted_beta = exp_scores[token] * beta[token] / scales[token]
        beta[token - 1] = weighted_beta @ exp_trans.T
        expected_counts += exp_trans * (alpha[token - 1].T @ weighted_beta)
    return alpha * beta, expected_counts


def fit_crf(
    features: np.ndarray, tags: np.ndarray, steps: int, seed: int
) -> ChainModel:
    """Maximise the likelihood of ``tags`` (chain, token) given ``features`` (chain, kind, token).

    L2 regularisation prevents overfitting to words seen only once. With no training chains, the
    model tags every token as ``OUTSIDE``.
    """
    rng = np.random.default_rng(seed)
    n_tags = len(TAGS)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(tags), size=_CHAINS_PER_BATCH)
        slots = features[batch].transpose(1, 2, 0)
        true_tags = tags[batch].T
        scores = weights["emissions"].take(slots, axis=0).sum(axis=0, dtype=float)
        errors, d_transitions = marginals(scores, weights["transitions"])
        errors -= np.eye(n_tags)[true_tags]
        np.subtract.at(d_transitions, (true_tags[:-1], true_tags[1:]), 1)
        tiled_errors = np.tile(errors.reshape(-1, n_tags).T, len(slots))
        d_emissions = [
            np.bincount(slots.ravel(), row, FEATURE_SLOTS) for row in tiled_errors
        ]
        d_emissions = np.array(d_emissions, np.float32).T + 0.02 * weights["emissions"]
        return {"emissions": d_emissions, "transitions": d_transitions}

    weights = {
        "emissions": np.zeros((FEATURE_SLOTS, n_tags), np.float32),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    if len(tags):
        weights = minimise(weights, compute_batch_gradients, steps, rate=0.1, decay=0.0)
    return ChainModel(
        *(
            np.rint(values * _SCORE_SCALE).astype(np.int32)
            for values in weights.values()
        )
    )
