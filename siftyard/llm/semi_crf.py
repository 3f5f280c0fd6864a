"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A labelling is a set of non-overlapping typed segments; tokens outside them score zero. A segment's
score is the sum of its type's weights for its hashed span-level features. Adjacent segments also
add the transition score between their types.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BUCKETS = 1 << 18


class Candidates(NamedTuple):
    """Single-line token segments sorted by start, with one feature row per segment."""

    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    features: np.ndarray


class _Path(NamedTuple):
    score: float
    end: int
    candidate: int
    kind: int
    before: "_Path | None"


@dataclass(frozen=True)
class SemiCrf:
    """A model with ``weights`` per feature and type, and ``transitions`` between segment types."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate for each type."""
        return sum(self.weights.take(feature, axis=0) for feature in features.T)

    def decode(
        self, candidates: Candidates, allowed: np.ndarray | bool = True
    ) -> list[tuple[int, int]]:
        """Return the ``(candidate, type)`` pairs of the best labelling, using Viterbi decoding.

        ``allowed`` is a mask of the types each candidate may take. Segments whose score cannot
        exceed zero even with two transitions cannot improve a labelling, so they are pruned.
        """
        scores = self.scores(candidates.features)
        indices, kinds = np.nonzero(
            allowed & (scores > -2 * max(self.transitions.max(), 0))
        )
        segment_arrays = (
            candidates.starts[indices],
            candidates.ends[indices],
            indices,
            kinds,
        )
        best_prefix, active_paths = _Path(0.0, -1, -1, -1, None), []
        for start, end, candidate, kind in zip(
            *(array.tolist() for array in segment_arrays)
        ):
            best_prefix = max(
                [best_prefix, *(path for path in active_paths if path.end < start)]
            )
            active_paths = [path for path in active_paths if path.end >= start]
            adjacent = (path for path in active_paths if path.end == start)
            incoming = (
                (path.score + self.transitions[path.kind, kind], path)
                for path in adjacent
            )
            score, predecessor = max([(best_prefix.score, best_prefix), *incoming])
            score += scores.item(candidate, kind)
            active_paths.append(_Path(score, end, candidate, kind, predecessor))
        best_path = max([best_prefix, *active_paths])
        labelling = []
        while best_path.before:
            labelling.append((best_path.candidate, best_path.kind))
            best_path = best_path.before
        return labelling[::-1]


class Lattice:
    """All labellings of a batch of lines, represented as paths through candidate boundaries."""

    def __init__(self, candidates: Candidates):
        boundaries = np.concatenate([candidates.starts, candidates.ends])
        _, unique_indices, nodes = np.unique(
            boundaries, return_index=True, return_inverse=True
        )
        self._starts, self._ends = nodes.reshape(2, -1)
        lines = np.tile(candidates.lines, 2)[unique_indices]
        first_nodes = lines.searchsorted(lines)
        self._lasts = lines.searchsorted(lines, "right") - 1
        self._forward = self._steps(np.arange(len(lines)) - first_nodes, self._ends)
        self._backward = self._steps(self._lasts - np.arange(len(lines)), self._starts)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each typed candidate's marginal probability and the expected transition counts."""
        # State 0 is the outside state; transitions to and from it score zero.
        potentials = np.exp(np.pad(transitions, (1, 0)))
        alpha_in, alpha_out = self._sweep(
            self._forward, self._starts, self._ends, 1, scores, potentials
        )
        beta_in, beta_out = self._sweep(
            self._backward, self._ends, self._starts, -1, scores, potentials.T
        )
        log_z = alpha_out[self._lasts, :1]
        marginals = np.exp(
            (alpha_out - log_z)[self._starts, 1:] + scores + beta_out[self._ends, 1:]
        )
        scale = alpha_in.max(axis=1, keepdims=True)
        expected_counts = (
            np.exp(alpha_in - scale).T @ np.exp(beta_in + scale - log_z) * potentials
        )
        return marginals, expected_counts[1:, 1:]

    @staticmethod
    def _steps(
        depths: np.ndarray, targets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Group nodes and their incoming candidates by depth within a line."""
        target_depths = depths[targets]
        return [
            (np.flatnonzero(depths == depth), np.flatnonzero(target_depths == depth))
            for depth in range(depths.max() + 1)
        ]

    def _sweep(
        self,
        steps: list[tuple[np.ndarray, np.ndarray]],
        sources: np.ndarray,
        targets: np.ndarray,
        direction: int,
        scores: np.ndarray,
        potentials: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-sum-exp of path scores up to each node, by incoming and outgoing state."""
        log_in, log_out = np.full((2, len(self._lasts), len(potentials)), -np.inf)
        for depth, (nodes, edges) in enumerate(steps):
            log_in[nodes, 0] = log_out[nodes - direction, 0] if depth else 0.0
            edges = edges[np.argsort(targets[edges], kind="stable")]
            target_nodes, group_starts = np.unique(targets[edges], return_index=True)
            path_scores = log_out[sources[edges], 1:] + scores[edges]
            log_in[target_nodes, 1:] = np.logaddexp.reduceat(path_scores, group_starts)
            scale = log_in[nodes].max(axis=1, keepdims=True)
            log_out[nodes] = scale + np.log(np.exp(log_in[nodes] - scale) @ potentials)
        return log_in, log_out


def fit_semi_crf(
    candidates: Candidates,
    labels: np.ndarray,
    *,
    epochs: int = 30,
    l2_penalty: float = 0.05
) -> SemiCrf:
    """Maximise the L2-penalised likelihood of ``labels``, a mask of the true typed candidates."""
    n_kinds = labels.shape[1]
    weights = np.zeros((FEATURE_BUCKETS, n_kinds), np.float32)
    if not len(labels):
        return SemiCrf(weights, np.zeros((n_kinds, n_kinds)))
    used_buckets, features = np.unique(candidates.features, return_inverse=True)
    lattice, (rows, true_kinds) = Lattice(candidates), np.nonzero(labels)
    adjacent = np.flatnonzero(candidates.ends[rows[:-1]] == candidates.starts[rows[1:]])
    observed_counts = np.zeros((n_kinds, n_kinds))
    np.add.at(observed_counts, (true_kinds[adjacent], true_kinds[adjacent + 1]), 1)

    # The last parameter rows hold the transitions. Updates use Rprop (Riedmiller, 1993).
    parameters = np.zeros((len(used_buckets) + n_kinds, n_kinds))
    step_sizes = np.full_like(parameters, 0.1)
    prev_signs = np.zeros_like(parameters)
    model = SemiCrf(parameters[:-n_kinds], parameters[-n_kinds:])
    for _ in range(epochs):
        marginals, expected_counts = lattice.expectations(
            model.scores(features), model.transitions
        )
        errors = (
            (marginals - labels)[:, kind].repeat(features.shape[1])
            for kind in range(n_kinds)
        )
        weight_grads = np.column_stack(
            [np.bincount(features.ravel(), error) for error in errors]
        )
        grad_signs = np.sign(
            np.vstack([weight_grads, expected_counts - observed_counts])
            + l2_penalty * parameters
        )
        agreement = grad_signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_signs = grad_signs * (agreement >= 0)
        parameters -= step_sizes * prev_signs
    weights[used_buckets] = model.weights
    return SemiCrf(weights, model.transitions.copy())
