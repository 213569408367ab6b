"""A gated recurrent unit (GRU) network with a class-factored softmax, run inside one task.

A token's probability is its class probability times its probability within the class, so each step
computes a few dozen outputs instead of the whole vocabulary. Texts are processed in batches, one
window of time steps at a time. The hidden state is carried across windows but gradients are not
(truncated backpropagation through time).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from platmark.llm.ragged import Ragged, lengths_to_offsets

END_ID = 0

_RESET, _KEEP, _OFFER = range(3)


class Weights(NamedTuple):
    """Views of one flat vector. The last column of ``classes`` and ``words`` is their bias."""

    embedding: np.ndarray
    entering: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray


class ForwardCache(NamedTuple):
    """A window's activations, by time step and sequence, cached for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU architecture with a state of size ``hidden``.

    ``class_starts`` holds the first token id of each class, followed by the vocabulary size.
    """

    hidden: int
    class_starts: np.ndarray

    def views(self, flat: np.ndarray) -> Weights:
        """Split a flat vector of parameters or gradients into matrix views."""
        shapes = self._shapes()
        parts = np.split(
            flat, lengths_to_offsets([math.prod(shape) for shape in shapes])[1:-1]
        )
        return Weights(*map(np.reshape, parts, shapes))

    def start(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialise parameters to predict unigram ``frequencies`` and favour retaining state."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.views(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.entering, weights.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(self.hidden), matrix.shape)

        # The last embedding dimension is 1 for every word, so it acts as a bias for the gates.
        weights.embedding[:, -1], weights.entering[:, -1] = 1, 0
        weights.entering[_KEEP, -1] = np.linspace(-1, 4, self.hidden)
        weights.classes[:, -1] = np.log(
            np.add.reduceat(frequencies, self.class_starts[:-1])
        )
        weights.words[:, -1] = np.log(frequencies)
        return params

    def log_likelihoods(
        self, params: np.ndarray, docs: Ragged, window: int, batch_size: int
    ) -> np.ndarray:
        """Return the natural log probability of each row of ids, which must end with ``END_ID``."""
        weights = self.views(params)
        lengths = docs.lengths()
        totals = np.zeros(len(docs))
        longest_first = np.argsort(-lengths, kind="stable")
        for start in range(0, len(docs), batch_size):
            rows = longest_first[start : start + batch_size]
            offset = 0
            state = np.zeros((len(rows), self.hidden), params.dtype)
            while len(rows := rows[lengths[rows] > offset]):
                # Grow the window as sequences finish, to keep the output layer's batches full.
                steps = np.arange(
                    offset,
                    min(offset + window * batch_size // len(rows), lengths[rows[0]]),
                )
                mask = steps[:, None] < lengths[rows]
                positions = np.where(mask, docs.offsets[rows] + steps[:, None], 0)
                states = self._forward(
                    weights, docs.values[positions - 1], state[: len(rows)]
                ).after
                log_probs, _ = self._output(
                    weights, states[mask], docs.values[positions[mask]]
                )
                totals[rows] += np.bincount(np.nonzero(mask)[1], log_probs)
                state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return one window's loss, gradient and final hidden state. A target of -1 is padding."""
        weights = self.views(params)
        flat_grad = np.zeros_like(params)
        cache = self._forward(weights, inputs, state)
        mask = targets >= 0
        d_states = np.zeros_like(cache.after)
        log_probs, d_states[mask] = self._output(
            weights, cache.after[mask], targets[mask], flat_grad
        )
        self._backward(weights, cache, d_states, self.views(flat_grad))
        return -float(log_probs.sum()), flat_grad, cache.after[-1]

    def _shapes(self) -> list[tuple[int, ...]]:
        size = self.hidden
        vocab_size = int(self.class_starts[-1])
        n_classes = len(self.class_starts) - 1
        return [
            (vocab_size, size),
            (3, size, size),
            (3, size, size),
            (n_classes, size + 1),
            (vocab_size, size + 1),
        ]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> ForwardCache:
        """Run the forward pass. An ``END_ID`` input starts a new text from a zero hidden state."""
        embedded = weights.embedding.take(inputs.ravel(), axis=0)
        gates = (embedded @ weights.entering).reshape(3, *inputs.shape, self.hidden)
        prev_states, candidate_proj, next_states = np.empty_like(gates)
        for step, is_new_text in enumerate(inputs == END_ID):
            prev_states[step] = state
            prev_states[step, is_new_text] = 0
            state = prev_states[step]
            sigmoid_gates = gates[:_OFFER, step]
            candidate = gates[_OFFER, step]
            hidden_proj = state @ weights.recurrent
            sigmoid_gates += hidden_proj[:_OFFER]
            _sigmoid_in_place(sigmoid_gates)
            candidate_proj[step] = hidden_proj[_OFFER]
            candidate += sigmoid_gates[_RESET] * hidden_proj[_OFFER]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[_KEEP] * (state - candidate),
                out=next_states[step],
            )
        return ForwardCache(
            inputs, embedded, prev_states, candidate_proj, gates, next_states
        )

    def _backward(
        self,
        weights: Weights,
        cache: ForwardCache,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate the state gradients ``d_states`` through the window, filling ``grads``."""
        d_gates = np.empty_like(cache.gates)
        d_candidate_preact = np.empty_like(d_states)
        recurrent_t = np.ascontiguousarray(weights.recurrent.mT)
        d_prev_state = 0
        for step in reversed(range(len(d_states))):
            (reset, update, candidate), d_step_gates = (
                cache.gates[:, step],
                d_gates[:, step],
            )
            d_state = d_states[step] + d_prev_state
            d_skip = d_state * update
            d_candidate = d_state - d_skip
            np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_candidate_preact[step]
            )
            np.multiply(d_candidate_preact[step], reset, out=d_step_gates[_OFFER])
            np.multiply(
                d_step_gates[_OFFER] * cache.recalled[step],
                1 - reset,
                out=d_step_gates[_RESET],
            )
            np.multiply(
                d_candidate * update,
                cache.before[step] - candidate,
                out=d_step_gates[_KEEP],
            )
            d_prev_state = sum(d_step_gates @ recurrent_t, d_skip)
            d_prev_state[cache.inputs[step] == END_ID] = 0

        d_gates = d_gates.reshape(3, -1, self.hidden)
        grads.recurrent[:] = cache.before.reshape(-1, self.hidden).T @ d_gates
        d_gates[_OFFER] = d_candidate_preact.reshape(-1, self.hidden)
        grads.entering[:] = cache.embedded.T @ d_gates
        ids = cache.inputs.ravel().astype(np.intp)
        for column, d_embedded in enumerate(sum(weights.entering @ d_gates.mT)):
            grads.embedding[:, column] = np.bincount(
                ids, d_embedded, len(grads.embedding)
            )

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        ids: np.ndarray,
        flat_grad: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each id's log probability and, if ``flat_grad`` is given, the state gradients.

        The output layer's weight gradients are written to ``flat_grad``.
        """
        order = np.argsort(ids.astype(np.uint16), kind="stable")
        ids, features = ids[order], np.ones((len(ids), self.hidden + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        bounds = np.searchsorted(ids, self.class_starts)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        log_probs = np.zeros(len(ids))
        d_features = np.zeros_like(features)
        grads = None if flat_grad is None else self.views(flat_grad)

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, targets: np.ndarray
        ) -> None:
            matrix = getattr(weights, layer)[outputs]
            target_index = (targets, np.arange(len(targets)))
            scores = matrix @ features[rows].T
            scores -= scores.max(axis=0)
            log_probs[rows] += scores[target_index]
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] -= np.log(totals)
            if grads:
                scores *= 1 / totals
                scores[target_index] -= 1
                getattr(grads, layer)[outputs] = scores @ features[rows]
                d_features[rows] += scores.T @ matrix

        apply_softmax("classes", slice(None), slice(None), classes)
        for (start_id, stop_id), (low, high) in zip(
            pairwise(self.class_starts), pairwise(bounds)
        ):
            if high > low and stop_id - start_id > 1:
                apply_softmax(
                    "words",
                    slice(start_id, stop_id),
                    slice(low, high),
                    ids[low:high] - start_id,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_features.take(inverse_order, axis=0)[:, :-1] if grads else None
        )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
