"""A NumPy GRU language model over text units (token IDs), with a class-factored softmax.

Unit ``u`` belongs to class ``u // class_size``. Its probability is ``P(class) * P(u | class)``, so
each step needs two small softmaxes instead of one large one. Unit 0 ends a document and resets the
hidden state. Text is batched into parallel sequences (lanes) and processed one window at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fareloom.llm.batches import counts_to_offsets, run_starts, segment_sums

END_UNIT = 0
# Backpropagation is truncated to this many steps; the hidden state carries over between windows.
BPTT_WINDOW = 32
# Target tokens per lane. During training the lane count is clipped to the range below.
LANE_TOKENS = 4096
MIN_LANES, MAX_LANES = 4, 512
# Bounds the logits so that the softmax does not overflow, even without subtracting the maximum.
MAX_LOGIT = 40
# Adam decay rates for the first and second moments of the gradient.
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.99


class Network(NamedTuple):
    """GRU parameters.

    Axis 0 of ``inputs`` and ``recurrent`` indexes the update, reset and candidate gates.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    unit_weights: np.ndarray
    unit_bias: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, width: int, seed: int) -> "Network":
        """Initialise a network that predicts the given unigram frequencies (one row per class)."""
        rng = np.random.default_rng(seed)
        n_classes, class_size = frequencies.shape
        class_totals = frequencies.sum(axis=1)
        params = (
            rng.normal(0, 0.3, (3, frequencies.size, width)),
            rng.normal(0, 0.3 / width**0.5, (3, width, width)),
            np.zeros((width, n_classes)),
            np.log(class_totals / class_totals.sum()),
            np.zeros((n_classes, width, class_size)),
            np.log(frequencies / class_totals[:, None]),
        )
        # Spread the update gate biases over time scales from one word to whole paragraphs.
        params[0][0] += np.linspace(-1, 4, width)
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def shaped(self, vector: np.ndarray) -> "Network":
        """Return a network of the same shape whose parameters are views into ``vector``."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return Network(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


class ForwardCache(NamedTuple):
    """Per-step activations cached by the forward pass for backpropagation.

    ``before`` and ``after`` are the hidden states entering and leaving each step. ``echoes`` is
    the candidate's recurrent term before the reset gate is applied.
    """

    before: np.ndarray
    gates: np.ndarray
    echoes: np.ndarray
    after: np.ndarray


def forward(network: Network, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
    """Run the forward pass over a ``steps x lanes`` window, starting from the given state."""
    prev_states, recurrent_terms, next_states = np.empty(
        (3, *inputs.shape, state.shape[1]), state.dtype
    )
    gates = network.inputs.take(inputs, axis=1)
    for step, units in enumerate(inputs):
        prev_states[step] = state
        state = prev_states[step]
        state[units == END_UNIT] = 0
        hidden_proj = state @ network.recurrent
        recurrent_terms[step] = hidden_proj[2]
        sigmoid_gates = gates[:2, step]
        candidate = gates[2, step]
        sigmoid_gates += hidden_proj[:2]
        _sigmoid_in_place(sigmoid_gates)
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.add(
            candidate, sigmoid_gates[0] * (state - candidate), out=next_states[step]
        )
    return ForwardCache(prev_states, gates, recurrent_terms, next_states)


def log_likelihoods(
    network: Network, units: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each document's natural log-likelihood. Every document must end in ``END_UNIT``."""
    lane_bounds = np.append(bounds[run_starts(bounds[:-1] // LANE_TOKENS)], len(units))
    longest_first = np.argsort(-np.diff(lane_bounds))
    starts = lane_bounds[:-1][longest_first]
    ends = lane_bounds[1:][longest_first]
    state = np.zeros((len(starts), len(network.class_weights)), network.inputs.dtype)
    token_log_probs = np.empty(len(units), state.dtype)
    for offset in range(0, ends[0] - starts[0], BPTT_WINDOW):
        n_lanes = np.count_nonzero(starts + offset < ends)
        positions = starts[:n_lanes] + np.arange(offset, offset + BPTT_WINDOW)[:, None]
        next_states = forward(
            network, units.take(positions - 1, mode="wrap"), state[:n_lanes]
        ).after
        valid_idx = np.flatnonzero(positions < ends[:n_lanes])
        positions = positions.take(valid_idx)
        state = next_states[-1]
        states = next_states.reshape(-1, state.shape[1]).take(valid_idx, axis=0)
        token_log_probs[positions] = _output_layer(network, states, units[positions])
    return segment_sums(token_log_probs, bounds, np.float64)


def backward(
    network: Network, cache: ForwardCache, inputs: np.ndarray, targets: np.ndarray
) -> Network:
    """Return the gradient of the window's negative log-likelihood, truncated at its first step."""
    gradient = network.shaped(np.zeros_like(network.flat()))
    states = cache.after.reshape(inputs.size, -1)
    state_grads = np.empty_like(states)
    _output_layer(network, states, targets.ravel(), gradient, state_grads)

    state_grads = state_grads.reshape(cache.after.shape)
    gate_grads = np.empty_like(cache.gates)
    recurrent_transposed = np.ascontiguousarray(network.recurrent.mT)
    hidden_grad = 0
    for step in reversed(range(len(inputs))):
        (update, reset, candidate), prev_state = (
            cache.gates[:, step],
            cache.before[step],
        )
        hidden_grad = hidden_grad + state_grads[step]
        carry_grad = hidden_grad * update
        candidate_grad = hidden_grad - carry_grad
        proj_grad = np.empty((3, *prev_state.shape), prev_state.dtype)
        np.multiply(candidate_grad, 1 - candidate * candidate, out=gate_grads[2, step])
        np.multiply(gate_grads[2, step], reset, out=proj_grad[2])
        np.multiply(proj_grad[2] * cache.echoes[step], 1 - reset, out=proj_grad[1])
        np.multiply(candidate_grad * update, prev_state - candidate, out=proj_grad[0])
        gate_grads[:2, step] = proj_grad[:2]
        gradient.recurrent[:] += prev_state.T @ proj_grad
        hidden_grad = carry_grad + (proj_grad @ recurrent_transposed).sum(axis=0)
        hidden_grad[inputs[step] == END_UNIT] = 0

    order = np.argsort(inputs.ravel(), kind="stable")
    bounds = counts_to_offsets(
        np.bincount(inputs.ravel(), minlength=network.inputs.shape[1])
    )
    for embedding_grad, token_grads in zip(
        gradient.inputs, gate_grads.reshape(3, inputs.size, -1)
    ):
        embedding_grad[:] = segment_sums(token_grads.take(order, axis=0), bounds)
    return gradient


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network) -> None:
        self.vector = network.flat()
        self.network = network.shaped(self.vector)
        self.mean, self.square = np.zeros((2, len(self.vector)), np.float32)
        self.n_updates = 0

    def learn(self, units: np.ndarray, rate: float) -> None:
        """Run one training pass over the concatenated units of complete documents."""
        n_lanes = int(np.clip(len(units) // LANE_TOKENS, MIN_LANES, MAX_LANES))
        lane_length = -(-len(units) // n_lanes)
        targets = np.resize(units, (n_lanes, lane_length)).T
        inputs = np.resize(np.roll(units, 1), (n_lanes, lane_length)).T
        state = np.zeros((n_lanes, len(self.network.class_weights)), np.float32)
        for offset in range(0, lane_length, BPTT_WINDOW):
            x, y = (
                array[offset : offset + BPTT_WINDOW].copy()
                for array in (inputs, targets)
            )
            cache = forward(self.network, x, state)
            self._update(backward(self.network, cache, x, y).flat() / x.size, rate)
            state = cache.after[-1]

    def _update(self, gradient: np.ndarray, rate: float) -> None:
        self.n_updates += 1
        self.mean += (1 - MOMENTUM) * (gradient - self.mean)
        self.square += (1 - SQUARE_MOMENTUM) * (gradient * gradient - self.square)
        scale = np.sqrt(self.square / (1 - SQUARE_MOMENTUM**self.n_updates)) + 1e-6
        self.vector -= rate * self.mean / scale
        np.clip(self.vector, -MAX_LOGIT, MAX_LOGIT, out=self.vector)
        limit = MAX_LOGIT / len(self.network.class_weights)
        for weights in (self.network.class_weights, self.network.unit_weights):
            np.clip(weights, -limit, limit, out=weights)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _group_rows_by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(classes, kind="stable")
    starts = run_starts(classes[order])
    return zip(classes[order[starts]], np.split(order, starts[1:]))


def _output_layer(
    network: Network,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: Network | None = None,
    state_grads: np.ndarray | None = None,
) -> np.ndarray:
    """Return target log-probabilities, filling ``gradient`` and ``state_grads`` if provided."""
    classes, class_offsets = np.divmod(targets, network.unit_bias.shape[1])
    compute_grad = gradient is not None
    log_probs, logit_grads = _softmax(
        states, network.class_weights, network.class_bias, classes, compute_grad
    )
    if compute_grad:
        gradient.class_weights[:] = states.T @ logit_grads
        gradient.class_bias[:] = (
            np.ones(len(logit_grads), logit_grads.dtype) @ logit_grads
        )
        np.matmul(logit_grads, network.class_weights.T, out=state_grads)
    for class_id, rows in _group_rows_by_class(classes):
        class_states = states.take(rows, axis=0)
        weights = network.unit_weights[class_id]
        unit_log_probs, logit_grads = _softmax(
            class_states,
            weights,
            network.unit_bias[class_id],
            class_offsets[rows],
            compute_grad,
        )
        log_probs[rows] += unit_log_probs
        if compute_grad:
            gradient.unit_weights[class_id] = class_states.T @ logit_grads
            gradient.unit_bias[class_id] = (
                np.ones(len(logit_grads), logit_grads.dtype) @ logit_grads
            )
            state_grads[rows] = state_grads.take(rows, axis=0) + logit_grads @ weights.T
    return log_probs


def _softmax(
    states: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
    targets: np.ndarray,
    compute_grad: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return target log-probabilities and, if ``compute_grad``, the loss gradient w.r.t. logits."""
    scores = states @ weights
    scores += bias
    target_idx = np.arange(0, scores.size, len(bias)) + targets
    target_logits = scores.take(target_idx)
    np.exp(scores, out=scores)
    totals = scores @ np.ones_like(bias)
    if compute_grad:
        scores /= totals[:, None]
        scores.ravel()[target_idx] -= 1
    return target_logits - np.log(totals), scores
