"""A gated recurrent unit (GRU) language model with a class-factored softmax, implemented in NumPy.

Sequences are batched in parallel *lanes*. A *window* is a few time steps of all lanes: gradients are truncated at
its boundary, while the hidden state carries over. Symbol 0 ends a document and, as input, starts the next.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise
from math import e, log2, prod

import numpy as np

END = 0
# The logits of _SOFTMAX_TOKENS tokens fit in the CPU cache, and exp2 is safe in float32 up to _SAFE_SCORE.
_SOFTMAX_TOKENS = 384
_SAFE_SCORE = 110
_CACHE_LINE = 64


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Class ``c`` holds the symbols from ``class_bounds[c]`` up to the next bound."""

    class_bounds: tuple[int, ...]
    embedding: int
    hidden: int

    def views(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split the flat vector into five matrix views. All but the first and third end in a bias column."""
        offsets = accumulate(map(prod, self.matrices), initial=0)
        return [
            parameters[a:b].reshape(shape)
            for (a, b), shape in zip(pairwise(offsets), self.matrices)
        ]

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """The shapes of the embedding, input gate, recurrent gate, class output and symbol output matrices."""
        n_symbols = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        gate_size = 3 * self.hidden
        return [
            (n_symbols, self.embedding),
            (gate_size, self.embedding + 1),
            (gate_size, self.hidden),
            (n_classes, self.hidden + 1),
            (n_symbols, self.hidden + 1),
        ]


def _aligned_empty(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, on which SIMD instructions run markedly faster."""
    buffer = np.empty(prod(shape) + _CACHE_LINE, dtype)
    start = -buffer.ctypes.data % _CACHE_LINE // buffer.itemsize
    return buffer[start : start + prod(shape)].reshape(shape)


def _align_lane_count(lanes: int) -> int:
    """Round ``lanes`` so that each state row fills whole cache lines, unless a row is shorter than one line."""
    lanes_per_line = _CACHE_LINE // 4
    return (
        lanes
        if lanes < lanes_per_line
        else round(lanes / lanes_per_line) * lanes_per_line
    )


def _softmax_layer(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    blocks: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-probabilities of ``targets`` and the loss gradient with respect to ``states``.

    If ``gradient`` is given, the weight gradient is added to it; otherwise the state gradient is uninitialized.
    Each block ``(a, b, low, high)`` applies a softmax over outputs ``low:high`` to columns ``a:b`` of ``states``.
    """
    sizes = blocks[:, 1] - blocks[:, 0]
    block_offsets = blocks[:, 2] * sizes + blocks[:, 0]
    target_indices = (
        targets * sizes.repeat(sizes)
        + np.arange(len(targets))
        - block_offsets.repeat(sizes)
    )
    numerators, denominators = np.empty((2, len(targets)), states.dtype)
    d_states = _aligned_empty(states.dtype, *states.shape)
    ones = np.ones(len(weights), states.dtype)
    buffer = _aligned_empty(states.dtype, (sizes * (blocks[:, 3] - blocks[:, 2])).max())
    w_base2 = weights * log2(e)
    # Hidden states lie in [-1, 1], which bounds every logit.
    may_overflow = (np.abs(w_base2) @ np.ones_like(weights[0])).max() > _SAFE_SCORE
    for a, b, low, high in blocks.tolist():
        block_states = states[:, a:b]
        indices = target_indices[a:b]
        denominator = denominators[a:b]
        scores = np.matmul(
            w_base2[low:high],
            block_states,
            out=buffer[: (high - low) * (b - a)].reshape(-1, b - a),
        )
        if may_overflow:
            np.maximum(scores - scores.max(axis=0), -_SAFE_SCORE, out=scores)
        ones[low:high].dot(np.exp2(scores, out=scores), out=denominator)
        numerators[a:b] = numerator = buffer[indices]
        if gradient is not None:
            buffer[indices] = numerator - denominator
            gradient[low:high] += scores.dot((block_states / denominator).T)
            np.matmul(weights[low:high].T, scores, out=d_states[:, a:b])
    if gradient is not None:
        d_states /= denominators
    return np.log(numerators) - np.log(denominators), d_states


class Network:
    """A GRU backed by a flat parameter vector, which training updates in place."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape, self.parameters = shape, parameters
        self._class_of = np.repeat(
            np.arange(len(shape.class_bounds) - 1, dtype=np.int16),
            np.diff(shape.class_bounds),
        )

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, embedding: int, hidden: int
    ) -> "Network":
        """Initialize a network to predict the unigram ``frequencies``, which should be descending from symbol 1.

        Classes have equal sums of square-root frequencies, so frequent symbols have the cheapest softmax.
        """
        sqrt_cumsum = np.cumsum(np.sqrt(frequencies))
        bounds = np.searchsorted(
            sqrt_cumsum,
            np.linspace(
                0, sqrt_cumsum[-1], int(len(sqrt_cumsum) ** 0.5), endpoint=False
            ),
        )
        shape = NetworkShape(
            (*np.unique(bounds).tolist(), len(sqrt_cumsum)), embedding, hidden
        )
        parameters = np.random.default_rng(0).standard_normal(
            sum(map(prod, shape.matrices)), np.float32
        )
        embeddings, input_gates, recurrent_gates, class_outputs, symbol_outputs = (
            shape.views(parameters)
        )
        embeddings *= 0.1
        input_gates *= embedding**-0.5
        recurrent_gates *= 0.5 * hidden**-0.5
        class_outputs *= 0.02
        symbol_outputs *= 0.02
        # Initialize the update gate biases for memory timescales from two to about fifty steps.
        input_gates[:, -1] = np.concatenate(
            [np.linspace(0, 4, hidden), np.zeros(2 * hidden)]
        )
        class_outputs[:, -1] = np.log(
            np.add.reduceat(frequencies, shape.class_bounds[:-1]) / frequencies.sum()
        )
        symbol_outputs[:, -1] = np.log(frequencies / frequencies.sum())
        return cls(shape, parameters)

    def initial_state(self, lanes: int) -> np.ndarray:
        """Return the zero hidden state used before a document's first token."""
        return np.zeros((self.shape.hidden, lanes), self.parameters.dtype)

    def _predict(self, states: np.ndarray, targets: np.ndarray, gradients: list):
        """Return log P(class) + log P(symbol | class) per column of ``states``, and the loss gradient of ``states``."""
        class_outputs, symbol_outputs = self.shape.views(self.parameters)[3:]
        class_gradient, symbol_gradient = gradients[3:] or (None, None)
        order = np.argsort(self._class_of[targets], kind="stable")
        states = states.take(
            order, axis=1, out=_aligned_empty(states.dtype, *states.shape), mode="wrap"
        )
        targets = targets[order].astype(np.intp)
        classes = self._class_of[targets].astype(np.intp)

        offsets = np.append(np.arange(0, len(order), _SOFTMAX_TOKENS), len(order))
        blocks = np.array([(a, b, 0, len(class_outputs)) for a, b in pairwise(offsets)])
        log_p_class, d_states = _softmax_layer(
            class_outputs, states, classes, blocks, class_gradient
        )
        offsets, bounds = (
            np.searchsorted(classes, np.arange(len(class_outputs) + 1)),
            self.shape.class_bounds,
        )
        blocks = np.column_stack([offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]])[
            np.diff(offsets) > 0
        ]
        log_p_symbol, d_states_symbol = _softmax_layer(
            symbol_outputs, states, targets, blocks, symbol_gradient
        )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradients:
            d_states += d_states_symbol
            d_states = d_states.take(inverse_order, axis=1, out=states, mode="wrap")
        return (log_p_class + log_p_symbol)[inverse_order], d_states

    def _joint_gates(self) -> np.ndarray:
        """Build a fused weight matrix that maps the previous state and input to four pre-activations.

        These are the update gate, the reset gate, and the candidate's recurrent and input terms.
        The first two are halved, since sigmoid(x) = (1 + tanh(x / 2)) / 2.
        """
        (_, w_input, w_recurrent, *_), size = (
            self.shape.views(self.parameters),
            self.shape.hidden,
        )
        fused = np.zeros((4 * size, size + w_input.shape[1]), w_input.dtype)
        fused[: 2 * size] = 0.5 * np.hstack(
            [w_recurrent[: 2 * size], w_input[: 2 * size]]
        )
        fused[2 * size : 3 * size, :size], fused[3 * size :, size:] = (
            w_recurrent[2 * size :],
            w_input[2 * size :],
        )
        return fused

    def window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ):
        """Return the natural log-probabilities of ``targets``, shaped (steps, lanes), and the final hidden state.

        If given, ``gradient`` must be zeroed and receives the negative log-likelihood gradient. Each step computes,
        in place, candidate = tanh(input_term + reset * recurrent) and state = candidate + update * (state - candidate).
        """
        embeddings = self.shape.views(self.parameters)[0]
        fused = self._joint_gates()
        gradients = [] if gradient is None else self.shape.views(gradient)
        (steps, lanes), size = inputs.shape, self.shape.hidden
        inputs = np.ascontiguousarray(inputs, np.intp)
        # Cache per-step activations only for backpropagation; otherwise all steps reuse the same buffers.
        cache = [
            _aligned_empty(fused.dtype, steps if gradients else 1, rows, lanes)
            for rows in (*fused.shape, size)
        ]
        states = _aligned_empty(fused.dtype, size + 1, steps, lanes)
        prev_state = state
        state = _aligned_empty(fused.dtype, size, lanes)
        state[:], states[-1] = prev_state, 1
        for step, (symbols, (activations, gate_input, gated_delta)) in enumerate(
            zip(inputs, cycle(zip(*cache)))
        ):
            for lane in (symbols == END).nonzero()[0]:
                state[:, lane] = 0
            gate_input[:size], gate_input[size:-1], gate_input[-1] = (
                state,
                embeddings.take(symbols, axis=0).T,
                1,
            )
            update, reset, recurrent, candidate = np.matmul(
                fused, gate_input, out=activations
            ).reshape(4, size, lanes)
            gates = np.tanh(activations[: 2 * size], out=activations[: 2 * size])
            gates += 1
            gates *= 0.5
            recurrent *= reset
            candidate += recurrent
            state -= np.tanh(candidate, out=candidate)
            states[:-1, step] = np.add(
                candidate, np.multiply(state, update, out=gated_delta), out=state
            )
        log_p, d_states = self._predict(
            states.reshape(size + 1, -1), targets.reshape(-1), gradients
        )
        if gradients:
            self._backpropagate(
                inputs, fused, cache, d_states.reshape(states.shape), gradients
            )
        return log_p.reshape(steps, lanes), state

    def _backpropagate(self, inputs, fused, cache, d_states, gradients) -> None:
        """Backpropagate through a window, overwriting each step's four cached activations with their gradients."""
        size, lanes = self.shape.hidden, inputs.shape[1]
        fused[: 2 * size] *= 2
        fused_t = fused[:, :-1].T.copy()
        d_fused = np.zeros_like(fused)
        d_embedded = np.empty((self.shape.embedding, *inputs.shape))
        d_gate_input = _aligned_empty(fused.dtype, len(fused_t), lanes)
        d_prev_state, d_state, scratch = _aligned_empty(fused.dtype, 3, size, lanes)
        d_prev_state[:] = 0
        for step, (activations, gate_input, gated_delta) in reversed(
            [*enumerate(zip(*cache))]
        ):
            update, reset, recurrent, candidate = activations.reshape(4, size, lanes)
            np.add(d_states[:-1, step], d_prev_state, out=d_state)
            d_state -= np.multiply(d_state, update, out=d_prev_state)
            np.multiply(d_state, gated_delta, out=update)
            np.subtract(1, np.square(candidate, out=candidate), out=candidate)
            candidate *= d_state
            np.subtract(
                candidate, np.multiply(candidate, reset, out=scratch), out=reset
            )
            reset *= recurrent
            recurrent[:] = scratch
            d_fused += activations @ gate_input.T
            d_prev_state += np.matmul(fused_t, activations, out=d_gate_input)[:size]
            d_embedded[:, step] = d_gate_input[size:]
            for lane in (inputs[step] == END).nonzero()[0]:
                d_prev_state[:, lane] = 0
        gradients[1][:] = np.delete(
            d_fused[:, size:], slice(2 * size, 3 * size), axis=0
        )
        gradients[2][:] = d_fused[: 3 * size, :size]
        for column, values in enumerate(d_embedded):
            gradients[0][:, column] = np.bincount(
                inputs.reshape(-1), values.reshape(-1), len(gradients[0])
            )


class _Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with betas of 0.9 and 0.99. Moments are stored as decayed sums."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._steps = 0
        self._sum = np.zeros_like(parameters)
        self._squares = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, n_tokens: int) -> None:
        """Apply one update. ``gradient`` is a sum over about ``n_tokens`` tokens, overwritten as scratch space."""
        self._steps += 1
        gradient *= 1 / n_tokens
        # The tiny offset keeps the moments of unused symbols from decaying into slow subnormal numbers.
        gradient += 1e-15
        self._sum *= 0.9
        self._sum += gradient
        self._squares *= 0.99
        self._squares += np.square(gradient, out=gradient)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-5
        np.divide(self._sum, update, out=update)
        update *= (
            self._learning_rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        self._parameters -= update


def train(
    network: Network,
    streams: Iterable[np.ndarray],
    lanes: int,
    steps: int,
    learning_rate: float,
) -> int:
    """Train for one epoch with truncated backpropagation through time and Adam. Return the total token count.

    Each stream holds whole documents and is reshaped into at most ``lanes`` equal-length lanes, padded by
    wrapping around to the start of the stream.
    """
    optimizer = _Adam(network.parameters, learning_rate)
    n_tokens = 0
    for stream in streams:
        n_tokens += len(stream)
        batch_size = min(
            lanes, _align_lane_count(int((len(stream) / steps) ** 0.5) + 1)
        )
        batch_shape = (batch_size, -(-len(stream) // batch_size))
        inputs = np.resize(np.roll(stream, 1), batch_shape).T
        targets = np.resize(stream, batch_shape).T
        state = network.initial_state(batch_size)
        for start in range(0, len(inputs), steps):
            gradient = np.zeros_like(network.parameters)
            _, state = network.window(
                inputs[start : start + steps],
                targets[start : start + steps],
                state,
                gradient,
            )
            optimizer.step(gradient, batch_size * steps)
    return n_tokens


def _assign_lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack documents, longest first, into the shortest lane. Return each document's lane and offset."""
    lane_lengths = np.zeros(
        min(lanes, _align_lane_count(-(-lengths.sum() // lengths.max()))), np.int64
    )
    lane_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for doc_index in np.argsort(-lengths, kind="stable").tolist():
        lane_ids[doc_index] = shortest = lane_lengths.argmin()
        offsets[doc_index] = lane_lengths[shortest]
        lane_lengths[shortest] += lengths[doc_index]
    return lane_ids, offsets


def log_likelihoods(
    network: Network, stream: np.ndarray, lanes: int, steps: int
) -> np.ndarray:
    """Return the natural log-probability of each whole document in ``stream``, including its ``END`` symbol."""
    documents = np.split(stream, np.flatnonzero(stream == END)[:-1] + 1)
    lengths = np.array([len(document) for document in documents])
    lane_ids, offsets = _assign_lanes(lengths, lanes)
    packed = np.full(
        (lane_ids.max() + 1, (offsets + lengths).max() + 1), END, stream.dtype
    )
    for document, row, start in zip(documents, lane_ids, offsets):
        packed[row, start + 1 : start + 1 + len(document)] = document

    inputs = packed[:, :-1].T
    targets = packed[:, 1:].T
    log_p = np.empty(targets.shape, np.float32, order="F")
    state = network.initial_state(len(packed))
    steps = 2 * steps * lanes // len(packed)
    for start in range(0, len(inputs), steps):
        window = slice(start, start + steps)
        log_p[window], state = network.window(inputs[window], targets[window], state)
    return np.array(
        [
            log_p[a : a + n, row].sum(dtype=np.float64)
            for row, a, n in zip(lane_ids, offsets, lengths)
        ]
    )
