"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Tags use the BIO scheme: 0 is O, and entity type ``k`` has B tag ``2k + 1`` and I tag ``2k + 2``. Arrays are
time-major with the batch axis last. During training, both directions are stacked along an axis of length two.

Gates use hard sigmoids, and the candidate and cell state are clipped to [-1, 1], in both training and inference.
Each character needs 160 such activations, and smooth ones would cost more than all the matrix multiplications.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# ASCII characters map to their code points, except that all digits share one symbol. Others map to a character class.
LETTER, CAPITAL, MARK, PADDING = range(128, 132)

_FORBIDDEN_SCORE = -1e4
_GATE_SLOPE = 0.25
_CACHE_LINE_BYTES = 64
_CLASSIFIED_CODE_POINTS = 0x3100


def _encode_character(character: str) -> int:
    if character.isdigit():
        return ord("0")
    if character.isascii():
        return ord(character)
    if character.isspace():
        return ord(" ")
    return CAPITAL if character.isupper() else LETTER if character.isalpha() else MARK


_SYMBOLS = np.array(
    [
        *(
            _encode_character(chr(code_point))
            for code_point in range(_CLASSIFIED_CODE_POINTS)
        ),
        LETTER,
    ],
    np.uint8,
)


def encode_text(text: str) -> np.ndarray:
    """Encode text as one input symbol per code point."""
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip")


def _aligned_zeros(rows: int, columns: int) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD loads do not cross cache lines."""
    buffer = np.zeros(rows * columns + _CACHE_LINE_BYTES, np.float32)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + rows * columns].reshape(rows, columns)


def _activation_params(hidden_size: int, dtype: np.dtype) -> np.ndarray:
    """Return slope, offset and lower bound column vectors for the gate and candidate units. All upper bounds are 1."""
    return np.repeat(
        np.array([(_GATE_SLOPE, 0.5, 0), (1, 0, -1)], dtype),
        [3 * hidden_size, hidden_size],
        axis=0,
    ).T[:, :, None]


class Tagger(NamedTuple):
    """BiLSTM-CRF model weights.

    ``gates`` maps each direction's (embedding, hidden state) to the input, forget and output gates and the candidate.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (time, tag, batch). Trailing padding does not affect other positions."""
        scores = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        for t, step_scores in enumerate(self._read(symbols, 0)):
            np.add(step_scores, self.bias[:, None], out=scores[t])
        for t, step_scores in enumerate(self._read(symbols[::-1], 1)):
            scores[~t] += step_scores
        return scores

    def _read(self, symbols: np.ndarray, direction: int) -> Iterator[np.ndarray]:
        """Yield one direction's contribution to the emission scores at each time step.

        Runs the same recurrence as :func:`lstm_steps`, but reuses buffers that stay in the CPU cache. The activation
        slopes are folded into the weights, and the offsets are applied through a constant last input.
        """
        hidden_size = self.readout.shape[2]
        embedding_size = len(self.embeddings)
        batch_size = symbols.shape[1]
        slopes, offsets, _ = _activation_params(hidden_size, self.gates.dtype)
        weights = np.hstack([self.gates[direction] * slopes, offsets])
        readout = self.readout[direction]
        inputs, gates, cell = (
            _aligned_zeros(rows, batch_size)
            for rows in (embedding_size + hidden_size + 1, 4 * hidden_size, hidden_size)
        )
        inputs[-1] = 1
        embedded = inputs[:embedding_size].T
        hidden = inputs[embedding_size:-1]
        sigmoids = gates[: 3 * hidden_size]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        embedding_table = np.ascontiguousarray(self.embeddings.T)
        for step_symbols, is_padded in zip(
            symbols, (symbols.max(axis=1) == PADDING).tolist(), strict=True
        ):
            embedded[:] = embedding_table.take(step_symbols, axis=0)
            np.matmul(weights, inputs, out=gates)
            sigmoids.clip(0, 1, out=sigmoids)
            candidate.clip(-1, 1, out=candidate)
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            if is_padded:
                cell *= (step_symbols != PADDING).astype(cell.dtype)
            np.multiply(cell.clip(-1, 1, out=cell), output_gate, out=hidden)
            yield readout @ hidden

    def moves(self) -> np.ndarray:
        """Return the (from, to) transition scores, masked so that an I tag only follows a tag of the same type."""
        from_tag, to_tag = np.indices(self.transitions.shape)
        allowed = (
            (to_tag == 0) | (to_tag % 2 == 1) | ((from_tag + 1) // 2 == to_tag // 2)
        )
        return np.where(allowed, self.transitions, _FORBIDDEN_SCORE)

    def screen(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return the index and (time, tag) emission scores of each window whose best path may contain a span.

        Windows must end in padding, so that paths start from and return to the O tag.
        """
        scores = self.emissions(symbols)
        scores[:, 0][symbols == PADDING] = -_FORBIDDEN_SCORE
        candidate_indices = np.flatnonzero(best_span_gain(scores, self.moves()) > 0)
        return zip(
            candidate_indices.tolist(),
            np.moveaxis(scores.take(candidate_indices, axis=2), 2, 0),
            strict=True,
        )

    def decode(
        self, windows: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decode the scores from :meth:`screen` into each window's best tags and their margins over the O tag."""
        scores = np.zeros(
            (max(map(len, windows)), len(self.bias), len(windows)), self.bias.dtype
        )
        scores[:, 0] = -_FORBIDDEN_SCORE
        for batch_index, window in enumerate(windows):
            scores[: len(window), :, batch_index] = window
        transitions = self.moves()
        scores[0] += transitions[0][:, None]
        paths = viterbi(scores, transitions)
        margins = (
            np.take_along_axis(scores, paths[:, None], axis=1)[:, 0] - scores[:, 0]
        )
        return zip(paths.T, margins.T, strict=True)


def best_span_gain(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-window upper bound on the score one span adds to a path. If it is 0, the best path has no span.

    Entity types are scored independently, which makes this a much cheaper prefilter for Viterbi decoding.
    """
    transitions = transitions - transitions[0, 0]
    begin_tags = np.arange(1, len(transitions), 2)
    exit_scores = (transitions - transitions[0])[:, [0, *begin_tags]].max(axis=1)[1:]
    # Add each tag's incoming transition score up front. B tags also carry the difference between B->I and I->I.
    inside_scores = transitions[begin_tags + 1, begin_tags + 1]
    begin_adjustment = transitions[begin_tags, begin_tags + 1] - inside_scores
    entry_scores = (
        np.stack([transitions[0, begin_tags] + begin_adjustment, inside_scores], axis=1)
        .reshape(-1, 1)
        .repeat(scores.shape[2], axis=1)
    )
    exit_scores[::2] -= begin_adjustment
    best_gains, gains, prev_gains = np.full(
        (3, *entry_scores.shape), _FORBIDDEN_SCORE, scores.dtype
    )
    for step_scores in scores:
        gains, prev_gains = (
            np.subtract(step_scores[1:], step_scores[0], out=prev_gains),
            gains,
        )
        gains += entry_scores
        gains[1::2] += np.maximum(prev_gains[::2], prev_gains[1::2])
        np.maximum(best_gains, gains, out=best_gains)
    return (best_gains + exit_scores[:, None]).max(axis=0, initial=0)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window, with shape (time, batch)."""
    path_scores = np.array(scores, order="C")
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
        path_scores[t] -= path_scores[t].max(axis=0)
    paths = np.empty((len(path_scores), path_scores.shape[2]), np.int64)
    paths[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(path_scores) - 2, -1, -1):
        paths[t] = (path_scores[t] + transitions[:, paths[t + 1]]).argmax(axis=0)
    return paths


def init_tagger(
    n_entity_types: int,
    rng: np.random.Generator,
    hidden_size: int = 16,
    embedding_size: int = 12,
) -> Tagger:
    """Initialize a tagger with random weights."""
    n_tags = 2 * n_entity_types + 1
    input_size = embedding_size + hidden_size
    embeddings = rng.normal(0, 0.5, (embedding_size, PADDING + 1))
    gates = rng.normal(0, input_size**-0.5, (2, 4 * hidden_size, input_size))
    # The first embedding dimension starts equal for all symbols and acts as a bias that keeps the forget gates open.
    embeddings[0], gates[:, hidden_size : 2 * hidden_size, 0] = 1, 1.5
    weights = (
        embeddings,
        gates,
        rng.normal(0, 0.1, (2, n_tags, hidden_size)),
        np.zeros(n_tags),
        np.zeros((n_tags, n_tags)),
    )
    return Tagger(*(values.astype(np.float32) for values in weights))


def train_tagger(
    sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
    n_entity_types: int,
    steps: int,
    learning_rate: float = 0.03,
) -> Tagger:
    """Train a tagger with Adam to maximize the likelihood of the (symbols, tags) batches.

    Half of the windows start from the previous batch's final cell state, so that the model generalizes to
    windows much longer than those it is trained on.
    """
    rng = np.random.default_rng(0)
    tagger = init_tagger(n_entity_types, rng)
    cell = None
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients, cell = loss_and_gradients(tagger, *sample_batch(rng), cell)
        cell = np.roll(cell, 1, axis=2)
        cell[:, :, ::2] = 0
        clip_factor = max(
            1.0,
            float(np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))),
        )
        step_size = (
            learning_rate
            * min(1, 2.02 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient / clip_factor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_factor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def lstm_steps(
    tagger: Tagger, symbols: np.ndarray, cell: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the BiLSTM over unpadded windows, yielding each step's inputs, gate values, cell state and hidden state."""
    hidden_size = tagger.readout.shape[2]
    hidden = np.zeros((2, hidden_size, symbols.shape[1]), tagger.gates.dtype)
    cell = hidden if cell is None else cell
    slopes, offsets, lower_bounds = _activation_params(hidden_size, hidden.dtype)
    scaled_weights = tagger.gates * slopes
    for embedded in np.moveaxis(
        tagger.embeddings[:, np.stack([symbols, symbols[::-1]], axis=1)], 0, 2
    ).copy():
        inputs = np.concatenate([embedded, hidden], axis=1)
        gates = np.minimum(
            np.maximum(scaled_weights @ inputs + offsets, lower_bounds), 1
        )
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, hidden_size, -1
        ).swapaxes(0, 1)
        cell = (forget_gate * cell + input_gate * candidate).clip(-1, 1)
        hidden = output_gate * cell
        yield inputs, gates, cell, hidden


def loss_and_gradients(
    tagger: Tagger,
    symbols: np.ndarray,
    tags: np.ndarray,
    initial_cell: np.ndarray | None = None,
) -> tuple[float, Tagger, np.ndarray]:
    """Return the negative log-likelihood of the tags, its gradients and the final cell state, for unpadded windows."""
    inputs, gates, cells, hidden_states = map(
        np.array, zip(*lstm_steps(tagger, symbols, initial_cell), strict=True)
    )
    direction_scores = tagger.readout @ hidden_states
    scores = direction_scores[:, 0] + direction_scores[::-1, 1] + tagger.bias[:, None]
    loss, grad_scores, grad_transitions = _crf_loss(scores, tagger.moves(), tags)
    grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
        scores.dtype
    )

    embedding_size = len(tagger.embeddings)
    hidden_size = hidden_states.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.roll(cells, 1, axis=0)
    unclipped_mask = (np.abs(cells) < 1).astype(cells.dtype)
    prev_cells[0] = 0 if initial_cell is None else initial_cell
    # Start with each gate's slope times the value it multiplies. The loop then applies the upstream gradients.
    slopes, _, lower_bounds = _activation_params(hidden_size, gates.dtype)
    grad_gates = np.stack([candidate, prev_cells, cells, input_gate], axis=2)
    grad_gates *= (((gates > lower_bounds) & (gates < 1)) * slopes).reshape(
        grad_gates.shape
    )
    grad_hidden_states = tagger.readout.swapaxes(1, 2) @ grad_direction_scores
    grad_inputs = np.empty_like(inputs)
    grad_cell = 0
    grad_recurrent = 0
    transposed_weights = np.ascontiguousarray(tagger.gates.swapaxes(1, 2))
    for t in reversed(range(len(symbols))):
        grad_hidden = grad_hidden_states[t] + grad_recurrent
        grad_cell = (grad_cell + grad_hidden * output_gate[t]) * unclipped_mask[t]
        grad_gates[t, :, :2] *= grad_cell[:, None]
        grad_gates[t, :, 2] *= grad_hidden
        grad_gates[t, :, 3] *= grad_cell
        np.matmul(
            transposed_weights,
            grad_gates[t].reshape(2, 4 * hidden_size, -1),
            out=grad_inputs[t],
        )
        grad_recurrent = grad_inputs[t, :, embedding_size:]
        grad_cell = grad_cell * forget_gate[t]

    flat_symbols = np.stack([symbols, symbols[::-1]], axis=1).ravel().astype(np.intp)
    gradients = Tagger(
        np.array(
            [
                np.bincount(flat_symbols, grad_inputs[:, :, dim].ravel(), PADDING + 1)
                for dim in range(embedding_size)
            ]
        ),
        (grad_gates.reshape(gates.shape) @ inputs.swapaxes(2, 3)).sum(axis=0),
        (grad_direction_scores @ hidden_states.swapaxes(2, 3)).sum(axis=0),
        grad_scores.sum(axis=(0, 2)),
        grad_transitions,
    )
    return loss, gradients, cells[-1]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients with the forward-backward algorithm.

    The gradients are the expected minus the observed counts of tags and transitions.
    """
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        normalizers[t] = forward[t].sum(axis=0)
        forward[t] /= normalizers[t]
    weighted_backward = exp_scores / normalizers
    for t in range(len(exp_scores) - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]
    observed_tags = tags[:, None] == np.arange(len(transitions))[:, None]
    observed_transitions = np.bincount(
        (tags[:-1] * len(transitions) + tags[1:]).ravel(), minlength=transitions.size
    ).reshape(transitions.shape)
    loss = (
        np.log(normalizers).sum()
        - scores[observed_tags].sum()
        - (transitions * observed_transitions).sum()
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return (
        float(loss),
        forward * backward - observed_tags,
        expected_transitions - observed_transitions,
    )
