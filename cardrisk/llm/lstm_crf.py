"""A bidirectional LSTM with a linear-chain CRF on top (Lample et al., NAACL 2016), in NumPy.

Arrays are time-major with the batch dimension last, so each recurrent step is a single matrix
multiplication over all windows and both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardrisk.llm.arrays import lengths_to_offsets

OUTSIDE_TAG = 0

# Training adds a margin to the scores of incorrect tags (softmax-margin; Gimpel and Smith, NAACL
# 2010). With bounded transitions, this lets the decoder prove that nearly all characters are
# outside any span.
TRAINING_MARGIN = 3.0
_MAX_TRANSITION = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam training hyperparameters."""

    embedding: int = 8
    hidden: int = 16
    steps: int = 1_000
    batch: int = 24
    learning_rate: float = 0.015
    max_gradient_norm: float = 5.0
    seed: int = 0


class Network(NamedTuple):
    """BiLSTM-CRF weights. ``gates`` maps ``[hidden, input, 1]`` to each direction's four gates."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Compute emission scores of shape (time, tag, window), trimming ``margin`` from each end.

        Runs the same recurrence as training, but in place and with each gate contiguous in memory.
        Uses tanh x = 2 / (1 + exp(-2x)) - 1, since NumPy's exp is much faster than its tanh on
        CPUs without AVX-512. The cell state is therefore stored scaled by -2.
        """
        (_, n_tags, n_hidden), n_windows, dtype = (
            self.readout.shape,
            symbols.shape[1],
            self.bias.dtype,
        )
        # A single matmul computes both the current step's gates and the previous step's scores.
        readout = np.pad(
            self.readout, [(0, 0), (0, 0), (0, self.gates.shape[2] - n_hidden)]
        )
        weights = np.concatenate([-2 * self.gates, readout], axis=1)
        outputs, inputs = (
            np.zeros((n_rows, 2, n_windows), dtype) for n_rows in weights.shape[1:]
        )
        hidden, cell, inputs[-1] = (
            inputs[:n_hidden],
            np.zeros_like(inputs[:n_hidden]),
            1,
        )
        gates, prev_score = np.split(outputs, [4 * n_hidden])
        candidate, in_gate, forget_gate, out_gate = np.split(gates, 4)
        one, two, four = (np.array(value, dtype) for value in (1, 2, 4))
        scores = np.empty((len(symbols) - margin + 1, n_tags, 2, n_windows), dtype)
        # Overflow in exp is safe: the divisor becomes infinite, which correctly saturates the gate.
        with np.errstate(over="ignore"):
            for symbol_ids, score in zip(
                _stack_bidirectional(symbols).astype(np.intp), scores[:-1]
            ):
                self.embedding.take(
                    symbol_ids, axis=1, out=inputs[n_hidden:-1], mode="clip"
                )
                np.matmul(weights, inputs.swapaxes(0, 1), out=outputs.swapaxes(0, 1))
                score[:] = prev_score
                np.exp(gates, out=gates)
                gates += one
                np.divide(four, candidate, out=candidate)
                candidate -= two
                candidate /= in_gate
                cell /= forget_gate
                cell -= candidate
                np.exp(cell, out=hidden)
                hidden += one
                np.divide(two, hidden, out=hidden)
                hidden -= one
                hidden /= out_gate
        np.matmul(self.readout, hidden.swapaxes(0, 1), out=scores[-1].swapaxes(0, 1))
        emissions = scores[margin + 1 :, :, 0] + scores[:margin:-1, :, 1]
        emissions += self.bias[:, None]
        return emissions

    def is_undecided(self, emissions: np.ndarray) -> np.ndarray:
        """Flag positions where a tag could outscore the outside tag under best-case transitions.

        The best path has the outside tag everywhere else, so each run of flagged positions can be
        decoded independently.
        """
        trans = self.transitions
        max_gain = (trans - trans[:, [OUTSIDE_TAG]]).max(axis=0) + (
            trans - trans[OUTSIDE_TAG]
        ).max(axis=1)
        return (emissions[:, 1:] + max_gain[1:, None]).max(axis=1) >= emissions[
            :, OUTSIDE_TAG
        ]

    def best_tags(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode consecutive runs of the given lengths, each bounded by outside tags."""
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        backpointers = np.zeros(emissions.shape, np.int8)
        best = self.transitions[OUTSIDE_TAG] + emissions[starts]
        for t, count in enumerate(active_counts[1:], start=1):
            scores = best[:count, :, None] + self.transitions
            pos = starts[:count] + t
            backpointers[pos], best[:count] = (
                scores.argmax(axis=1),
                scores.max(axis=1) + emissions[pos],
            )
        tags = np.zeros(len(emissions), np.int8)
        current_tags = (best + self.transitions[:, OUTSIDE_TAG]).argmax(axis=1)
        for t, count in reversed(list(enumerate(active_counts))):
            pos = starts[:count] + t
            tags[pos] = current_tags[:count]
            current_tags[:count] = backpointers[pos, current_tags[:count]]
        return tags

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> "Network":
        """Compute gradients of the batch's mean negative log-likelihood with the training margin."""
        steps = _Step(*map(np.stack, zip(*self._recur(symbols))))
        scores = self.readout @ steps.hidden
        emissions = scores[:, 0] + scores[::-1, 1] + self.bias[:, None]
        d_emissions, d_transitions = _crf_gradients(emissions, self.transitions, tags)
        d_scores = _stack_bidirectional(d_emissions)
        d_gates, d_inputs = self._recur_back(steps, self.readout.mT @ d_scores)

        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        vocab_size = self.embedding.shape[1]
        grad_sums = (
            np.stack(
                [
                    np.bincount(symbols.ravel(), d.ravel(), vocab_size)
                    for d in d_embedded
                ]
            ),
            (d_gates @ steps.inputs.mT).sum(axis=0),
            (d_scores @ steps.hidden.mT).sum(axis=0),
            d_emissions.sum(axis=(0, 2)),
            d_transitions,
        )
        return Network(*[grad_sum / symbols.shape[1] for grad_sum in grad_sums])

    def _recur(self, symbols: np.ndarray) -> Iterator["_Step"]:
        n_hidden = self.readout.shape[2]
        dtype = self.gates.dtype
        hidden = cell = np.zeros((2, n_hidden, symbols.shape[1]), dtype)
        ones = np.ones((2, 1, symbols.shape[1]), dtype)
        for embedded in _stack_bidirectional(
            self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        ):
            inputs = np.concatenate([hidden, embedded, ones], axis=1)
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            # (1 + tanh x) / 2 equals sigmoid(2x), and the weights absorb the factor of 2.
            gates[:, n_hidden:] += 1
            gates[:, n_hidden:] *= 0.5
            candidate, in_gate, forget_gate, out_gate = _split_gates(gates)
            cell = forget_gate * cell + in_gate * candidate
            hidden = out_gate * np.tanh(cell)
            yield _Step(inputs, gates, cell, hidden)

    def _recur_back(
        self, steps: "_Step", d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_hidden = self.readout.shape[2]
        gate_derivatives = 2 * steps.gates * (1 - steps.gates)
        gate_derivatives[:, :, :n_hidden] = 1 - steps.gates[:, :, :n_hidden] ** 2
        tanh_cell = np.tanh(steps.cell)
        d_gates = np.empty_like(steps.gates)
        d_inputs = np.empty_like(steps.inputs)
        d_hidden_next = d_cell = np.zeros_like(steps.cell[0])
        for t in reversed(range(len(d_hidden))):
            candidate, in_gate, forget_gate, out_gate = _split_gates(steps.gates[t])
            d_output = d_hidden[t] + d_hidden_next
            d_cell = d_cell + d_output * out_gate * (1 - tanh_cell[t] ** 2)
            prev_cell = steps.cell[t - 1] if t else 0
            grads = [
                d_cell * in_gate,
                d_cell * candidate,
                d_cell * prev_cell,
                d_output * tanh_cell[t],
            ]
            d_gates[t] = np.concatenate(grads, axis=1) * gate_derivatives[t]
            d_inputs[t] = self.gates.mT @ d_gates[t]
            d_hidden_next = d_inputs[t, :, :n_hidden]
            d_cell = d_cell * forget_gate
        return d_gates, d_inputs[:, :, n_hidden:-1]


class _Step(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def init_network(vocab_size: int, n_tags: int, config: TrainingConfig) -> Network:
    """Initialize random weights, biased to predict the outside tag for every symbol."""
    rng = np.random.default_rng(config.seed)
    n_hidden = config.hidden
    gates = rng.normal(0, 0.15, (2, 4 * n_hidden, n_hidden + config.embedding + 1))
    _, _, forget_gate, _ = _split_gates(gates)
    forget_gate[:, :, -1] = 0.5
    weights = (
        rng.normal(0, 1, (config.embedding, vocab_size)),
        gates,
        rng.normal(0, 0.05, (2, n_tags, n_hidden)),
        np.where(np.arange(n_tags) == OUTSIDE_TAG, 2 * TRAINING_MARGIN, 0.0),
        np.zeros((n_tags, n_tags)),
    )
    return Network(*[weight.astype(np.float32) for weight in weights])


def fit(
    network: Network, symbols: np.ndarray, tags: np.ndarray, config: TrainingConfig
) -> Network:
    """Train the network in place with Adam. ``symbols`` and ``tags`` have shape (time, window)."""
    rng = np.random.default_rng(config.seed)
    n_windows = symbols.shape[1]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if n_windows else 0):
        batch_indices = rng.integers(n_windows, size=config.batch)
        grads = network.gradients(symbols[:, batch_indices], tags[:, batch_indices])
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        clip_scale = config.max_gradient_norm / max(grad_norm, config.max_gradient_norm)
        # Warm up the learning rate to avoid saturating the gates, then decay it to reduce noise.
        progress = step / (config.steps + 1)
        lr = config.learning_rate * min(10 * progress, 1, 2 * (1 - progress))
        for weight, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * ((clip_scale * grad) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        np.clip(
            network.transitions,
            -_MAX_TRANSITION,
            _MAX_TRANSITION,
            out=network.transitions,
        )
    return network


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts using forward-backward."""
    observed = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        emissions.dtype
    )
    emissions = emissions - TRAINING_MARGIN * observed
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for t in range(1, len(exp_emissions)):
        forward[t] *= exp_trans.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
        backward[-t - 1] = exp_trans @ (exp_emissions[-t] * backward[-t])
        backward[-t - 1] /= backward[-t - 1].sum(axis=0)

    def count_pairs(from_tags: np.ndarray, to_tags: np.ndarray) -> np.ndarray:
        return (from_tags @ to_tags.mT).sum(axis=0)

    expected = forward * backward
    expected /= expected.sum(axis=1, keepdims=True)
    suffix_scores = exp_emissions[1:] * backward[1:]
    suffix_scores /= (suffix_scores * (exp_trans.T @ forward[:-1])).sum(
        axis=1, keepdims=True
    )
    d_trans = exp_trans * count_pairs(forward[:-1], suffix_scores) - count_pairs(
        observed[:-1], observed[1:]
    )
    return expected - observed, d_trans


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Return views of the candidate cell state and the input, forget and output gates."""
    return gates.reshape(2, 4, -1, gates.shape[-1]).swapaxes(0, 1)
