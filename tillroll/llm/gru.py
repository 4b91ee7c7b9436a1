"""A bidirectional GRU for per-byte sequence labelling, implemented in NumPy.

Arrays have shape (time, direction, unit, batch). Both directions run in the same loop, the second
over the reversed bytes, and the batch axis is contiguous in memory.
"""

from typing import NamedTuple

import numpy as np

# Pads the sequences of a batch to equal length. It is outside the byte range and has no label.
PADDING = 256


class Network(NamedTuple):
    """GRU weights. ``embedding`` and ``recurrent`` stack update, reset and candidate rows."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_hidden: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with randomly initialised weights."""
        shapes = (
            (2, 3 * n_hidden, PADDING + 1),
            (2, 3 * n_hidden, n_hidden),
            (2, n_classes, n_hidden),
        )
        weights = [
            rng.normal(0, n_hidden**-0.5, shape).astype(np.float32) for shape in shapes
        ]
        return cls(*weights, np.zeros((n_classes, 1), np.float32))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, class, batch) for symbols of shape (time, batch)."""
        logits = np.empty(
            (len(symbols), 2, len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        for t, (state, *_) in enumerate(self._steps(symbols)):
            np.matmul(self.output, state, out=logits[t])
        return _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return mean per-byte cross-entropy and its gradients, using backpropagation through time.

        ``labels`` holds one class per sequence or one per symbol.
        """
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(symbols))
        )
        logits = self.output @ states
        probs = _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)
        classes = np.arange(len(self.bias))[:, None]
        targets = np.broadcast_to(labels, symbols.shape)[:, None] == classes
        loss_mask = (symbols != PADDING)[:, None]
        weights = (loss_mask / loss_mask.sum()).astype(probs.dtype)
        loss = -(np.log(probs + 1e-12) * targets * weights).sum()

        d_logits = (probs - targets) * weights
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = self.output.swapaxes(1, 2) @ d_logits
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset = np.split(gates, 2, axis=2)

        # Partial derivatives of each hidden state with respect to its three pre-activations.
        dh_dcandidate = (1 - update) * (1 - candidates**2)
        dh_dupdate = (prev_states - candidates) * update * (1 - update)
        dh_dreset = dh_dcandidate * hidden_proj * reset * (1 - reset)
        dh_drecurrent = np.concatenate(
            [dh_dupdate, dh_dreset, dh_dcandidate * reset], axis=2
        )
        recurrent_transposed = self.recurrent.swapaxes(1, 2)
        for t in range(len(symbols) - 1, 0, -1):
            d_via_gates = recurrent_transposed @ (
                dh_drecurrent[t] * np.tile(d_states[t], (1, 3, 1))
            )
            d_states[t - 1] += d_states[t] * update[t] + d_via_gates

        d_preacts = dh_drecurrent * np.tile(d_states, (1, 1, 3, 1))
        d_recurrent = (d_preacts @ prev_states.swapaxes(2, 3)).sum(axis=0)
        d_preacts[:, :, 2 * states.shape[2] :] = dh_dcandidate * d_states
        d_embedding = np.zeros_like(self.embedding)
        for direction, input_ids in enumerate([symbols.ravel(), symbols[::-1].ravel()]):
            for unit, row in enumerate(d_embedding[direction]):
                row += np.bincount(
                    input_ids, d_preacts[:, direction, unit].ravel(), PADDING + 1
                )
        d_output = (d_logits @ states.swapaxes(2, 3)).sum(axis=0)
        return float(loss), [d_embedding, d_recurrent, d_output, d_bias]

    def _steps(self, symbols: np.ndarray):
        """Yield each step's hidden state, gates, candidate and the candidate's recurrent term."""
        n_hidden = self.recurrent.shape[2]
        state = np.zeros((2, n_hidden, symbols.shape[1]), self.bias.dtype)
        inputs = np.empty((2, 3 * n_hidden, symbols.shape[1]), state.dtype)
        for input_ids in zip(symbols, symbols[::-1]):
            for direction in (0, 1):
                self.embedding[direction].take(
                    input_ids[direction], 1, inputs[direction], "wrap"
                )
            preacts = self.recurrent @ state
            gates = preacts[:, : 2 * n_hidden]
            hidden_proj = preacts[:, 2 * n_hidden :]
            # Compute the sigmoid via tanh, which is much faster.
            gates += inputs[:, : 2 * n_hidden]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = gates[:, n_hidden:] * hidden_proj
            candidate += inputs[:, 2 * n_hidden :]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[:, :n_hidden]
            state += candidate
            yield state, gates, candidate, hidden_proj


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
