"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a segment."""

from __future__ import annotations

import numpy as np

from starmart.llm.learning import sigmoid

# Segments are arrays of byte values with shape (position, segment), padded with this id.
PADDING_ID = 256


class _GRULayer:
    """A single GRU layer. The first weight axis indexes the update gate, reset gate and candidate state."""

    def __init__(self, hidden_size: int, random: np.random.Generator) -> None:
        self.from_byte = random.normal(0, 0.3, (3, PADDING_ID + 1, hidden_size)).astype(
            np.float32
        )
        self.from_state = random.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, hidden_size, hidden_size)
        ).astype(np.float32)
        # Bias the update gates towards zero so that gradients span many time steps early in training.
        self.from_byte[0] -= 1.5

    def run(self, segments: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, saving activations in ``cache`` for ``gradients``."""
        states = np.zeros(
            (len(segments) + 1, segments.shape[1], self.from_state.shape[1]), np.float32
        )
        for byte_ids, state, next_state in zip(segments, states, states[1:]):
            inputs = self.from_byte.take(byte_ids, axis=1)
            recurrent = state @ self.from_state
            inputs[:2] += recurrent[:2]
            update, reset = sigmoid(inputs[:2])
            candidate = np.tanh(inputs[2] + reset * recurrent[2])
            np.add(state, update * (candidate - state), out=next_state)
            if cache is not None:
                cache.append((update, reset, candidate, recurrent[2]))
        return states

    def gradients(
        self,
        segments: np.ndarray,
        states: np.ndarray,
        cache: list,
        d_outputs: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate through time, given the loss gradient for the hidden state after each position."""
        d_input, d_recurrent = (
            np.empty((3, *d_outputs.shape), d_outputs.dtype) for _ in range(2)
        )
        d_next = 0
        for t in reversed(range(len(segments))):
            update, reset, candidate, recurrent = cache[t]
            d_state = d_outputs[t] + d_next
            d_input[2, t] = d_preactivation = d_state * update * (1 - candidate**2)
            d_input[0, t] = d_recurrent[0, t] = (
                d_state * (candidate - states[t]) * update * (1 - update)
            )
            d_input[1, t] = d_recurrent[1, t] = (
                d_preactivation * recurrent * reset * (1 - reset)
            )
            d_recurrent[2, t] = d_preactivation * reset
            d_next = d_state * (1 - update) + (
                d_recurrent[:, t] @ self.from_state.mT
            ).sum(axis=0)

        byte_ids = segments.ravel()
        d_input, d_recurrent = d_input.reshape(
            3, len(byte_ids), -1
        ), d_recurrent.reshape(3, len(byte_ids), -1)
        d_embedding = [
            [np.bincount(byte_ids, d_unit, PADDING_ID + 1) for d_unit in d_gate.T]
            for d_gate in d_input
        ]
        return [
            np.array(d_embedding).mT,
            states[:-1].reshape(len(byte_ids), -1).T @ d_recurrent,
        ]


class ByteTagger:
    """A forward and a backward GRU layer, with a softmax classifier over their hidden states."""

    def __init__(
        self, num_classes: int, hidden_size: int, random: np.random.Generator
    ) -> None:
        self.layers = _GRULayer(hidden_size, random), _GRULayer(hidden_size, random)
        self.to_class = random.normal(0, 0.1, (2, num_classes, hidden_size)).astype(
            np.float32
        )
        self.bias = np.zeros((num_classes, 1), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        gru_weights = [
            weight
            for layer in self.layers
            for weight in (layer.from_byte, layer.from_state)
        ]
        return [*gru_weights, self.to_class, self.bias]

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, position, segment), with zeros at padded positions."""
        return self._classify(
            segments, self.layers[0].run(segments), self.layers[1].run(segments[::-1])
        )[0]

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy in ``weights`` order, given one label per segment."""
        caches = [], []
        fwd_states = self.layers[0].run(segments, caches[0])
        bwd_states = self.layers[1].run(segments[::-1], caches[1])
        d_logits, features = self._classify(segments, fwd_states, bwd_states)
        valid_mask = segments != PADDING_ID
        d_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
        d_logits = d_logits.reshape(len(d_logits), -1) / np.float32(valid_mask.sum())

        d_states = [
            (d_logits.T @ weight).reshape(*segments.shape, -1)
            for weight in self.to_class
        ]
        return [
            *self.layers[0].gradients(segments, fwd_states, caches[0], d_states[0]),
            *self.layers[1].gradients(
                segments[::-1], bwd_states, caches[1], d_states[1][::-1]
            ),
            np.stack([d_logits @ layer_features for layer_features in features]),
            d_logits.sum(axis=1, keepdims=True),
        ]

    def _classify(
        self, segments: np.ndarray, fwd_states: np.ndarray, bwd_states: np.ndarray
    ) -> tuple[np.ndarray, list]:
        features = [
            states.reshape(segments.size, -1)
            for states in (fwd_states[1:], bwd_states[:0:-1])
        ]
        scores = (
            self.to_class[0] @ features[0].T
            + self.to_class[1] @ features[1].T
            + self.bias
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (segments.ravel() != PADDING_ID) / scores.sum(axis=0)
        return scores.reshape(-1, *segments.shape), features
