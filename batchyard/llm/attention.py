"""Gated attention network for multiple instance learning from bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
Instances are rows of a matrix, and each bag is a contiguous block of rows defined by its size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from batchyard.llm.arrays import lengths_to_offsets, concat_ranges

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
BAGS_PER_BATCH = 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.02
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GatedAttention(NamedTuple):
    """Model parameters for the encoder, the two attention branches and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialize random weights and a zero classifier, which predicts 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            encoder=init_weights(num_features, HIDDEN_UNITS),
            encoder_bias=np.zeros(HIDDEN_UNITS, np.float32),
            content=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            gate=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            relevance=init_weights(ATTENTION_UNITS),
            classifier=np.zeros(HIDDEN_UNITS, np.float32),
            classifier_bias=np.zeros(1, np.float32),
        )

    def encode(self, instances: np.ndarray) -> np.ndarray:
        """Compute the hidden representation of each instance."""
        return np.tanh(instances @ self.encoder + self.encoder_bias)

    def attend(self, hidden: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
        """Compute each instance's attention weight, softmax-normalized within its bag."""
        starts = lengths_to_offsets(bag_sizes)[:-1]
        scores = (
            np.tanh(hidden @ self.content) * _sigmoid(hidden @ self.gate)
        ) @ self.relevance
        weights = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), bag_sizes)
        )
        return weights / np.repeat(np.add.reduceat(weights, starts), bag_sizes)

    def classify(
        self, hidden: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and attention-pooled representation."""
        pooled = np.add.reduceat(
            hidden * weights[:, None], lengths_to_offsets(bag_sizes)[:-1]
        )
        return _sigmoid(pooled @ self.classifier + self.classifier_bias), pooled

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean bag-level cross-entropy loss for each parameter."""
        hidden = self.encode(instances)
        weights = self.attend(hidden, bag_sizes)
        probability, pooled = self.classify(hidden, weights, bag_sizes)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)

        d_logits = (probability - labels) / len(bag_sizes)
        d_instance_logits = np.repeat(d_logits, bag_sizes) * weights
        d_scores = d_instance_logits * (
            (hidden - np.repeat(pooled, bag_sizes, axis=0)) @ self.classifier
        )
        d_gated = np.outer(d_scores, self.relevance)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            np.outer(d_instance_logits, self.classifier) + d_content @ self.content.T
        )
        d_hidden = (d_hidden + d_gate @ self.gate.T) * (1 - hidden**2)
        return GatedAttention(
            encoder=instances.T @ d_hidden,
            encoder_bias=d_hidden.sum(axis=0),
            content=hidden.T @ d_content,
            gate=hidden.T @ d_gate,
            relevance=d_scores @ (content * gate),
            classifier=d_logits @ pooled,
            classifier_bias=d_logits.sum(keepdims=True),
        )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
) -> GatedAttention:
    """Train the model with AdamW on random mini-batches of bags."""
    rng = np.random.default_rng(seed)
    model = GatedAttention.untrained(instances.shape[1], rng)
    if not len(bag_sizes):
        return model
    starts = lengths_to_offsets(bag_sizes)
    feature_mean = instances.mean(axis=0, dtype=np.float64).astype(np.float32)
    exp_avgs = list(map(np.zeros_like, model))
    exp_avg_sqs = list(map(np.zeros_like, model))
    for step in range(1, num_steps + 1):
        bag_indices = rng.choice(
            len(bag_sizes), min(BAGS_PER_BATCH, len(bag_sizes)), replace=False
        )
        batch = (
            instances[concat_ranges(starts[bag_indices], bag_sizes[bag_indices])]
            - feature_mean
        )
        grads = model.gradient(batch, bag_sizes[bag_indices], labels[bag_indices])
        lr = LEARNING_RATE * (1 - (step - 1) / num_steps)
        for param, grad, exp_avg, exp_avg_sq in zip(
            model, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += (1 - MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - SQUARE_MOMENTUM) * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - SQUARE_MOMENTUM**step)) + 1e-8
            param -= lr * (
                exp_avg / (1 - MOMENTUM**step) / denom + WEIGHT_DECAY * param
            )
    # Fold the mean centering into the encoder bias so the model accepts uncentered input.
    return model._replace(
        encoder_bias=model.encoder_bias - feature_mean @ model.encoder
    )
