"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, weighted
by gated attention and pooled into a weighted mean, which is then scored. See Ilse
et al., "Attention-based Deep Multiple Instance Learning" (2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quarterbell.functions.text import ColumnOrName
from quarterbell.llm import batches
from quarterbell.llm.descent import Adam, sigmoid
from quarterbell.llm.passages import N_FEATURES, Bags, extract_passage_features
from quarterbell.llm.samples import SampleSize, draw_labelled_sample

_ENCODING_DIM = 32
_GATE_DIM = 16
_BAGS_PER_BATCH = 96
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_SATURATED_LOGIT = 10.0
_PASSAGE_BYTES = N_FEATURES * np.dtype(np.float16).itemsize


class Activations(NamedTuple):
    inputs: np.ndarray
    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the training sample's mean feature vector used to centre the inputs."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text is good. Empty or null text is one empty passage."""
        return batches.score_column(
            lambda texts: self.forward(extract_passage_features(texts)).score, text
        )

    def explain(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, attention), with each passage's attention weight in text order."""

        def explain_batch(texts: pa.Array) -> batches.Columns:
            bags = extract_passage_features(texts)
            activations = self.forward(bags)
            attention = pa.ListArray.from_arrays(
                batches.sizes_to_offsets(bags.sizes), activations.attention
            )
            return {"score": activations.score, "attention": attention}

        schema = "score double, attention array<double>"
        return batches.map_values(
            batches.select_id_and_text(docs), "text", explain_batch, schema
        )

    def forward(self, bags: Bags) -> Activations:
        weights, starts = self.weights, bags.starts
        inputs = bags.features - self.centre
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encodings @ weights["content"])
        gate = sigmoid(encodings @ weights["gate"])
        exp_logits = np.exp((content * gate) @ weights["attention"])
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bags.sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encodings, content, gate, attention, pooled, score)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags by backpropagation."""
        weights = self.weights
        inputs, encodings, content, gate, attention, pooled, score = self.forward(bags)
        error = (score - labels) / len(labels)
        passage_error = np.repeat(error, bags.sizes) * attention
        logit_diff = encodings @ weights["output"] - np.repeat(
            pooled @ weights["output"], bags.sizes
        )
        d_gated = np.outer(passage_error * logit_diff, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encodings = np.outer(passage_error, weights["output"])
        d_encodings += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = d_encodings * (1 - encodings**2)
        return {
            "encoder": inputs.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attention": (passage_error * logit_diff) @ (content * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleSize = SampleSize(),
    n_steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (doc_id, label; 1 is good), using a sample bounded by ``sample_limits``.

    If there is only one class, the model always predicts it. With no labels, it always predicts good.
    """
    bags, targets = _collect_bags(draw_labelled_sample(docs, labels, sample_limits))
    rng = np.random.default_rng(seed)
    weights = _init_weights(rng)
    if (targets == 1).all() or (targets == 0).all():
        weights["output_bias"] += (
            _SATURATED_LOGIT if targets.all() else -_SATURATED_LOGIT
        )
        return QualityModel(np.zeros(N_FEATURES), weights)
    model = QualityModel(bags.features.mean(axis=0, dtype=float), weights)
    optimiser = Adam(weights, _LEARNING_RATE, n_steps)
    for _ in range(n_steps):
        batch_indices = rng.choice(
            len(targets), min(len(targets), _BAGS_PER_BATCH), replace=False
        )
        grads = model.gradients(bags.take(batch_indices), targets[batch_indices])
        optimiser.descend(
            {name: grads[name] + _WEIGHT_DECAY * weights[name] for name in weights}
        )
    return model


def _collect_bags(sample: DataFrame) -> tuple[Bags, np.ndarray]:
    """Extract passage features on the executors and collect them to the driver without the text."""

    def featurize_batch(texts: pa.Array) -> batches.Columns:
        bags = extract_passage_features(texts)
        offsets = batches.sizes_to_offsets(bags.sizes) * _PASSAGE_BYTES
        return {
            "features": batches.from_byte_buffer(
                bags.features.ravel().view(np.uint8), offsets
            )
        }

    featurized = batches.map_values(sample, "text", featurize_batch, "features binary")
    featurized = featurized.toArrow().sort_by("key")
    data, offsets = batches.to_byte_buffer(featurized["features"].combine_chunks())
    features = data.view(np.float16).reshape(-1, N_FEATURES)
    return (
        Bags(features, np.diff(offsets) // _PASSAGE_BYTES),
        featurized["label"].to_numpy(),
    )


def _init_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_normal(N_FEATURES, _ENCODING_DIM),
        "encoder_bias": np.zeros(_ENCODING_DIM),
        "content": init_normal(_ENCODING_DIM, _GATE_DIM),
        "gate": init_normal(_ENCODING_DIM, _GATE_DIM),
        "attention": init_normal(_GATE_DIM),
        "output": np.zeros(_ENCODING_DIM),
        "output_bias": np.zeros(1),
    }
