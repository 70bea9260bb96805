"""A toxicity classifier trained by weak supervision.

Labelling functions (lexicons and regex patterns) vote on every text. A label model estimates their
accuracies and correlations and assigns each text a posterior label. A linear classifier trained on
those labels generalises to words that co-occur with the labelling functions' cues. Only the
classifier is used for scoring.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName
from quarterbell.llm import batches
from quarterbell.llm.cues import (
    Cue,
    CueMatcher,
    HitMatrix,
    collect_hits,
    select_top_cues,
)
from quarterbell.llm.descent import Adam, sigmoid
from quarterbell.llm.label_model import LabelModel, fit_label_model
from quarterbell.llm.samples import SampleSize, draw_labelled_sample
from quarterbell.llm.voters import (
    MAX_LABELLING_FUNCTIONS,
    SEED_LEXICONS,
    SEED_PATTERNS,
    LabellingFunctions,
    mine_lexicons,
    parse_lexicon,
)
from quarterbell.operators.skew import broadcast_by_row_count
from quarterbell.runtime import checkpoint_without_stats

_N_STEPS = 400
_LEARNING_RATE = 0.2
_L1_PENALTY = 0.2
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    weights: Mapping[Cue, float]
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text is toxic. Empty or null texts score lowest."""
        matcher = CueMatcher(list(self.weights))
        bias = self.bias
        weights = np.array(list(self.weights.values()))
        return batches.score_column(
            lambda texts: sigmoid(matcher(texts).sum_by_text(weights) + bias), text
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    sample_size: SampleSize = SampleSize(),
    n_cues: int = 2048,
) -> ToxicityModel:
    """Fit a model on ``docs``. ``labels`` (doc_id, label; 1 is toxic) may be partial or empty.

    The given labelling functions are extended with lexicons mined from labelled texts. The label
    model is fitted on the votes for all documents. Mining and classifier training each use a sample
    of at most ``sample_size``. Mining evaluates ``n_cues`` cues at a time. The classifier uses
    every cue with support in its sample, so words from a text with many near-duplicates cannot
    crowd out other features. If nothing is labelled or flagged, no text is classified as toxic.
    """
    labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    lexicons = {name: parse_lexicon(entries) for name, entries in lexicons.items()}
    sample = draw_labelled_sample(docs, labels, sample_size)
    max_mined = MAX_LABELLING_FUNCTIONS - len(lexicons) - len(patterns)
    labelling_fns = LabellingFunctions(
        lexicons | mine_lexicons(sample, n_cues, max_mined), patterns
    )

    label_model, posteriors = _infer_posterior_labels(docs, labels, labelling_fns)

    sample = draw_labelled_sample(docs, posteriors, sample_size)
    cues = list(dict.fromkeys([*labelling_fns.cues, *select_top_cues(sample)]))
    weights, bias = _fit_classifier(*collect_hits(sample, cues))
    nonzero_weights = {
        cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0
    }
    return ToxicityModel(labelling_fns, label_model, nonzero_weights, bias)


def _infer_posterior_labels(
    docs: DataFrame, labels: DataFrame, labelling_fns: LabellingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and (doc_id, label). Known labels override the posterior."""
    votes_df = batches.map_values(
        batches.select_id_and_text(docs),
        "text",
        lambda texts: {"votes": labelling_fns(texts)},
        "votes int",
    )
    known_labels = labels.groupBy("doc_id").agg(F.round(F.avg("label")).alias("label"))
    votes_df = checkpoint_without_stats(votes_df.join(known_labels, "doc_id", "left"))
    counts = votes_df.groupBy("votes", "label").count().toArrow()
    counts = counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    model = fit_label_model(
        *(column.to_numpy() for column in counts.columns), len(labelling_fns.names)
    )
    vote_patterns = np.unique(counts["votes"])
    posteriors = pa.table(
        {"votes": vote_patterns, "posterior": model.posterior(vote_patterns)}
    )
    posteriors = broadcast_by_row_count(
        docs.sparkSession.createDataFrame(posteriors), len(vote_patterns)
    )
    label = F.coalesce("label", "posterior").alias("label")
    return model, votes_df.join(posteriors, "votes").select("doc_id", label)


def _fit_classifier(hits: HitMatrix, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression.

    Weights are constrained to be non-negative, so padding a text cannot lower its score.
    """
    weights = np.zeros(hits.shape[1])
    bias = np.zeros(1)
    optimiser = Adam({"weights": weights, "bias": bias}, _LEARNING_RATE, _N_STEPS)
    for _ in range(_N_STEPS):
        errors = sigmoid(hits.sum_by_text(weights) + bias) - targets
        gradients = hits.sum_by_cue(errors) + _L1_PENALTY + _L2_PENALTY * weights
        # The bias gradient includes the empty text as an extra negative example.
        optimiser.descend({"weights": gradients, "bias": errors.sum() + sigmoid(bias)})
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()
