"""A toxicity classifier trained by weak supervision.

Lexicon and regex voters (labeling functions) are applied to every document. A generative label
model estimates their accuracies and correlations, and converts their votes into a probability per
document. A logistic regression is trained on those soft labels. Its features also include terms
outside the voters' lexicons, so it can detect toxic documents on which all voters abstain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from riskframe.llm.label_model import LabelModel, fit_label_model, sigmoid
from riskframe.llm.lexicons import (
    NUM_STEM_VOTERS,
    STOCK_VOTERS,
    NUM_WORD_VOTERS,
    Voter,
    learn_lexicons,
    match_terms,
)
from riskframe.llm.rows import column, sample_labels, text_or_empty, with_struct_fields
from riskframe.llm.term_filter import TermFilter
from riskframe.llm.words import distinct_pairs, group_into_lists, map_texts
from riskframe.operators.joins import lookup_join
from riskframe.session import cached, checkpoint, task_count

# The label model is fitted on counts per vote pattern, so its input is at most 3 * 2 ** 20 rows.
MAX_VOTERS = 20

_MIN_PROBABILITY = 1e-4
# Weight of the label model's estimate, as a pseudo-count of labels per vote pattern.
_MODEL_PRIOR_WEIGHT = 2
_MAX_BROADCAST_PATTERNS = 200_000


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts binary text features: one per voter, followed by the features from ``terms``."""

    voters: tuple[Voter, ...]
    terms: TermFilter
    voter_terms: pa.Array
    term_votes: np.ndarray

    @classmethod
    def of(cls, voters: Sequence[Voter], terms: TermFilter) -> FeatureExtractor:
        term_votes = {}
        for bit, voter in enumerate(voters):
            for term in voter.terms:
                term_votes[term] = term_votes.get(term, 0) | 1 << bit
        voter_terms = list(term_votes)
        masks = np.array([*term_votes.values(), 0], np.int64)
        return cls(
            tuple(voters),
            terms.including(voter_terms),
            pa.array(voter_terms, pa.string()),
            masks,
        )

    def __len__(self) -> int:
        return len(self.voters) + self.terms.width

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vote bitmask and the distinct (text index, feature index) pairs."""
        matches = match_terms(texts, self.terms)
        term_rows = matches.rows
        term_features = self.terms.features(matches.vocabulary)[matches.codes]
        term_idx = pc.index_in(matches.vocabulary, self.voter_terms).fill_null(
            len(self.voter_terms)
        )
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, term_rows, self.term_votes[term_idx.to_numpy()][matches.codes]
        )
        for bit, voter in enumerate(self.voters):
            if voter.pattern:
                is_match = pc.match_substring_regex(texts, voter.pattern)
                votes[is_match.to_numpy(zero_copy_only=False)] |= 1 << bit
        vote_rows, vote_features = np.nonzero(self.vote_matrix(votes))
        features = np.concatenate([vote_features, term_features + len(self.voters)])
        return votes, *distinct_pairs(np.concatenate([vote_rows, term_rows]), features)

    def vote_matrix(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return (votes[:, None] >> np.arange(len(self.voters)) & 1).astype(np.int8)

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return one struct per text with its vote bitmask and feature indices."""
        votes, rows, features = self.find(texts)
        fields = [pa.array(votes), group_into_lists(rows, features, len(texts))]
        return pa.StructArray.from_arrays(fields, ["votes", "features"])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the ``evidence`` features, and the label model used to train it."""

    evidence: FeatureExtractor
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        _, rows, features = self.evidence.find(texts)
        return sigmoid(
            self.intercept + np.bincount(rows, self.weights[features], len(texts))
        )


def _compute_soft_labels(
    doc_counts: DataFrame, extractor: FeatureExtractor
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and ``doc_counts`` with the soft label ``toxic``.

    Known labels take precedence, and also adjust the model's probability for their vote pattern.
    """
    patterns = (
        doc_counts.groupBy("votes", "label").agg(F.sum("count").alias("n")).toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = patterns["votes"].to_numpy()
    labels = patterns["label"].cast(pa.float64()).to_numpy()
    counts = patterns["n"].to_numpy()
    model = fit_label_model(extractor.vote_matrix(votes), counts, labels)

    votes, pattern_idx = np.unique(votes, return_inverse=True)
    n_positive, n_labelled = (
        np.bincount(pattern_idx, counts * mask) for mask in (labels == 1, labels >= 0)
    )
    prior = _MODEL_PRIOR_WEIGHT * model.posterior(extractor.vote_matrix(votes))
    probs = pa.table(
        {
            "votes": votes,
            "chance": (n_positive + prior) / (n_labelled + _MODEL_PRIOR_WEIGHT),
        }
    )
    probs = doc_counts.sparkSession.createDataFrame(probs)
    joined_df = lookup_join(doc_counts, probs, ["votes"], _MAX_BROADCAST_PATTERNS)
    soft_label = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * coalesce(
        "label", "chance"
    )
    return model, joined_df.select("features", "count", soft_label.alias("toxic"))


def _fit_linear(
    soft_labels: DataFrame, n_features: int, l2: float, max_iter: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels, using one probability-weighted row per class.

    Every feature indicates toxicity, so coefficients are constrained to be non-negative.
    """
    n_rows, n_docs = soft_labels.agg(count("*"), F.sum("count")).first()
    if not n_rows:
        return np.zeros(n_features), math.log(_MIN_PROBABILITY)
    weighted_df = soft_labels.selectExpr(
        "CAST(features AS ARRAY<STRING>) AS names",
        "posexplode(array(count * (1 - toxic), count * toxic)) AS (label, weight)",
    )
    feature_names = [str(feature) for feature in range(n_features)]
    vectorized_df = CountVectorizerModel.from_vocabulary(
        feature_names, "names", "features"
    ).transform(weighted_df)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=l2 / n_docs,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, np.zeros(n_features)),
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    with cached(
        vectorized_df.drop("names").repartition(
            task_count(soft_labels.sparkSession, n_rows)
        )
    ) as train_df:
        model = regression.fit(train_df)
    if model.summary.totalIterations >= max_iter:
        logging.getLogger(__name__).warning(
            "The toxicity classifier reached max_iter=%d", max_iter
        )
    return model.coefficients.toArray(), model.intercept


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Sequence[Voter] = STOCK_VOTERS,
    max_labelled: int = 50_000,
    l2: float = 0.1,
    max_iter: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs``, with optional 0/1 ``labels`` for a subset.

    Up to ``max_labelled`` labels, sampled by hash, are used to learn additional voters and to
    anchor the label model. Every term associated with toxic texts in that sample becomes a feature.
    Null labels are treated as unknown, and conflicting labels resolve to 1. Vote counting and
    training use all documents, aggregated by identical features. ``l2`` is the ridge penalty, and a
    warning is logged if the fit does not converge within ``max_iter`` iterations. Unlabelled texts
    are never shuffled, and the model size is bounded regardless of vocabulary size. If ``docs`` is
    empty, the model classifies everything as non-toxic.
    """
    if not 0 < len(voters) <= MAX_VOTERS - NUM_WORD_VOTERS - NUM_STEM_VOTERS:
        raise ValueError(
            f"Give between 1 and {MAX_VOTERS - NUM_WORD_VOTERS - NUM_STEM_VOTERS} voters"
        )
    corpus = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    if labels is None:
        corpus = corpus.withColumn("label", lit(None).cast("int"))
        learned_voters = []
        terms = TermFilter()
    else:
        corpus = corpus.join(
            sample_labels(labels, id_column, label_column, max_labelled), "id", "left"
        )
        learned_voters, terms = learn_lexicons(
            corpus.filter("label IS NOT NULL").drop("id")
        )

    extractor = FeatureExtractor.of([*voters, *learned_voters], terms)
    feature_struct = map_texts(
        extractor.describe, "votes long, features array<int>", col("text")
    )
    doc_counts = checkpoint(
        with_struct_fields(corpus, feature_struct)
        .groupBy("votes", "features", "label")
        .count()
    )
    label_model, soft_labels = _compute_soft_labels(doc_counts, extractor)
    return ToxicityModel(
        extractor, label_model, *_fit_linear(soft_labels, len(extractor), l2, max_iter)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    An empty text gets the same score as any text with no matching features.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        score = model.score(texts)
        fields = [pa.array(score), pa.array((score >= threshold).astype(np.int32))]
        return pa.StructArray.from_arrays(fields, ["score", "predicted"])

    return with_struct_fields(
        docs,
        map_texts(predict, "score double, predicted int", text_or_empty(text_column)),
    )
