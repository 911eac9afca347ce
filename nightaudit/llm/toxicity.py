"""Score text toxicity with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are
probabilities. Spark counts the n-grams per class and fits the regression. The model has a fixed size, so scoring
is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.columns import pack_row, text_or_empty, unpack_row
from nightaudit.sources.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLE_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class ToxicityConfig:
    """Feature extraction and training settings for the toxicity classifier.

    Training uses at most ``sample_rows`` labelled documents, sampled by a hash of their IDs. N-grams are hashed to
    ``hash_bits`` bits and ranked by the G statistic of their per-class counts. The top ``most_features`` with a
    statistic of at least ``least_evidence`` are selected as features.
    """

    lengths: range = range(3, 8)
    hash_bits: int = 22
    most_features: int = 20_000
    least_evidence: float = 10.0
    penalty: float = 0.001
    sample_rows: int = 50_000
    seed: int = 42

    def ngrams(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's n-gram hashes for each length, after normalizing case and whitespace."""
        normalized = f" {' '.join(text.lower().split())} "
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for length in range(1, self.lengths[-1] + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in self.lengths:
                yield (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)


@dataclass(frozen=True)
class NgramFeatures:
    """Selected n-gram hashes and their toxic to non-toxic log-count ratios."""

    settings: ToxicityConfig
    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the features present in the text."""
        indices = np.concatenate(
            [self._numbers[hashes] for hashes in self.settings.ngrams(text)]
        )
        active_indices = np.unique(indices[indices >= 0])
        return active_indices, self.ratios[active_indices]

    @cached_property
    def _numbers(self) -> np.ndarray:
        index_by_hash = np.full(
            1 << self.settings.hash_bits, -1, np.min_scalar_type(-len(self.hashes) - 1)
        )
        index_by_hash[self.hashes] = np.arange(len(self.hashes))
        return index_by_hash


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicityConfig = ToxicityConfig(),
    ) -> ToxicityModel:
        """Fit the model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        Null IDs and labels are dropped, and an ID with conflicting labels is treated as toxic. If a class is missing
        or no n-gram is discriminative, the model always predicts the toxic rate, smoothed with one non-toxic example.
        """
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int")).alias("label"))
            .dropna()
        )
        sampled_labels = doc_labels.orderBy(
            F.xxhash64("doc_id", F.lit(settings.seed))
        ).limit(settings.sample_rows)
        texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        sample = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")
        )
        num_rows, num_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()

        sample = sample.coalesce(num_rows // _SAMPLE_ROWS_PER_TASK + 1)
        features = _select_features(sample, settings)
        if not len(features.hashes):
            return cls(
                features,
                np.empty(0),
                (
                    math.log(num_toxic / (num_rows - num_toxic + 1))
                    if num_toxic
                    else -math.inf
                ),
            )

        vectorize = F.udf(
            lambda text: SparseVector(len(features.hashes), *features.of(text)),
            VectorUDT(),
        )
        vectors = sample.select("label", vectorize("text").alias("features"))
        estimator = LogisticRegression(
            regParam=settings.penalty, standardization=False, maxIter=60, tol=1e-5
        )
        model = estimator.fit(materialize(vectors))
        return cls(features, model.coefficients.toArray(), model.intercept)

    def probability(self, text: str) -> float:
        indices, values = self.features.of(text)
        return (
            1 + math.tanh((self.intercept + self.weights[indices] @ values) / 2)
        ) / 2


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row with a toxicity ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``.

    The full text is the only model input. Null text is treated as empty, so it has no n-grams and gets the model's
    base rate. Duplicate rows are each scored, and empty input returns no rows.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    scored = docs.select(
        pack_row(docs, keep),
        predict_proba(F.make_valid_utf8(text_or_empty())).alias("score"),
    )
    return unpack_row(
        scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def _select_features(sample: DataFrame, settings: ToxicityConfig) -> NgramFeatures:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << settings.hash_bits), np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                # NumPy increments a repeated index only once, so this is document frequency, not term frequency.
                doc_freqs[label][np.concatenate([*settings.ngrams(text.as_py())])] += 1
        seen_hashes = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            [seen_hashes, *doc_freqs[:, seen_hashes].copy()],
            ["hash", "harmless", "toxic"],
        )

    partial_counts = sample.mapInArrow(
        count_ngrams, "hash long, harmless int, toxic int"
    )
    counts = materialize(
        partial_counts.groupBy("hash").agg(
            *(F.sum(name).alias(name) for name in ("harmless", "toxic"))
        )
    )
    total_harmless, total_toxic = counts.agg(F.sum("harmless"), F.sum("toxic")).first()
    if not total_harmless or not total_toxic:
        return NgramFeatures(settings, np.empty(0, np.int64), np.empty(0))

    toxic_prior = total_toxic / (total_toxic + total_harmless)
    toxic = F.col("toxic") + toxic_prior
    harmless = F.col("harmless") + 1 - toxic_prior
    toxic_lift = F.log(toxic / (toxic + harmless) / toxic_prior)
    harmless_lift = F.log(harmless / (toxic + harmless) / (1 - toxic_prior))
    g_statistic = 2 * (toxic * toxic_lift + harmless * harmless_lift)
    candidates = counts.filter(g_statistic >= settings.least_evidence).withColumn(
        "ratio", toxic_lift - harmless_lift
    )
    selected = (
        candidates.orderBy(g_statistic.desc(), "hash")
        .limit(settings.most_features)
        .toArrow()
    )
    return NgramFeatures(
        settings, selected["hash"].to_numpy(), selected["ratio"].to_numpy()
    )
