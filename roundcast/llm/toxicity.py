"""A linear toxicity classifier on character n-grams with naive Bayes features.

Each n-gram in a text is a feature whose value is its log-count ratio, which measures how much more
likely it is in toxic than in non-toxic text (Wang and Manning, 2012). Logistic regression on those
values relies on naive Bayes where labelled data is sparse and corrects it elsewhere. Character
n-grams also capture inflections and misspellings that a word list misses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.llm.documents import text_bytes, with_text_results
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import stage
from roundcast.sources.shipping import ship_package

NGRAM_LENGTHS = (3, 4, 5)
MAX_FEATURES = 20_000
PENALTY = 0.001

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Mostly L1 regularisation, so the many benign n-grams in a long text get zero weight.
_L1_RATIO = 0.9
_MAX_ITERATIONS = 60
_EXAMPLES_PER_TASK = 15_000


def hash_ngrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of each n-gram after lowercasing and normalising whitespace."""
    padded = f" {' '.join(text.decode(errors='replace').lower().split())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _HASH_BITS)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


@dataclass(frozen=True)
class NgramFeatures:
    """Selected n-gram hash buckets and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(self.buckets)))
        feature_ids[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return feature_ids

    def present(self, text: bytes) -> np.ndarray:
        """Return the indices of the features present in a text, in ascending order."""
        feature_ids = self._numbers[hash_ngrams(text)]
        return _distinct(feature_ids[feature_ids > 0].astype(np.int32)) - 1


def _fit_features(
    examples: DataFrame, class_counts: list[int], max_features: int
) -> NgramFeatures:
    """Compute per-class document frequencies and select the top n-grams by chi-squared score."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"], batch["label"].to_pylist(), strict=True
            ):
                counts[label][_distinct(hash_ngrams(text.as_py()))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    counts = examples.mapInArrow(count_ngrams, "bucket bigint, clean int, toxic int")
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = stage(counts.groupBy("bucket").agg(*sum_exprs), "gram-counts")
    ngram_totals = np.array(counts.agg(*sum_exprs).fillna(0).first()) + 1

    doc_freq = (F.col("clean") + F.col("toxic")).cast("double")
    residual = F.col("toxic") - doc_freq * (class_counts[1] / sum(class_counts))
    chi_squared = residual**2 / (doc_freq * (sum(class_counts) + 1 - doc_freq))
    top_features = counts.orderBy(chi_squared.desc(), "bucket").limit(max_features)
    buckets, clean, toxic = map(np.array, top_features.toArrow().columns)
    # Smooth in proportion to the class totals so that an unseen n-gram has a log ratio of zero.
    smoothing = 1 / ngram_totals.min()
    ratios = (toxic / ngram_totals[1] + smoothing) / (
        clean / ngram_totals[0] + smoothing
    )
    return NgramFeatures(buckets, np.log(ratios))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model with per-feature log-odds contributions and an intercept."""

    features: NgramFeatures
    effects: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_features: int = MAX_FEATURES,
        penalty: float = PENALTY,
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (columns ``doc_id`` and ``toxic``).

        Other labels and null ids are ignored. An id with both labels is treated as toxic, and
        examples are deduplicated by text and label. If either class is missing or there are no
        n-grams, the model predicts the smoothed fraction of toxic examples for every text.
        """
        ship_package(docs.sparkSession)
        valid_labels = labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").cast("int").alias("label")
        )
        texts = docs.select("doc_id", text_bytes().alias("text"))
        labelled = measure_and_join_lookup(texts, valid_labels, ["doc_id"])
        examples = stage(
            labelled.dropna(subset="label").drop("doc_id").distinct(), "examples"
        )
        class_counts = list(
            examples.agg(*(F.count_if(F.col("label") == n) for n in (0, 1))).first()
        )

        features = NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
        if min(class_counts):
            features = _fit_features(examples, class_counts, max_features)
        if len(features.buckets) == 0:
            return cls(
                features,
                np.zeros(0),
                math.log((class_counts[1] + 1) / (class_counts[0] + 1)),
            )

        @F.udf(VectorUDT(), useArrow=False)
        def build_feature_vector(text: bytes) -> SparseVector:
            indices = features.present(text)
            return SparseVector(
                len(features.buckets), indices, features.ratios[indices]
            )

        scaled = examples.select(
            build_feature_vector("text").alias("features"), "label"
        )
        vectors = stage(scaled, "vectors")
        # Standardising the features would undo the naive Bayes scaling.
        lr_model = LogisticRegression(
            regParam=penalty,
            elasticNetParam=_L1_RATIO,
            maxIter=_MAX_ITERATIONS,
            standardization=False,
        ).fit(vectors.coalesce(math.ceil(sum(class_counts) / _EXAMPLES_PER_TASK)))
        effects = lr_model.coefficients.toArray() * features.ratios
        return cls(features, effects, lr_model.intercept)

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that a text is toxic."""
        log_odds = self.intercept + self.effects[self.features.present(text)].sum()
        return (1 + math.tanh(log_odds / 2)) / 2

    def with_toxicity(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity`` (0 to 1), scoring each full text independently. Null counts as empty."""
        return with_text_results(
            docs,
            lambda texts: [(self.probability(text),) for text in texts],
            "toxicity double",
        )
