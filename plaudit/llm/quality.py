"""A text quality classifier: a linear SVM over Naive Bayes features (NBSVM; Wang and Manning, 2012)."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.frames import column, limit_arrow_batch_size

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A word shape preserves punctuation and length, and maps letters, digits and non-ASCII bytes to a character class.
WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)
REPEATED_WORD = 1

# Sigmoid slope, chosen so that a text exactly on the SVM margin scores 0.95 or 0.05.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: per-feature log-count ratios and a linear model over binary features scaled by them."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Null and blank texts get the same score. Each row is scored independently on its full text, with no shuffle.
        """
        limit_arrow_batch_size(docs.sparkSession)
        scored = docs.withColumn("score", self._score(text))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def accepted(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter to the rows predicted to be high quality, without adding columns."""
        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(self._score(text) >= 0.5)

    def _score(self, text: str) -> Column:
        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            features = (
                extract_hashed_features(value.as_py() or b"") for value in texts
            )
            margins = np.fromiter(
                (
                    self.weights[indices]
                    @ _normalized_feature_values(self.ratios, indices)
                    for indices in features
                ),
                np.float64,
            )
            return pa.array((1 + np.tanh(SCORE_SLOPE * (margins + self.bias) / 2)) / 2)

        return score_texts(column(text).cast("binary"))


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a ``QualityModel`` by dual coordinate descent (Hsieh et al., 2008), with hinge loss weighted by ``cost``.

    Training uses a bounded sample: labelled ids in hash order, limited to ``max_rows`` rows and
    ``max_indicators`` features in total (four bytes each). It stops once no projected gradient exceeds
    ``tolerance``, or after ``max_epochs`` epochs.
    """

    max_rows: int = 20_000
    max_indicators: int = 25_000_000
    cost: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 50
    seed: int = 0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> QualityModel:
        """Train on the texts in ``docs`` that ``labels`` marks as 1 (high quality) or 0 (low quality).

        Null ids and other label values are ignored. Conflicting labels are resolved by majority vote, and tied
        ids are dropped. Rows are deduplicated by id. If only one class remains, the model always predicts it;
        if no examples remain, every text scores 0.5.
        """
        limit_arrow_batch_size(docs.sparkSession)
        row_id = column(id_column).alias("id")
        votes = (
            labels.filter(column(label).isin(0, 1))
            .select(row_id, (2 * column(label) - 1).alias("vote"))
            .dropna()
        )
        majority_labels = (
            votes.groupBy("id")
            .agg(F.signum(F.sum("vote")).alias("sign"))
            .filter("sign != 0")
        )
        sort_keys = [F.xxhash64("id", F.lit(self.seed)), F.col("id")]
        sample = (
            majority_labels.join(docs.select(row_id).distinct(), "id", "semi")
            .orderBy(*sort_keys)
            .limit(self.max_rows)
        )

        @F.arrow_udf("binary")
        def featurize(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    extract_hashed_features(value.as_py() or b"").tobytes()
                    for value in texts
                ],
                pa.binary(),
            )

        examples = (
            docs.select(row_id, column(text).cast("binary").alias("text"))
            .join(F.broadcast(sample), "id")
            .groupBy("id", "sign")
            .agg(F.max(featurize("text")).alias("features"))
            .repartition(1)
            .sortWithinPartitions(*sort_keys)
        )
        model_row = examples.mapInArrow(
            self._fit_sample, "ratios binary, weights binary, bias double"
        ).first()
        if model_row is None:
            return self.solve([], [])
        return QualityModel(
            *(np.frombuffer(values, np.float32) for values in model_row[:2]),
            model_row.bias,
        )

    def solve(self, features: list[np.ndarray], labels: list[float]) -> QualityModel:
        """Fit a model in memory, given each example's ``extract_hashed_features`` output and its +1 or -1 label."""
        ratios = _log_count_ratios(features, labels)
        weights = np.zeros(NUM_FEATURES, np.float32)
        bias = 0.0
        if len(set(labels)) < 2:
            return QualityModel(ratios, weights, float(sum(set(labels))))
        duals = [0.0] * len(features)
        rng = np.random.default_rng(self.seed)
        active_set = all_examples = list(range(len(features)))
        for _ in range(self.max_epochs):
            max_gradient, updated = 0.0, []
            for i in rng.permutation(active_set).tolist():
                indices = features[i].astype(np.intp)
                values = _normalized_feature_values(ratios, indices)
                gradient = labels[i] * (float(weights[indices] @ values) + bias) - 1
                # The bias is the weight of a constant feature, which adds 1 to the squared norm.
                dual = min(
                    max(duals[i] - gradient / (float(values @ values) + 1), 0.0),
                    self.cost,
                )
                if dual != duals[i]:
                    step, duals[i] = (dual - duals[i]) * labels[i], dual
                    weights[indices] += step * values
                    bias += step
                    max_gradient = max(max_gradient, abs(gradient))
                    updated.append(i)
            if max_gradient <= self.tolerance and active_set is all_examples:
                break
            # Shrinking: skip examples whose dual is stuck at a bound until the rest converge, then recheck them.
            active_set = all_examples if max_gradient <= self.tolerance else updated
        return QualityModel(ratios, weights, bias)

    def _fit_sample(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        features = []
        labels = []
        feature_budget = self.max_indicators
        for example in (
            scalar.as_py() for batch in batches for scalar in batch.to_struct_array()
        ):
            if feature_budget > 0:
                features.append(np.frombuffer(example["features"], np.int32))
                labels.append(example["sign"])
                feature_budget -= len(features[-1])
        model = self.solve(features, labels)
        model_row = {
            "ratios": model.ratios.tobytes(),
            "weights": model.weights.tobytes(),
            "bias": model.bias,
        }
        yield pa.RecordBatch.from_pylist([model_row])


def extract_hashed_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed feature indices of a text's word 1- and 2-grams and word-shape 1- to 3-grams.

    Word shapes generalize to unseen words and languages. A word that repeats the previous one gets a special
    shape, and a text with no words gets a single placeholder feature.
    """
    words, shapes = (
        np.fromiter(map(zlib.crc32, variant.split()), np.uint64)
        for variant in (text, text.translate(WORD_SHAPE_TABLE))
    )
    if not len(words):
        return np.zeros(1, np.int32)
    shapes[1:][words[1:] == words[:-1]] = REPEATED_WORD
    hashes = []
    for tokens, max_n in ((words, 2), (~shapes, 3)):
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(max_n):
            ngrams = (ngrams[:-1] ^ tokens[offset:]) * HASH_MULTIPLIER
            hashes.append(ngrams)
    buckets = np.sort((np.concatenate(hashes) >> (64 - FEATURE_BITS)).astype(np.int32))
    return buckets[np.append(True, buckets[1:] != buckets[:-1])]


def _log_count_ratios(features: list[np.ndarray], labels: list[float]) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio, with add-one smoothing; 0 if unseen."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for indices, label in zip(features, labels):
        counts[int(label > 0)][indices] += 1
    seen = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, seen] + 1
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _normalized_feature_values(ratios: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalized so that long and short texts are weighted equally."""
    values = ratios[indices]
    return values / (np.sqrt(values @ values) or 1)
