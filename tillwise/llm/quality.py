"""Grade document quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document. Ordered thresholds map scores
to grades: the probability of a given grade or higher is ``sigmoid(score - threshold)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import with_kernel_columns, utf8_bytes
from tillwise.llm.linear import (
    FEATURES_SCHEMA,
    Features,
    dot,
    labelled_sample,
    minimise,
    sigmoid,
)
from tillwise.llm.ragged import Ragged, count_distinct_pairs
from tillwise.llm.words import WHITE_SPACE, split_words

# Byte classes: uppercase letters, digits, spaces, line breaks, periods and commas, other
# punctuation, and symbols. Lowercase letters and all non-ASCII bytes are class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,",
    b"!?:;'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1

_NUM_WORD_BUCKETS = 1 << 17
_NUM_FEATURES = _NUM_WORD_BUCKETS + _NUM_BYTE_CLASSES**2 + 3

# Surface features carry more signal per example than any single word, so they are scaled up to
# weaken their regularisation.
_SURFACE_FEATURE_SCALE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model in which ``thresholds[i]`` separates ``grades[i]`` from ``grades[i + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_examples: int = 10_000,
        ridge: float = 0.3,
    ) -> "QualityModel":
        """Train on ``ratings`` with a ``doc_id`` and an integer ``grade``, where higher is better.

        Uses at most ``max_examples`` rated documents; features are extracted on the executors.
        Null grades and ratings with no matching document are ignored. If only one grade occurs,
        every document is assigned that grade. A model trained on no ratings selects every document.
        """
        sample = labelled_sample(docs, ratings, "grade", max_examples)
        sample = with_kernel_columns(
            sample,
            lambda texts: _extract_features(texts).columns(),
            FEATURES_SCHEMA,
            F.col("text"),
        )
        examples = sample.drop("text").toArrow().sort_by("doc_id")
        grades, levels = np.unique(np.asarray(examples["label"]), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(_NUM_FEATURES))
        return cls(
            grades,
            *fit_cumulative_link(
                Features.of_table(examples), levels, _NUM_FEATURES, ridge
            ),
        )

    def score(
        self, docs: DataFrame, min_grade: int, confidence: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` and ``selected``, using the full ``text``.

        ``tail_probability`` is the probability of ``min_grade`` or higher, and a document is
        selected if it is at least ``confidence``. Null is scored as empty text, which has no
        features. Rows are scored independently, regardless of other columns, with no shuffle.
        """

        def score_batch(texts: pa.Array) -> dict:
            probs = self.grade_chances(texts)
            return {
                "expected_grade": (
                    probs @ self.grades if probs.size else [None] * len(texts)
                ),
                "tail_probability": np.clip(
                    1 - probs @ (self.grades < min_grade), 0, 1
                ),
            }

        schema = "expected_grade double, tail_probability double"
        scored = with_kernel_columns(docs, score_batch, schema, utf8_bytes("text"))
        return scored.withColumn("selected", F.col("tail_probability") >= confidence)

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Return grade probabilities, with one row per text and one column per grade."""
        cumulative_probs = sigmoid(
            self.thresholds - _extract_features(texts).times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)[
            :, : len(self.grades)
        ]


def fit_cumulative_link(
    features: Features, levels: np.ndarray, num_features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood, given 0-based ``levels``.

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    num_thresholds = int(levels.max())

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(parameters[1:num_thresholds], -20, 20))
        return (
            parameters[0] + np.append(0, np.cumsum(gaps)),
            parameters[num_thresholds:],
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(parameters)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        low = bounds[levels] - scores
        high = bounds[levels + 1] - scores
        # Factor sigmoid(high) - sigmoid(low) into a product so its log is numerically stable.
        gap_factor = -np.expm1(low - high)
        loss = (
            np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
        ).sum()
        grad_low = sigmoid(low) + 1 / gap_factor - 1
        grad_high = sigmoid(high) - 1 / gap_factor

        grad_bounds = np.bincount(levels, grad_low, num_thresholds + 2) + np.bincount(
            levels + 1, grad_high
        )
        grad_threshold_params = np.cumsum(grad_bounds[num_thresholds:0:-1])[
            ::-1
        ] * np.append(1, np.diff(thresholds))
        grad_weights = (
            features.transposed_times(-grad_low - grad_high, num_features)
            + ridge * weights
        )
        return loss + ridge / 2 * dot(weights, weights), np.concatenate(
            [grad_threshold_params, grad_weights]
        )

    return unpack(minimise(objective, np.zeros(num_thresholds + num_features)))


def _extract_features(texts: pa.Array) -> Features:
    """Extract hashed word frequencies and surface features, both square-root transformed."""
    words = split_words(texts, WHITE_SPACE)
    row_ids, word_ids, counts = count_distinct_pairs(
        words.ids.owners(), words.ids.values
    )
    totals = np.maximum(words.ids.lengths, 1)
    buckets = (words.codes() % np.uint64(_NUM_WORD_BUCKETS)).astype(np.int64)[word_ids]

    repetition = [
        np.bincount(row_ids, counts - 1, len(totals)) / totals,
        np.bincount(row_ids, counts * (counts - 1.0), len(totals)) / totals**2.0,
        words.ids.holding(~words.ids.run_heads()).sums() / totals,
    ]
    surface_features = np.sqrt(
        np.column_stack(
            [_byte_class_bigram_frequencies(Ragged.of_bytes(texts)), *repetition]
        )
    )
    rows, columns = np.nonzero(surface_features)
    return Features.of_entries(
        len(totals),
        (row_ids, buckets, np.sqrt(counts / totals[row_ids])),
        (
            rows,
            _NUM_WORD_BUCKETS + columns,
            _SURFACE_FEATURE_SCALE * surface_features[rows, columns],
        ),
    )


def _byte_class_bigram_frequencies(text: Ragged) -> np.ndarray:
    """Return the relative frequency of each byte-class bigram, with one row per text."""
    classes = np.frombuffer(text.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    counts = [
        np.bincount(
            row[:-1] * _NUM_BYTE_CLASSES + row[1:], minlength=_NUM_BYTE_CLASSES**2
        )
        for row in np.split(classes, text.offsets[1:-1])
    ]
    return np.array(counts) / np.maximum(text.lengths - 1, 1)[:, None]
