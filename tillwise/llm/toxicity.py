"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

The model is logistic regression on hashed words and word stems, scaled by their log odds (Wang and
Manning, 2012). Weights are non-negative, so benign words cannot offset toxic ones. Training pairs
each labelled sentence that mentions an identity group with the same sentence about another group,
and penalises the squared difference of their logits (Garg et al., 2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import with_kernel_columns, flat_map, utf8_bytes
from tillwise.llm.hashing import splitmix64
from tillwise.llm.linear import (
    FEATURES_SCHEMA,
    Features,
    dot,
    labelled_sample,
    minimise,
    sigmoid,
)
from tillwise.llm.ragged import Ragged, count_distinct_pairs
from tillwise.llm.words import NON_ALPHANUMERIC, split_words
from tillwise.plans.scratch import cached

# English identity terms. Terms on the same line are interchangeable within a sentence.
IDENTITY_TERMS = (
    "asian african arab black european hispanic indigenous latino white",
    "asians africans arabs europeans hispanics latinos",
    "american chinese german indian irish mexican nigerian polish turkish",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian queer straight",
    "cisgender female male nonbinary trans transgender",
    "boy girl man woman",
    "boys girls men women",
    "citizens foreigners immigrants migrants refugees",
    "autistic blind deaf disabled elderly young",
)

_NUM_HASH_BUCKETS = 1 << 30
_STEM_BYTES = (4, 5, 6)

# Critical values of the likelihood-ratio test (G-test) at p = 0.1 and p = 0.0001.
_SUGGESTIVE, _CONVINCING = 2.71, 15.14

# Features are normalized by the square root of text length, measured in units of this many words.
_PASSAGE_WORDS = 100

_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the data collected for training, and the weights of the two penalty terms.

    Training uses at most ``max_examples`` labelled documents, ``max_pairs`` counterfactual sentence
    pairs from them, and the ``max_cues`` words and stems most strongly associated with toxicity.
    """

    max_examples: int = 20_000
    max_pairs: int = 50_000
    max_cues: int = 20_000
    ridge: float = 0.5
    counterfactual_weight: float = 5.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class SelectedTerms:
    """The sorted hash slots of the selected words and stems, with their log odds."""

    slots: np.ndarray
    log_odds: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        words, terms = _hash_terms(texts)
        indices = np.searchsorted(self.slots, terms.values)
        matched_terms = terms.holding(indices).where(
            np.append(self.slots, -1)[indices] == terms.values
        )
        row_ids, indices, counts = _term_counts(words, matched_terms)
        scaled_tf = np.sqrt(counts / (1 + words.lengths[row_ids] / _PASSAGE_WORDS))
        return Features.of_entries(
            words.rows, (row_ids, indices, scaled_tf * self.log_odds[indices])
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: SelectedTerms
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on labels with ``doc_id`` and ``toxic`` (0 or 1). Text is the only model input.

        Null labels and labels with no matching document are ignored. If either class is missing,
        every text is scored with the smoothed toxic rate, which is 0.1 when there are no examples.
        """
        sample = labelled_sample(docs, labels, "toxic", config.max_examples)
        terms = _select_terms(sample, config.max_cues)
        examples = with_kernel_columns(
            sample,
            lambda t: terms.features(t).columns(),
            FEATURES_SCHEMA,
            F.col("text"),
        )
        examples = examples.drop("text").toArrow().sort_by("doc_id")
        deltas = _counterfactual_deltas(sample, terms, config)
        is_toxic = np.asarray(examples["label"]) > 0
        return cls(
            terms, *_fit(Features.of_table(examples), is_toxic, deltas, terms, config)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (0/1).

        Null and empty texts get the minimum score. Rows are scored independently, regardless of
        their other columns, with no shuffle. A score of exactly 0.5 is predicted toxic.
        """
        scored = with_kernel_columns(
            docs,
            lambda t: {"score": self.chances(t)},
            "score double",
            utf8_bytes("text"),
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def chances(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.bias + self.cues.features(texts).times(self.weights))


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[str]):
        groups = [line.lower().split() for line in identity_terms]
        self._others = {
            term: others
            for group in groups
            for term in group
            if (others := sorted({*group} - {term}))
        }
        term_pattern = "|".join(map(re.escape, self._others)) or "(?!)"
        self._term = re.compile(rf"\b(?:{term_pattern})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each lowercased sentence that has an identity term, with its counterfactual."""
        for sentence in _SENTENCE.findall(text.lower()):
            swapped, n_swaps = self._term.subn(self._another, sentence)
            if n_swaps:
                yield sentence, swapped

    def _another(self, match: re.Match) -> str:
        """Choose a replacement term deterministically by hashing the surrounding context."""
        replacements = self._others[match[0]]
        context = match.string[max(match.start() - 40, 0) : match.end() + 40]
        return replacements[zlib.crc32(context.encode()) % len(replacements)]


def _hash_terms(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's word ids, and the hash slots of each word and its byte-prefix stems."""
    words = split_words(texts, NON_ALPHANUMERIC)
    word_bytes = Ragged.of_bytes(words.vocabulary)
    hashes = [words.codes()]
    stem = np.zeros(word_bytes.rows, np.uint64)
    for length in range(1, max(_STEM_BYTES) + 1):
        positions = word_bytes.offsets[:-1] + length - 1
        stem = stem << np.uint64(8) | word_bytes.values.take(positions, mode="clip")
        if length in _STEM_BYTES:
            hashes.append(splitmix64(stem))
    word_ids, term_types = np.nonzero(word_bytes.lengths[:, None] >= [0, *_STEM_BYTES])
    slots = (
        np.array(hashes)[term_types, word_ids] % np.uint64(_NUM_HASH_BUCKETS)
    ).astype(np.int64)
    return words.ids, Ragged.by_owner(slots, word_ids, word_bytes.rows)


def _term_counts(words: Ragged, terms: Ragged) -> tuple[np.ndarray, ...]:
    occurrences = terms.take(words.values)
    return count_distinct_pairs(
        words.owners()[occurrences.owners()], occurrences.values
    )


def _select_terms(sample: DataFrame, limit: int) -> SelectedTerms:
    def count_by_label(texts: pa.Array, labels: pa.Array) -> dict:
        row_ids, slots, _ = _term_counts(*_hash_terms(texts))
        slots, is_toxic, counts = count_distinct_pairs(
            slots, np.asarray(labels)[row_ids] > 0
        )
        return {
            "slot": slots,
            "toxic": counts * is_toxic,
            "clean": counts * (1 - is_toxic),
        }

    counts = flat_map(
        sample.select("text", "label"),
        count_by_label,
        "slot long, toxic long, clean long",
    )
    totals = F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean")
    with cached(counts.groupBy("slot").agg(*totals)) as counts:
        return _select_by_g_test(counts, limit)


def _select_by_g_test(counts: DataFrame, limit: int) -> SelectedTerms:
    """Select the terms that are overrepresented in toxic examples, using a G-test.

    Log odds are shrunk for terms with weak evidence, so those terms affect ranking but rarely
    cause a toxic prediction.
    """
    n_toxic, n_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not (n_toxic and n_clean):
        return SelectedTerms(np.zeros(0, np.int64), np.zeros(0))

    prior = f"double({n_toxic / (n_toxic + n_clean)})"
    term_stats = counts.where(f"toxic > (toxic + clean) * {prior}").selectExpr(
        "slot",
        f"ln((toxic + {prior}) / (clean + 1 - {prior}) * (1 - {prior}) / {prior}) AS log_odds",
        f"""2 * toxic * ln(toxic / (toxic + clean) / {prior})
            + 2 * clean * ln(greatest(clean, 1) / (toxic + clean) / (1 - {prior})) AS evidence""",
    )
    ranked = term_stats.where(f"evidence > {_SUGGESTIVE}").orderBy(
        F.desc("evidence"), "slot"
    )
    terms = ranked.limit(limit).toArrow().sort_by("slot")
    shrinkage = np.minimum(np.asarray(terms["evidence"]) / _CONVINCING, 1) ** 2
    return SelectedTerms(
        np.asarray(terms["slot"]), shrinkage * np.asarray(terms["log_odds"])
    )


def _counterfactual_deltas(
    sample: DataFrame, terms: SelectedTerms, config: TrainingConfig
) -> Features:
    """Return original minus counterfactual features, one row per sentence with an identity term."""
    swapper = IdentitySwapper(config.identity_terms)

    def compute_deltas(texts: pa.Array) -> dict:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        sentences = [
            sentence
            for text in decoded
            for pair in swapper.pairs(text)
            for sentence in pair
        ]
        slots, values = terms.features(pa.array(sentences, pa.string()))
        pair_ids, is_swapped = np.divmod(slots.owners(), 2)
        signed = values * (1 - 2 * is_swapped)
        return Features.of_entries(
            len(sentences) // 2, (pair_ids, slots.values, signed)
        ).columns()

    deltas = flat_map(sample.select("text"), compute_deltas, FEATURES_SCHEMA).where(
        "size(slots) > 0"
    )
    sampled_deltas = deltas.orderBy(F.xxhash64("slots", "amounts")).limit(
        config.max_pairs
    )
    return Features.of_table(sampled_deltas.toArrow())


def _fit(
    examples: Features,
    is_toxic: np.ndarray,
    deltas: Features,
    terms: SelectedTerms,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Weights are parameterized as squares to keep them non-negative.

    One empty pseudo-example with a target of 0.1 keeps the bias finite.
    """
    n_features = len(terms.slots)
    targets = np.append(is_toxic, 0.1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = parameters[0], parameters[1:] ** 2
        logits = bias + np.append(examples.times(weights), 0)
        logit_diffs = deltas.times(weights)
        errors = sigmoid(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        loss += config.counterfactual_weight / 2 * dot(logit_diffs, logit_diffs)
        loss += config.ridge / 2 * dot(weights, weights)
        weight_grad = (
            examples.transposed_times(errors[:-1], n_features) + config.ridge * weights
        )
        weight_grad += config.counterfactual_weight * deltas.transposed_times(
            logit_diffs, n_features
        )
        return loss, np.append(errors.sum(), 2 * parameters[1:] * weight_grad)

    fitted = minimise(objective, np.append(-2, np.full(n_features, 0.2)), steps=300)
    return fitted[1:] ** 2, float(fitted[0])
