"""Sample a corpus so that its tokens match target shares across several dimensions at once.

Iterative proportional fitting (Deming and Stephan, 1940) assigns each cell (a combination of
source, language, topic, etc.) a sampling rate that is a product of one factor per dimension. Of all
mixtures with the target shares, this is the one closest to the original corpus distribution.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DataQualityError
from tillwise.llm.frames import join_lookup

# Size limit for the collected cells. Exceeding it suggests a dimension is an ID, not a category.
MAX_CELL_BYTES = 64 << 20

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to a power of the current shares: 1 is unchanged, 0 is uniform."""

    power: float


Target = Mapping[str | None, float] | Tempered


@dataclass(frozen=True)
class Mixture:
    """Sampling rates per cell, with the target token count for each dimension value."""

    cells: pa.Table
    tokens: np.ndarray
    rates: np.ndarray
    wanted: dict[str, dict[str | None, float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        budget: float,
        tokens: str = "n_tokens",
        max_epochs: float = 1.0,
    ) -> "Mixture":
        """Fit sampling rates by raking the token counts of ``docs`` to per-column ``targets``.

        ``budget`` is the mixture size as a fraction of all tokens, and no document is sampled more
        than ``max_epochs`` times on average. Explicit shares are normalised over the values that
        have tokens, and values without a share are excluded. Null is treated as its own category;
        null and negative token counts are treated as 0. Infeasible targets do not raise an error:
        use ``report`` to see the shortfall.

        Only one row per cell is collected to the driver.
        """
        token_count = F.greatest(F.col(tokens), F.lit(0)).cast("double")
        cell = F.struct(
            *(
                column.alias(name)
                for name, column in _dimension_columns(targets).items()
            )
        )
        totals = (
            docs.groupBy(cell.alias("cell")).agg(F.sum(token_count)).toLocalIterator()
        )
        cells, cell_tokens, size_bytes = [], [], 0
        for values, total in totals:
            cells.append(values.asDict())
            cell_tokens.append(total)
            if (size_bytes := size_bytes + 64 + len(repr(values))) > MAX_CELL_BYTES:
                raise DataQualityError(
                    f"Too many combinations of {', '.join(targets)} to mix by"
                )
        table = pa.Table.from_pylist(
            cells, pa.schema(dict.fromkeys(targets, pa.string()))
        )
        cell_tokens = np.array(cell_tokens)

        margins, target_tokens = [], {}
        for name, target in targets.items():
            values, codes = _encode_categories(table[name])
            target_totals = (
                budget
                * cell_tokens.sum()
                * _target_shares(target, values, np.bincount(codes, cell_tokens))
            )
            margins.append((codes, target_totals))
            target_tokens[name] = dict(zip(values, target_totals.tolist()))
        return cls(
            table, cell_tokens, rake(cell_tokens, margins, max_epochs), target_tokens
        )

    def draw(
        self, docs: DataFrame, seed: int = 0, by: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Add each document's sampling ``rate`` and its number of ``copies`` in the mixture.

        A rate of at most 1 is the sampling probability. The random draw is a deterministic hash of
        the seed and the ``by`` columns, so rows with the same key get the same draw. Include the
        text in ``by`` if IDs may be null or duplicated. Cells not seen during fitting have rate 0.
        The corpus is not shuffled.
        """
        join_keys = {
            f"key{i}": column
            for i, column in enumerate(_dimension_columns(self.wanted).values())
        }
        rates = self.cells.rename_columns(list(join_keys)).append_column(
            "rate", pa.array(self.rates)
        )
        joined = join_lookup(
            docs, F.broadcast(docs.sparkSession.createDataFrame(rates)), join_keys
        )
        rate = F.coalesce("rate", F.lit(0.0))
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 11) / float(
            1 << 53
        )
        copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
        return joined.withColumns({"rate": rate, "copies": copies})

    def sample(
        self, docs: DataFrame, seed: int = 0, by: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the sampled documents with their ``rate``, one row per 1-based ``epoch``."""
        sampled = self.draw(docs, seed, by).where("copies > 0")
        return sampled.withColumn("epoch", F.expr("explode(sequence(1, copies))")).drop(
            "copies"
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the available, target and expected token counts per dimension and value."""
        rows = []
        for name, target_tokens in self.wanted.items():
            values, codes = _encode_categories(self.cells[name])
            available = np.bincount(codes, self.tokens).tolist()
            expected = np.bincount(codes, self.tokens * self.rates).tolist()
            rows += [
                (name, *row)
                for row in zip(values, available, target_tokens.values(), expected)
            ]
        schema = "dimension string, value string, tokens double, wanted double, expected double"
        return spark.createDataFrame(rows, schema)


def rake(
    tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], max_rate: float
) -> np.ndarray:
    """Compute per-cell sampling rates from each dimension's category codes and target totals.

    Each iteration scales the categories to their targets, one dimension at a time. A cell's weight
    may exceed ``max_rate`` but its rate is capped, so the other cells absorb the shortfall.
    """
    weights = np.ones(len(tokens))
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights
        for codes, target_totals in margins:
            expected = np.bincount(codes, tokens * np.minimum(weights, max_rate))
            factors = np.divide(
                target_totals,
                expected,
                out=np.zeros(len(target_totals)),
                where=expected > 0,
            )
            weights = np.minimum(weights * factors[codes], max_rate / _TOLERANCE)
        if np.allclose(weights, prev_weights, rtol=_TOLERANCE, atol=0):
            break
    return np.minimum(weights, max_rate)


def _dimension_columns(dimensions: Mapping[str, object]) -> dict[str, Column]:
    return {name: F.col(name).cast("string") for name in dimensions}


def _encode_categories(column: pa.ChunkedArray) -> tuple[list[str | None], np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), np.asarray(encoded.indices)


def _target_shares(
    target: Target, values: list[str | None], token_counts: np.ndarray
) -> np.ndarray:
    if isinstance(target, Tempered):
        weights = token_counts**target.power
    else:
        weights = np.array([target.get(value, 0) for value in values], float)
    if not (weights >= 0).all():
        raise ValueError(f"Shares cannot be negative: {target}")
    weights = weights * (token_counts > 0)
    return weights / (weights.sum() or 1)
