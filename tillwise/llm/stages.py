"""Pipeline stages that turn a raw corpus into a training mixture.

Each stage takes ``(spark, docs, data_dir)``, processes all of ``docs`` and returns the retained
documents with the same columns as the input. ``data_dir`` contains the raw ``documents``, their
``labels`` and the ``benchmark``. Input columns whose names collide with an operator's output
columns pass through unchanged. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import mark_contamination
from tillwise.llm.frames import temp_column_name, stored
from tillwise.llm.jaccard import drop_near_duplicates
from tillwise.llm.recipe import SAMPLING_KEY, READABLE, fit_mixture, fit_quality, table
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.topics import with_topic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each result as Parquet."""
    docs = table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def _preserve_columns(stage: Stage) -> Stage:
    """Give extra input columns temporary names while a stage runs, and drop any columns it adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aliases = [
            name if name in _DOCUMENT_COLUMNS else temp_column_name()
            for name in docs.columns
        ]
        return (
            stage(spark, docs.toDF(*aliases), data_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labelled ``documents``.

    Null and empty texts are scored like any other, and duplicate rows get the same result.
    """
    model = fit_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    return model.score(docs, READABLE).where("selected")


@_preserve_columns
def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near duplicates and duplicate rows, keeping the lowest id.

    Texts with no words are not considered duplicates of each other and are retained.
    """
    return drop_near_duplicates(docs)


@_preserve_columns
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no repeated passages, including
    null texts, are unchanged.
    """
    has_repeats = F.col("n_removed") > 0
    retained = remove_repeats(docs).where(
        ~has_repeats | F.col("kept_text").rlike(r"\S")
    )
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return retained.withColumns(
        {
            name: F.when(has_repeats, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


@_preserve_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Texts with no words are kept."""
    return mark_contamination(docs, table(spark, data_dir, "benchmark")).where(
        "NOT contaminated"
    )


@_preserve_columns
def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    A null source or language is its own category. Duplicate rows are sampled together, while
    distinct texts are sampled independently even if their ids are null or equal.
    """
    tagged = with_topic(docs)
    return fit_mixture(tagged).sample(tagged, by=SAMPLING_KEY)
