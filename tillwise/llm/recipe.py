"""Configuration shared by the reports and the pipeline: grades, target shares and table names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.mixing import Mixture, Tempered
from tillwise.llm.quality import QualityModel

# Quality grades for labelled documents.
JUNK, READABLE, CLEAN = 0, 1, 2

# Downweight large sources and languages in favour of small ones; preserve the topic distribution.
MIX_TARGETS = {"topic": Tempered(1.0), "lang": Tempered(0.7), "source": Tempered(0.5)}
MIX_BUDGET = 0.5

# Include the text: keyed on ID alone, documents with a null ID would all share one random draw.
SAMPLING_KEY = ("doc_id", "text")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on three grades: junk, readable but toxic, and readable without a toxic label."""
    readable_grade = F.when(F.col("toxic") == 1, READABLE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    return QualityModel.fit(docs, labels.select("doc_id", grade.alias("grade")))


def fit_mixture(tagged_docs: DataFrame) -> Mixture:
    """Fit sampling rates on the output of ``with_topic``, using words as a proxy for tokens."""
    return Mixture.fit(tagged_docs, MIX_TARGETS, MIX_BUDGET, tokens="n_words")
