"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and sample."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.stages import (
    cut_repeated_passages,
    draw_mixture,
    drop_contaminated,
    keep_one_of_each_class,
    keep_readable,
    run_stages,
)

STAGES = [
    ("quality_classifier", keep_readable),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mixture from ``documents``, ``labels`` and ``benchmark`` in ``data_dir``."""
    return run_stages(spark, STAGES, data_dir)
