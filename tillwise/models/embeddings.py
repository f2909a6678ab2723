"""Product description embeddings and similarity search."""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.vectors import unit_vector
from tillwise.models.encoders import Encoder
from tillwise.operators.interactions import DEFAULT_TOP_N
from tillwise.operators.matrices import top_matches
from tillwise.plans.scratch import materialize


def embed_catalog(catalog: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each product's description as a unit vector. Duplicate texts are encoded once."""
    products = materialize(catalog.select("stock_code", "description"))
    keyed = products.withColumn("text_id", F.sha2("description", 256))
    texts = keyed.selectExpr("text_id", "description AS text").distinct()
    embedding = unit_vector("vector").cast("array<float>").alias("embedding")
    encoded = encoder(texts).select("text_id", embedding)
    return keyed.join(encoded, "text_id").select(
        "stock_code", "description", "embedding"
    )


def find_similar_products(embeddings: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each product's top ``n`` matches by cosine similarity, excluding itself.

    ``embeddings`` should be materialized.
    """
    products = embeddings.selectExpr("stock_code", "embedding AS vector")
    candidates = embeddings.selectExpr(
        "stock_code AS similar_code", "embedding AS vector"
    )
    queries = products.selectExpr(
        "*", "array(stock_code) AS keys", "array(1D) AS weights"
    )
    return top_matches(queries, candidates, n, new_only=True).withColumnRenamed(
        "score", "similarity"
    )


@dataclass(frozen=True)
class ProductEmbeddings:
    """Wraps the output of ``embed_catalog`` so it can be published to the model registry."""

    name: ClassVar[str] = "embeddings"
    table: DataFrame

    def save(self, folder: str) -> None:
        self.table.write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        schema = "stock_code string, description string, embedding array<float>"
        return cls(spark.read.schema(schema).parquet(folder))
