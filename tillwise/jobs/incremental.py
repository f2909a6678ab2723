"""Incrementally maintained tables.

Loads are idempotent by name: a load already committed to a table is skipped, so rerunning the same
command after an interruption resumes from the first incomplete load.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import timestamp_ntz_lit, period_conditions
from tillwise.jobs.reports import Report, report
from tillwise.operators.activity import aggregate_activity
from tillwise.operators.cleaning import filter_identified_lines
from tillwise.operators.features import (
    INVOICE_GRAIN,
    build_purchase_profiles,
    with_features,
)
from tillwise.operators.interactions import INTERACTION_KEY, purchases
from tillwise.operators.labels import DEFAULT_RULES, LabelRules, horizon
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import broadcast_if_small
from tillwise.plans.skew import join_affected_rows
from tillwise.schemas import CUSTOMER_FEATURES, INVOICE_LINES
from tillwise.sources.tables import Table, bucket_partition_expr, read_table


class FeatureStore:
    """Customer features, updated from new and late-arriving lines without rereading old lines.

    ``activity`` stores every load in aggregated form, which is enough to recompute the sessions of
    the affected customers; only their buckets are read. ``features`` also stores the totals behind
    each row, so other customers can be re-evaluated against a later horizon from that row alone.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: LabelRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.activity = Table(
            spark, f"{root}/activity", part=bucket_partition_expr(spark, "customer_id")
        )
        self.features = Table(spark, f"{root}/features", key=["customer_id"])

    def read(self) -> DataFrame:
        output_columns = [*CUSTOMER_FEATURES.names, "loaded_on AS last_loaded_on"]
        return self.features.read().selectExpr(*output_columns)

    def apply(self, lines: DataFrame, load: str, as_of: datetime) -> bool:
        """Upsert the feature rows this load changes. Return False if it was already applied."""
        if self.features.has(load):
            return False
        self.activity.append(
            aggregate_activity(self.rules.activity(lines), INVOICE_GRAIN), load
        )
        if not self.features.exists:
            profiles = materialize(
                build_purchase_profiles(self.activity.read(), self.rules)
            )
            features = with_features(
                profiles, timestamp_ntz_lit(as_of), horizon(profiles), self.rules
            )
            self.features.replace(features, load)
            return True

        affected_ids = materialize(
            filter_identified_lines(lines).select("customer_id").distinct()
        )
        history = self.activity.read(self.activity.parts_of(affected_ids))
        affected_history = join_affected_rows(
            history, affected_ids, "customer_id", F.struct("slot", "invoice_no")
        )
        recomputed = materialize(build_purchase_profiles(affected_history, self.rules))
        time_features = F.struct("last_purchase_days", "abandonment_rate")
        unaffected = self.features.read().join(affected_ids, "customer_id", "anti")
        all_profiles = unaffected.withColumn("before", time_features).unionByName(
            recomputed, allowMissingColumns=True
        )
        end_of_data = F.greatest(horizon(recomputed), horizon(self.features.read()))
        features = with_features(
            all_profiles, timestamp_ntz_lit(as_of), end_of_data, self.rules
        )
        self.features.upsert(
            features.where(~time_features.eqNullSafe(F.col("before"))).drop("before"),
            load,
        )
        return True


class InteractionStore:
    """Total quantity and line count per customer and stock code.

    A load reads only its customers' buckets and upserts only the customer-product pairs it contains.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.pairs = Table(
            spark, root, INTERACTION_KEY, bucket_partition_expr(spark, "customer_id")
        )

    def read(self) -> DataFrame:
        return self.pairs.read()

    def apply(self, lines: DataFrame, load: str) -> bool:
        """Merge a load into the running totals. Return False if it was already applied."""
        if self.pairs.has(load):
            return False
        totals = (
            purchases(lines)
            .groupBy(INTERACTION_KEY)
            .agg(
                F.sum("quantity").alias("quantity"),
                F.count("*").alias("line_count"),
                F.max("loaded_on").alias("last_loaded_on"),
            )
        )
        if self.pairs.exists:
            incoming = materialize(totals)
            bucket_rows = self.pairs.read(self.pairs.parts_of(incoming))
            existing = bucket_rows.join(
                broadcast_if_small(incoming.select(INTERACTION_KEY)),
                INTERACTION_KEY,
                "semi",
            )
            totals = (
                incoming.alias("new")
                .join(existing.alias("old"), INTERACTION_KEY, "left")
                .selectExpr(
                    *INTERACTION_KEY,
                    "new.quantity + coalesce(old.quantity, 0) AS quantity",
                    "new.line_count + coalesce(old.line_count, 0) AS line_count",
                    "greatest(new.last_loaded_on, old.last_loaded_on) AS last_loaded_on",
                )
            )
        self.pairs.upsert(totals, load)
        return True


def split_loads_by_date(
    lines: DataFrame, boundaries: Sequence[date]
) -> Iterator[tuple[str, DataFrame]]:
    """Split lines into named loads by ``loaded_on``. Each boundary is the first day of a load."""
    load_names = (f"{start}..{end}" for start, end in pairwise(["", *boundaries, ""]))
    return zip(load_names, map(lines.where, period_conditions("loaded_on", boundaries)))


def update_features(
    spark: SparkSession, lines_path: str, load: str, output_dir: str, as_of: datetime
) -> Report:
    """Apply one named load of invoice lines to the stored customer features."""
    lines = read_table(spark, lines_path, INVOICE_LINES)
    applied = FeatureStore(spark, output_dir).apply(lines, load, as_of)
    return report("update_features", load=load, applied=applied)


def update_interactions(
    spark: SparkSession, lines_path: str, load: str, output_dir: str
) -> Report:
    """Apply one named load of invoice lines to the stored customer-by-product quantities."""
    lines = read_table(spark, lines_path, INVOICE_LINES)
    applied = InteractionStore(spark, output_dir).apply(lines, load)
    return report("update_interactions", load=load, applied=applied)
