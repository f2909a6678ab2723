"""Read plain Parquet tables, and read and write versioned ones."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillwise.errors import StorageError
from tillwise.operators.columns import require_columns
from tillwise.plans.ranking import top_n_per_group
from tillwise.schemas import INT
from tillwise.settings import STORE_BUCKETS
from tillwise.sources import files
from tillwise.sources.versions import VersionedFolder, count_segments_to_compact

# A load is identified by name or, when streaming, by a monotonically increasing batch ID.
LoadId = str | int | None

MAX_PENDING_UPSERTS = 32
_CHANGE_FIELDS = [StructField("_commit", INT), StructField("_gone", BooleanType())]


def apply_changes(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], recency: str
) -> DataFrame:
    """Upsert the latest change for each key, ordered by ``recency``, into ``rows``."""
    latest_changes = top_n_per_group(
        changes, key, [F.desc(recency)], 1, rank="_age"
    ).drop("_age")
    unchanged_rows = rows.join(changes.select(*key), list(key), "left_anti")
    return unchanged_rows.unionByName(latest_changes, allowMissingColumns=True)


def bucket_partition_expr(spark: SparkSession, column: str) -> str:
    """Return a hash-bucket partition expression for a table that is looked up by ``column``."""
    return f"pmod(xxhash64({column}), {STORE_BUCKETS.of(spark)})"


class Table:
    """A Parquet table with atomic, idempotent writes.

    A write with a ``load`` ID commits that ID together with its rows, and is skipped if replayed.
    This makes jobs and streams safe to rerun after an interruption.
    Upserts are merge-on-read: only the changed rows are stored.

    ``part`` is a low-cardinality SQL expression that partitions the rows, so readers can prune
    partitions. The expression is fixed by the table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        part: str | None = None,
    ):
        self.spark = spark
        self._folder = VersionedFolder(spark, root)
        self.key = list(key or self._folder.head.get("key", []))
        self._part = self._folder.head.get("part") if self.exists else part

    @property
    def exists(self) -> bool:
        return self._folder.commits > 0

    def has(self, load: LoadId) -> bool:
        """Return whether this load has already been committed."""
        if isinstance(load, int):
            return load <= self._folder.head.get("batch", -1)
        return load is not None and any(
            r.get("load") == load for r in self._folder.history()
        )

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            part
            for (part,) in rows.selectExpr(f"string({self._part})").distinct().collect()
        }

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``parts``. Other partitions' rows may still appear."""
        if not self.exists:
            raise StorageError(f"Nothing has been written to {self._folder.root}")
        head = self._folder.head
        schema, segments = StructType.fromJson(head["schema"]), head["pieces"]
        if parts is not None:
            segments = [
                f"{segment}/{name}"
                for segment in segments
                for name in files.list_subfolders(
                    self.spark, self._folder.path(segment)
                )
                if name.removeprefix("part=") in parts
            ]
        rows = self._scan(segments, schema)
        if not head["upserts"]:
            return rows
        changes = self._scan(head["upserts"], StructType([*schema, *_CHANGE_FIELDS]))
        merged = apply_changes(rows, changes, self.key, "_commit")
        return merged.where("_gone IS NOT TRUE").select(schema.names)

    def replace(self, rows: DataFrame, load: LoadId = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has(load):
            self._commit(
                rows,
                load,
                pieces=[self._write(rows, self._part)],
                upserts=[],
                appends=0,
            )

    @contextmanager
    def sifting(
        self,
        rows: DataFrame,
        condition: str,
        columns: Sequence[str],
        *extra_dfs: DataFrame,
    ) -> Iterator[DataFrame]:
        """Materialize ``rows`` once and yield those that do not satisfy ``condition``.

        If the block succeeds, overwrite the table with the matching rows plus all rows of
        ``extra_dfs``, projected to ``columns``.
        """
        name = self._folder.new_name()
        is_match = F.expr(f"({condition}) IS TRUE")
        rows.withColumn("kept", is_match).write.partitionBy("kept").parquet(
            self._folder.path(name)
        )
        partitions = files.list_subfolders(self.spark, self._folder.path(name))
        yield self._scan(
            [f"{name}/kept=false"] * ("kept=false" in partitions), rows.schema
        )
        segments = [f"{name}/kept=true"] * ("kept=true" in partitions)
        segments += [self._write(df.select(*columns)) for df in extra_dfs]
        self._commit(
            rows.select(*columns), None, pieces=segments, upserts=[], appends=0
        )

    def append(self, rows: DataFrame, load: LoadId = None) -> None:
        """Append rows to a table that has no key, periodically compacting the latest segments."""
        if self.has(load):
            return
        segments = self._folder.head.get("pieces", [])
        append_count = self._folder.head.get("appends", 0)
        compact_from = len(segments) - count_segments_to_compact(append_count + 1)
        merged = (
            rows.union(self._scan(segments[compact_from:], rows.schema))
            if segments[compact_from:]
            else rows
        )
        segments = [*segments[:compact_from], self._write(merged, self._part)]
        self._commit(rows, load, pieces=segments, upserts=[], appends=append_count + 1)

    def upsert(
        self, rows: DataFrame, load: LoadId = None, gone: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows`` by their non-null key, and delete the keys in ``gone``."""
        if not self.exists:
            self.replace(rows, load)
        elif not self.has(load):
            changes = rows.withColumn("_gone", F.lit(False))
            if gone is not None:
                tombstones = gone.select(*self.key, F.lit(True).alias("_gone"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            name = self._write(
                changes.withColumn("_commit", F.lit(self._folder.commits))
            )
            upserts = [*self._folder.head["upserts"], name]
            self._commit(rows, load, upserts=upserts)
            if len(upserts) >= MAX_PENDING_UPSERTS:
                self.compact()

    def replace_partitions(self, rows: DataFrame, column: str) -> list[str]:
        """Overwrite only the ``column`` partitions present in ``rows``, and return their values."""
        name = self._write(rows, column)
        segments = {
            segment.split("/")[-1]: segment
            for segment in self._folder.head.get("pieces", [])
        }
        partitions = files.list_subfolders(self.spark, self._folder.path(name))
        segments |= {part: f"{name}/{part}" for part in partitions}
        self._commit(rows, None, pieces=sorted(segments.values()), upserts=[])
        return [part.removeprefix("part=") for part in partitions]

    def compact(self) -> None:
        """Rewrite the table as a single segment to speed up reads."""
        self.replace(self.read())

    def _scan(self, names: list[str], schema: StructType) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(self._folder.path, names), recursiveFileLookup=True)

    def _write(self, rows: DataFrame, part: str | None = None) -> str:
        name, writer = self._folder.new_name(), rows.write
        if part:
            partitioned_df = rows.withColumn("part", F.expr(part)).hint(
                "rebalance", "part"
            )
            writer = partitioned_df.write.partitionBy("part")
        writer.parquet(self._folder.path(name))
        return name

    def _commit(
        self, rows: DataFrame, load: LoadId, **content: list[str] | int
    ) -> None:
        table_metadata = {
            "key": self.key,
            "part": self._part,
            "schema": rows.schema.jsonValue(),
        }
        load_metadata = {"batch" if isinstance(load, int) else "load": load}
        self._folder.commit(
            self._folder.head | content | table_metadata | load_metadata
        )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a versioned table. Plain Parquet is also supported if ``schema`` is given.

    Fails if a column in ``schema`` is missing, rather than letting Spark fill it with nulls.
    """
    table = Table(spark, path)
    if schema is None:
        return table.read()
    if table.exists:
        return require_columns(table.read(), schema.names).to(schema)
    require_columns(spark.read.parquet(path), schema.names)
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
