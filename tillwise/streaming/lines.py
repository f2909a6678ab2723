"""Streaming jobs over invoice lines: cleaning, sessionization and product popularity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.windows import before
from tillwise.operators.activity import GAP_MINUTES, MIN_ITEMS
from tillwise.operators.cleaning import clean_lines, cleaning_counts
from tillwise.operators.interactions import best_sellers, line_counts
from tillwise.operators.sessions import (
    merge_spans,
    is_session_start,
    build_session_spans,
    with_completion,
)
from tillwise.plans.scratch import materialize
from tillwise.plans.skew import join_affected_rows
from tillwise.schemas import INVOICE_LINES
from tillwise.sources.tables import Table, read_table
from tillwise.streaming.runtime import (
    read_stream,
    start_append_query,
    start_foreach_batch_query,
    upsert_batch,
)

SESSION_KEY = ["customer_id", "started"]

# Sessions are partitioned by month. The few that cross a month boundary go to partition 0.
_MONTH = "(year({0}) * 12 + month({0}))".format
_SESSION_PARTITION_EXPR = (
    f"IF({_MONTH('started')} = {_MONTH('ended')}, {_MONTH('started')}, 0)"
)


def stream_clean_lines(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming lines, append them to ``clean_lines``, and report each batch's row counts."""
    lines = read_stream(spark, input_dir, INVOICE_LINES).observe(
        "cleaning", *cleaning_counts()
    )
    return start_append_query(clean_lines(lines), "clean_lines", output_dir, interval)


def stream_popularity(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``line_counts`` and refresh ``best_sellers`` for each batch."""

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        counts_table = upsert_batch(
            updated_counts, batch_id, f"{output_dir}/line_counts", ["stock_code"]
        )
        Table(spark, f"{output_dir}/best_sellers").replace(
            best_sellers(counts_table.read()), batch_id
        )

    counts = line_counts(read_stream(spark, input_dir, INVOICE_LINES))
    return start_foreach_batch_query(counts, write_batch, output_dir, interval)


def _find_candidate_sessions(
    table: Table, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Find stored sessions that new spans could extend or merge, pruning unrelated months."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    months_sql = (
        f"explode(sequence({_MONTH(f'started - {gap}')}, {_MONTH(f'ended + {gap}')}))"
    )
    partitions = {
        str(month) for (month,) in spans.selectExpr(months_sql).distinct().collect()
    }
    sessions = table.read(partitions | {"0"})
    time_bounds = spans.groupBy("customer_id").agg(
        F.expr(f"min(started) - {gap} AS earliest"),
        F.expr(f"max(ended) + {gap} AS latest"),
    )
    customer_sessions = join_affected_rows(
        sessions, materialize(time_bounds), "customer_id", spread_by="started"
    )
    return customer_sessions.where("ended >= earliest AND started <= latest").select(
        sessions.columns
    )


def merge_sessions(
    table: Table, lines: DataFrame, gap_minutes: int = GAP_MINUTES
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions created or updated by ``lines``, and the keys of superseded sessions.

    Each stored session retains its set of stock codes, so late-arriving lines merge in without
    rereading older lines. Only the start and end times pass through the per-customer window.
    """
    spans = materialize(build_session_spans(lines, gap_minutes).drop("slot"))
    spans = spans.withColumn("stored", F.lit(False))
    if table.exists:
        candidates = materialize(_find_candidate_sessions(table, spans, gap_minutes))
        spans = spans.unionByName(candidates.withColumn("stored", F.lit(True)))

    customer_window = Window.partitionBy("customer_id").orderBy("started")
    previous_end = F.max("ended").over(before(customer_window))
    new_session_start = F.when(
        is_session_start(previous_end, F.col("started"), gap_minutes), F.col("started")
    )
    session_starts = (
        spans.groupBy(SESSION_KEY)
        .agg(F.max("ended").alias("ended"), F.bool_or("stored").alias("stored"))
        .withColumn("session_start", F.max(new_session_start).over(customer_window))
    )
    assigned_spans = spans.join(
        session_starts.select(*SESSION_KEY, "session_start"), SESSION_KEY
    )
    sessions = merge_spans(assigned_spans, "session_start").drop("session_start")
    return sessions, session_starts.where("stored AND started != session_start")


def stream_sessions(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``sessions`` table. Late-arriving lines may extend or merge earlier sessions."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        table = Table(
            lines.sparkSession,
            f"{output_dir}/sessions",
            SESSION_KEY,
            _SESSION_PARTITION_EXPR,
        )
        if not table.has(batch_id):
            sessions, superseded = merge_sessions(table, lines)
            table.upsert(sessions, batch_id, gone=superseded)

    return start_foreach_batch_query(
        read_stream(spark, input_dir, INVOICE_LINES), write_batch, output_dir, interval
    )


def read_sessions(
    spark: SparkSession, output_dir: str, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Read the sessions written so far by ``stream_sessions``, including open ones."""
    sessions = with_completion(read_table(spark, f"{output_dir}/sessions"), min_items)
    return sessions.select(
        *SESSION_KEY, "ended", "line_count", "item_count", "completed"
    )
