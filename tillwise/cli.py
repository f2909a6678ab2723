"""Command-line interface: ``python -m tillwise <job> --option value``.

Each job's options are derived from its function signature, and its report is printed as JSON.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.errors import TillwiseError
from tillwise.jobs import (
    incremental,
    ingest,
    preprocess,
    products,
    serving,
    training,
    tuning,
)
from tillwise.jobs.reports import Report, report
from tillwise.models.encoders import Encoder, TransformerEncoder, WordVectorEncoder
from tillwise.queries.index import QUERIES
from tillwise.schemas import TOKEN_VECTORS
from tillwise.session import build_session
from tillwise.sources.tables import read_table, write_table
from tillwise.sources.versions import find_unused_paths
from tillwise.streaming import learning, lines, offers
from tillwise.streaming.runtime import iter_batch_reports


def query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> Report:
    """Run a built-in query on a directory of shop tables and write the result."""
    result_df = write_table(QUERIES[name](spark, data_dir), output_dir)
    return report(name, rows=result_df.count(), columns=result_df.columns)


def list_unused(spark: SparkSession, folder: str) -> Report:
    """List superseded or uncommitted output subdirectories that can be deleted."""
    return report("list_unused", unused=find_unused_paths(spark, folder))


JOBS = (
    ingest.load_transactions,
    ingest.import_deliveries,
    ingest.load_workbooks,
    ingest.check_workbooks,
    ingest.clean_transactions,
    ingest.audit_quality,
    ingest.unite_sources,
    preprocess.preprocess_workbooks,
    preprocess.build_features,
    preprocess.backfill_snapshots,
    incremental.update_features,
    incremental.update_interactions,
    products.load_product_list,
    products.start_catalog,
    products.merge_product_list,
    products.embed_listed_products,
    products.embed_sold_products,
    products.embed_all_products,
    training.train_classifier,
    training.train_rate_regressor,
    training.train_recommender,
    training.import_bandit,
    training.teach_bandit,
    training.update_discounts,
    training.publish_models,
    tuning.tune_and_publish,
    training.forecast_abandonment,
    training.learn_discount_policy,
    serving.serve_offers,
    serving.recommend_products,
    serving.recommend_from_files,
    serving.score_delivery,
    serving.build_win_back_list,
    lines.stream_clean_lines,
    lines.stream_sessions,
    lines.stream_popularity,
    offers.stream_offers,
    offers.stream_request_statuses,
    offers.stream_bandit_state,
    offers.stream_offer_outcomes,
    learning.stream_bandit_versions,
    learning.learn_and_serve,
    query,
    list_unused,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "encoder":
        encoder_group = parser.add_mutually_exclusive_group(required=True)
        encoder_group.add_argument("--token-vectors", help="a table of word vectors")
        encoder_group.add_argument(
            "--transformer", help="a folder with model.onnx and tokenizer.json"
        )
    elif parameter.name == "name":
        parser.add_argument(
            "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
        )
    elif parameter.name == "as_of":
        now = datetime.now()
        parser.add_argument(
            flag, type=datetime.fromisoformat, default=now, help="default: now"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=datetime.fromisoformat if value_type is datetime else value_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=parameter.default,
            help=None if required else f"default: {parameter.default}",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run one job or stream."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _build_encoder(
    spark: SparkSession, token_vectors_path: str | None, transformer_dir: str | None
) -> Encoder:
    if transformer_dir:
        return TransformerEncoder(transformer_dir)
    return WordVectorEncoder(read_table(spark, token_vectors_path, TOKEN_VECTORS))


def _run_job(job: Callable, options: dict) -> None:
    spark = build_session(f"tillwise {job.__name__}")
    if "transformer" in options:
        encoder_paths = options.pop("token_vectors"), options.pop("transformer")
        options["encoder"] = _build_encoder(spark, *encoder_paths)
    result = job(spark, **options)
    for job_report in (
        iter_batch_reports(result) if isinstance(result, StreamingQuery) else [result]
    ):
        print(json.dumps(job_report, default=str), flush=True)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 on a ``TillwiseError``."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        _run_job(options.pop("job"), options)
    except TillwiseError as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    return 0
