"""CLI entry point: ``python -m tillwise.llm NAME... --data-dir IN --output-dir OUT``."""

import argparse
import json
from collections.abc import Sequence

from tillwise.llm import queries, stages
from tillwise.session import build_session

REPORTS = (
    queries.archived_pages,
    queries.page_texts,
    queries.quality_grades,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.source_mixture,
)
STAGES = (
    stages.keep_readable,
    stages.keep_one_of_each_class,
    stages.cut_repeated_passages,
    stages.drop_contaminated,
    stages.draw_mixture,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write one report, or the documents after a chain of stages, as a new Parquet folder."""
    commands = {func.__name__: func for func in (*REPORTS, *STAGES)}
    parser = argparse.ArgumentParser(
        prog="tillwise.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name}: {func.__doc__.splitlines()[0]}" for name, func in commands.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("names", nargs="+", choices=commands, metavar="NAME")
    parser.add_argument(
        "--data-dir", required=True, help="holds the tables as <name>.parquet"
    )
    parser.add_argument("--output-dir", required=True)
    options = parser.parse_args(arguments)
    pipeline = [
        (name, commands[name]) for name in options.names if commands[name] in STAGES
    ]
    if len(options.names) > max(len(pipeline), 1):
        parser.error("name one report, or stages only")

    spark = build_session("tillwise corpus")
    if pipeline:
        result = stages.run_stages(spark, pipeline, options.data_dir)
    else:
        result = commands[options.names[0]](spark, options.data_dir)
    result.write.parquet(options.output_dir)
    print(json.dumps({"rows": spark.read.parquet(options.output_dir).count()}))


if __name__ == "__main__":
    main()
