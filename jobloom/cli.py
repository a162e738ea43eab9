"""Collect, enrich and analyse job listings on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobloom import stages
from jobloom.queries.catalog import all_queries
from jobloom.session import get_session
from jobloom.settings import Config, Settings, parse_settings
from jobloom.sources.jobs_table import JobsTable, normalize_job_columns


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    args.run(get_session(f"jobloom {args.command}"), args)


def _run_stages(spark: SparkSession, args: Namespace) -> None:
    """Run stages sequentially (default: all stages from scrape to fetch)."""
    stage_names = args.stages or stages.FROM_STORED_PAGES
    stages.run_stages(spark, _load_config(args), stage_names, **_get_overrides(args))


def _tail_topic(spark: SparkSession, args: Namespace) -> None:
    """Write a consumer group's unread messages as text and print each partition:offset."""

    def print_messages(messages_df: DataFrame) -> None:
        for row in messages_df.orderBy("msg_offset").toLocalIterator():
            print(row.message)

    on_batch = print_messages if args.console else None
    for offsets in stages.tail(
        spark, _load_settings(args), args.group, args.topic, on_batch
    ):
        print(*(f"{partition}:{offsets[partition]}" for partition in sorted(offsets)))


def _init_topic(spark: SparkSession, args: Namespace) -> None:
    """Create a topic, or truncate it if it exists."""
    stages.open_topic(spark, _load_settings(args), args.topic).recreate()


def _import_jobs(spark: SparkSession, args: Namespace) -> None:
    """Create the jobs table from an existing table with the same seven columns."""
    settings = _load_settings(args)
    jobs_df = normalize_job_columns(spark.read.format(args.format).load(args.path))
    JobsTable.create(spark, settings.locate(settings.jobs_table), jobs_df)


def _export_jobs(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of the jobs table to a new location for other tools to read."""
    stages.open_jobs(spark, _load_settings(args)).read().write.format(args.format).save(
        args.path
    )


def _compact_jobs(spark: SparkSession, args: Namespace) -> None:
    """Compact the jobs table into fewer files. Not safe with concurrent writers."""
    stages.open_jobs(spark, _load_settings(args)).compact()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report on a folder of captured tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _load_config(args: Namespace) -> Config:
    return Config.from_file(args.config) if args.config else Config({})


def _get_overrides(args: Namespace) -> dict[str, Any]:
    pairs = (assignment.partition("=") for assignment in args.set)
    overrides = parse_settings({key: value for key, _, value in pairs})
    return {**overrides, "reset": True} if args.reset else overrides


def _load_settings(args: Namespace) -> Settings:
    return _load_config(args).for_stage(args.command, **_get_overrides(args))


def _build_parser() -> ArgumentParser:
    config_parser = ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", metavar="FILE", help="an ini file with settings"
    )
    config_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override one setting",
    )
    config_parser.add_argument(
        "--reset", action="store_true", help="start from the beginning"
    )

    parser = ArgumentParser(prog="jobloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str = "", parents=(config_parser,)
    ) -> ArgumentParser:
        help_text = help_text or handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, stage in stages.STAGES.items():
        add_command(name, _run_stages, stage.__doc__).set_defaults(stages=[name])
    add_command("run", _run_stages).add_argument("stages", nargs="*", metavar="STAGE")

    tail_parser = add_command("tail", _tail_topic)
    tail_parser.add_argument("--group", required=True)
    tail_parser.add_argument("--topic", required=True)
    tail_parser.add_argument(
        "--console", action="store_true", help="also print the messages"
    )
    add_command("init-topic", _init_topic).add_argument("--topic", required=True)

    for io_parser in (
        add_command("import-jobs", _import_jobs),
        add_command("export-jobs", _export_jobs),
    ):
        io_parser.add_argument("path")
        io_parser.add_argument(
            "--format", default="parquet", help="any Spark format, such as delta"
        )
    add_command("compact", _compact_jobs)

    query_parser = add_command("query", _run_query, parents=())
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the captured tables"
    )
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet here instead of a preview"
    )
    return parser
