"""CLI with one subcommand per query or job, plus `follow` for streaming and `folders`."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from callgauge.registry import QUERIES, STREAMS, Query
from callgauge.session import build_session
from callgauge.sinks.commits import CommitLog

_LOCATION_HELP = (
    "folder that holds <table>.parquet, or catalog:<prefix> for catalog tables"
)


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _add_query_option(
    subparser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    default = param.default
    if param.name == "output":
        subparser.add_argument(
            flag, required=True, help="folder for the tables that the job writes"
        )
        return
    is_multi_value = isinstance(default, tuple)
    sample_value = default[0] if is_multi_value else default
    subparser.add_argument(
        flag,
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_multi_value else None,
        default=default,
        help="default: no limit" if default is None else "default: %(default)s",
    )


def _add_query_command(subparsers, name: str, query: Query) -> None:
    description = inspect.getdoc(query)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.add_argument("--input", required=True, help=_LOCATION_HELP)
    for param in _get_query_parameters(query):
        _add_query_option(subparser, param)
    subparser.add_argument(
        "--save", help="new folder for the result; without it, show some rows"
    )
    subparser.add_argument("--format", default="parquet", help="file format for --save")
    subparser.set_defaults(action=_run_query, query=query)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = options.query
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(query)
    }
    result = query(spark, options.input, **kwargs)
    if options.save:
        result.write.format(options.format).option("header", True).save(options.save)
    else:
        result.show(truncate=False)


def _add_follow_command(subparsers) -> None:
    subparser = subparsers.add_parser(
        "follow", help="Keep a result current as report files land."
    )
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument(
        "--input", required=True, help="folder whose <table>.parquet/ get files"
    )
    subparser.add_argument(
        "--output", required=True, help="folder for checkpoints and results"
    )
    subparser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    subparser.add_argument(
        "--max-files", type=int, help="most files of one table in a batch"
    )
    subparser.set_defaults(action=_follow)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = STREAMS[options.stream](spark, options.output)
    stream.run(options.input, options.interval, options.max_files)
    stream.result().show(truncate=False)


def _add_folders_command(subparsers) -> None:
    subparser = subparsers.add_parser(
        "folders", help="List the Parquet folders of a versioned table."
    )
    subparser.add_argument("table", help="the folder that holds commits/ and data/")
    subparser.add_argument(
        "--superseded", action="store_true", help="list those no longer in use"
    )
    subparser.set_defaults(action=_list_folders)


def _list_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    commits = CommitLog(spark, options.table)
    paths = (
        commits.superseded_paths()
        if options.superseded
        else commits.paths(commits.latest())
    )
    for path in paths:
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each query's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="callgauge", description="Indicators from call reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in QUERIES.items():
        _add_query_command(subparsers, name, query)
    _add_follow_command(subparsers)
    _add_folders_command(subparsers)
    return parser


def build_query_parser(prog: str, queries: Iterable[Query]) -> argparse.ArgumentParser:
    """Build a CLI parser for queries that are not in the registry."""
    parser = argparse.ArgumentParser(prog=prog)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for query in queries:
        _add_query_command(subparsers, query.__name__, query)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command line, then start Spark and run the selected subcommand."""
    parser = parser or build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callgauge").setLevel(logging.INFO)
    try:
        options.action(build_session(f"callgauge {options.command}"), options)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
