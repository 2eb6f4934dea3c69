"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kerfline.sinks.collections import Collection, open_collection
from kerfline.sinks.console import preview
from kerfline.sources.broker import MessageSource, open_source

Commands = _SubParsersAction
Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers: Commands, handler: Command) -> ArgumentParser:
    """Add a subcommand named after ``handler``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    add_settings(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    return parser


def add_settings(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable option that collects ``KEY=VALUE`` pairs."""
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def add_source_options(parser: ArgumentParser) -> ArgumentParser:
    """Add the options used by ``get_source``."""
    parser.add_argument(
        "--source", required=True, help="kafka://HOST:PORT, or a Parquet recording"
    )
    add_settings(parser, "--kafka-option", "an option of Spark's Kafka source")
    return parser


def get_source(spark: SparkSession, options: Namespace) -> MessageSource:
    """Open the Kafka source or Parquet recording specified by ``--source``."""
    return open_source(spark, options.source, dict(options.kafka_option))


def add_collection_options(parser: ArgumentParser) -> ArgumentParser:
    """Add the options used by ``get_collection``."""
    parser.add_argument("--store", required=True, help="MongoDB address or folder")
    parser.add_argument("--collection", required=True)
    return parser


def get_collection(spark: SparkSession, options: Namespace) -> Collection:
    """Open the collection specified by ``--store`` and ``--collection``."""
    return open_collection(spark, options.store, options.collection)


def add_output_option(parser: ArgumentParser) -> ArgumentParser:
    """Add the option used by ``output_result``."""
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def output_result(result: DataFrame, title: str, options: Namespace) -> None:
    """Write the full result as Parquet if ``--output`` is set, then show a preview."""
    if options.output:
        result.write.parquet(options.output)
        result = result.sparkSession.read.parquet(options.output)
    preview(result, title)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
