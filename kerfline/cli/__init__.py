"""Command-line interface: ``kerfline COMMAND [options]``."""

import argparse
import sys
from collections.abc import Sequence

from kerfline.cli import batch, streams, upkeep
from kerfline.session import build_session
from kerfline.workspace import temporary_stages

DEFAULT_COMMAND = "show-values"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser; each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="kerfline",
        description="Spark jobs for machine logs and messages.",
        epilog=f"Options without a command run {DEFAULT_COMMAND}.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    streams.register(subparsers)
    batch.register(subparsers)
    upkeep.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in a Spark session."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or (argv[0].startswith("-") and argv[0] not in ("-h", "--help")):
        argv.insert(0, DEFAULT_COMMAND)
    options = build_parser().parse_args(argv)
    spark = build_session(
        f"kerfline {options.command}", dict(options.conf), options.hive
    )
    with temporary_stages(spark):
        options.run(spark, options)
