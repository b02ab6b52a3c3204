"""Load, stream and analyse AIS vessel positions on Spark."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wakeline.cli import analysis, batch, streams
from wakeline.session import build_session
from wakeline.sources.archive import HeaderError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a file is missing, invalid or refused."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    try:
        return int(
            bool(
                options.run(
                    SparkSession.getActiveSession() or build_session(options.master),
                    options,
                )
            )
        )
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        HeaderError,
    ) as error:
        print(f"wakeline: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in (*batch.commands, *streams.commands, *analysis.commands):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser
