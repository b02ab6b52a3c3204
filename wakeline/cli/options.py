"""Helpers for declaring CLI commands and options alongside their handlers."""

import argparse
import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Options = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
# A handler returns True if a scheduler should treat the run as failed.
CommandHandler = Callable[[SparkSession, Options], bool | None]

_MAX_REPORT_ROWS = 1000


class CommandRegistry(list[tuple[CommandHandler, tuple[Option, ...]]]):
    """Registry of a module's commands. Each handler's name and docstring become the command name and help text."""

    def add(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append((handler, options))
            return handler

        return register


def option(name: str, help_text: str, **kwargs: object) -> Option:
    """Declare a CLI argument. Extra ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def required_option(name: str, help_text: str, **kwargs: object) -> Option:
    """Declare a required CLI option."""
    return option(name, help_text, required=True, **kwargs)


def period(parser: argparse.ArgumentParser) -> None:
    """Add the required date range options to the parser."""
    for flag in ("--first-day", "--last-day"):
        parser.add_argument(
            flag, required=True, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
        )


def show(report_df: DataFrame) -> None:
    """Print a report."""
    report_df.show(_MAX_REPORT_ROWS, truncate=False)
