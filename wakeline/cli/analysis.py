"""CLI commands for running predefined queries and models on a folder of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.cli.options import CommandRegistry, Options, option, required_option
from wakeline.plans import learning
from wakeline.plans.catalog import get_all_queries, discover_queries
from wakeline.plans.inputs import Folder, WithFixTable
from wakeline.sources.tables import write_table

commands = CommandRegistry()


def _parse_utc_midnight(day: str) -> datetime.datetime:
    return datetime.datetime.combine(
        datetime.date.fromisoformat(day), datetime.time(), datetime.UTC
    )


_DATA_OPTIONS = (
    required_option("--data", "the folder of input tables"),
    option(
        "--fixes", "a table from build-fixes, to use instead of deriving the fixes anew"
    ),
)
_OUTPUT_OPTION = option("--output", "also store the whole result here as Parquet")
_MODEL_OPTIONS = (
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries(learning)),
        metavar="name",
    ),
    required_option("--model", "the model's folder"),
    option(
        "--split",
        "the first day to score",
        type=_parse_utc_midnight,
        default=learning.TRAIN_CUTOFF,
        metavar="YYYY-MM-DD",
    ),
)


@commands.add(
    option(
        "name", "one of: %(choices)s", choices=sorted(get_all_queries()), metavar="name"
    ),
    *_DATA_OPTIONS,
    _OUTPUT_OPTION
)
def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query."""
    _output_result(get_all_queries()[options.name](spark, _folder(options)), options)


@commands.add(*_MODEL_OPTIONS, *_DATA_OPTIONS, _OUTPUT_OPTION)
def train(spark: SparkSession, options: Options) -> None:
    """Train and save a model, then score the holdout set."""
    config = learning.ModelConfig(options.model, options.split)
    _output_result(
        discover_queries(learning)[options.name](spark, _folder(options), config),
        options,
    )


@commands.add(*_MODEL_OPTIONS, *_DATA_OPTIONS, _OUTPUT_OPTION)
def score(spark: SparkSession, options: Options) -> None:
    """Score data with a saved model."""
    config = learning.ModelConfig(options.model, options.split, trains=False)
    _output_result(
        discover_queries(learning)[options.name](spark, _folder(options), config),
        options,
    )


def _folder(options: Options) -> Folder:
    return WithFixTable(options.data, options.fixes) if options.fixes else options.data


def _output_result(result_df: DataFrame, options: Options) -> None:
    (write_table(result_df, options.output) if options.output else result_df).show(
        truncate=60
    )
