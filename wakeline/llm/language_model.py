"""A distributed modified Kneser-Ney bigram model that is trained on the full corpus and scales with it.

Bigram counts and word statistics are stored as sharded tables of sorted arrays and are never collected to the driver.
Scoring shuffles bigrams to their shards. Only the most frequent words and bigrams, which would otherwise be hot keys,
are broadcast to tasks. The number of broadcast entries does not affect the scores.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wakeline.llm.documents import sanitize_text, total_text_bytes
from wakeline.llm.kernels import ngram_shards
from wakeline.llm.kernels.kneser_ney import (
    COUNT_OF_COUNTS_SIZE,
    WORD_STATS_ROWS,
    Smoothing,
    compute_count_of_counts,
)
from wakeline.llm.kernels.ngram_shards import Counts, Scorer, NgramSharder
from wakeline.sources.scratch import materialize, short_lived_shuffles

TEXT_BYTES_PER_SHARD = 16 << 20
COMMON_WORDS = 1 << 18
FREQUENT_BIGRAMS = 1 << 20
TALLIES_PER_TASK = 32
# Enough passes that scoring uses less disk than training. Each pass rescans the texts and reshuffles the model.
SCORING_PASSES = 3

SCORE_COLUMNS = ("perplexity", "word_perplexity", "novelty")
_KEY_VALUE_SCHEMA = "keys binary, values binary"
_SHARD_SCHEMA = f"shard int, rare binary, {_KEY_VALUE_SCHEMA}"
_SCORE_SUMS_SCHEMA = (
    "bigrams bigint, word_surprisal bigint, surprisal bigint, unseen bigint"
)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized per-shard bigram ``counts`` and word statistics (``words``), plus the ``scorer`` to broadcast."""

    counts: DataFrame
    words: DataFrame
    scorer: Scorer


def train_language_model(
    corpus: DataFrame, leave_one_out: bool = False
) -> LanguageModel:
    """Train a model by counting all bigrams in ``text``, including those at the start and end of each text.

    Words are split on ASCII whitespace and identified by 62-bit hashes, so the vocabulary grows with the corpus.
    A ``leave_one_out`` model is only valid for scoring its training corpus, and need not store singleton bigrams.
    """
    texts = corpus.select(sanitize_text().alias("text"))
    # Scoring shuffles a similar volume, so the training shuffle files must be cleaned up before it starts.
    with short_lived_shuffles(corpus.sparkSession):
        sharder = _with_common_words(
            texts, NgramSharder(1 + total_text_bytes(corpus) // TEXT_BYTES_PER_SHARD)
        )
        merge = partial(
            sharder.merge_runs,
            min_count=1 + leave_one_out,
            frequent=FREQUENT_BIGRAMS // sharder.count,
        )
        table = materialize(
            texts.mapInArrow(sharder.count_runs, _SHARD_SCHEMA)
            .repartitionById(sharder.count, "shard")
            .mapInArrow(
                merge,
                f"{_SHARD_SCHEMA}, frequent struct<keys: binary, values: binary>, tally binary",
            )
        )
    counts = table.filter(isnotnull("rare"))
    words = table.filter(isnull("rare"))
    count_of_counts, word_stats = np.split(
        _aggregate_word_stats(counts, sharder), [COUNT_OF_COUNTS_SIZE]
    )
    word_stats = word_stats.reshape(WORD_STATS_ROWS, -1)
    smoothing = Smoothing(
        count_of_counts + compute_count_of_counts(word_stats), leave_one_out
    )
    scorer = Scorer(
        sharder,
        smoothing,
        smoothing.weights(word_stats),
        _gathered(counts.select("frequent.*")),
    )
    return LanguageModel(
        counts.drop("frequent", "tally"), words.drop("frequent", "tally"), scorer
    )


def score_texts(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with the following score columns. ``rows`` must have at least one other column.

    - ``perplexity``: computed over the words and the end-of-text token. Null or blank texts have only that token.
    - ``word_perplexity``: perplexity under the lower-order model alone. Unaffected by duplicates in the corpus.
    - ``novelty``: the fraction of the text's bigrams that the model has not seen elsewhere.

    Scores are materialized eagerly, one hash bucket of texts per pass, so only that bucket's bigrams are on disk.
    """
    texts = rows.select(
        struct("*").dropFields("text", *SCORE_COLUMNS).alias("row"),
        sanitize_text().alias("text"),
    )
    num_passes = min(SCORING_PASSES, model.scorer.shards.count)
    bucket = pmod(xxhash64("text"), lit(num_passes))
    # Broadcast the scorer once. Captured in closures, it would be copied to every executor's disk for each stage.
    scorer = rows.sparkSession.sparkContext.broadcast(model.scorer)
    try:
        with short_lived_shuffles(rows.sparkSession):
            scored = [
                materialize(_compute_scores(texts.filter(bucket == i), model, scorer))
                for i in range(num_passes)
            ]
    finally:
        scorer.destroy()
    return reduce(DataFrame.union, scored).select("row.*", *SCORE_COLUMNS)


def _compute_scores(
    texts: DataFrame, model: LanguageModel, scorer: Broadcast[Scorer]
) -> DataFrame:
    """Return each text's ``row`` struct with its scores."""
    roster_type = ArrayType(
        StructType([texts.schema["row"]]).add(
            "sums", StructType.fromDDL(_SCORE_SUMS_SCHEMA)
        )
    )
    schema = StructType.fromDDL(f"{_SHARD_SCHEMA}, run bigint").add(
        "roster", roster_type
    )
    # Shard responses identify texts by position within a run, so row order must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(xxhash64(to_json("row"), "text"))
    responses = (
        sorted_texts.mapInArrow(lambda batches: scorer.value.ask(batches), schema)
        .unionByName(model.counts.union(model.words), allowMissingColumns=True)
        .repartitionById(model.scorer.shards.count, "shard")
        .sortWithinPartitions(asc_nulls_first("run"))
        .mapInArrow(lambda batches: scorer.value.answer(batches), schema)
    )
    score_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in SCORE_COLUMNS)
    )
    return responses.groupBy("run").applyInArrow(
        ngram_shards.settle, StructType([texts.schema["row"], *score_schema])
    )


def _with_common_words(texts: DataFrame, sharder: NgramSharder) -> NgramSharder:
    """Return a sharder with the same shard count and a frequency rank for each of the most common words."""
    select_top_words = partial(
        ngram_shards.choose_words, most=-(-COMMON_WORDS // sharder.count)
    )
    candidates = texts.mapInArrow(sharder.propose_words, _SHARD_SCHEMA).repartitionById(
        sharder.count, "shard"
    )
    words, counts = _gathered(
        candidates.mapInArrow(select_top_words, _KEY_VALUE_SCHEMA)
    )
    return NgramSharder(sharder.count, (words, 1 + np.argsort(np.argsort(-counts))))


def _gathered(rows: DataFrame) -> Counts:
    return ngram_shards.added(
        map(ngram_shards.unpack_sorted, rows.toArrow().to_pylist())
    )


def _aggregate_word_stats(table: DataFrame, sharder: NgramSharder) -> np.ndarray:
    """Sum the per-shard statistics of common words by tree aggregation. The result is the same size as each input."""
    stats = table.select("shard", "tally")
    remaining = sharder.count
    while remaining > 1:
        grouped = stats.withColumn(
            "shard", (col("shard") / TALLIES_PER_TASK).cast("int")
        ).groupBy("shard")
        stats = grouped.applyInArrow(
            ngram_shards.add_tallies, "shard int, tally binary"
        )
        remaining /= TALLIES_PER_TASK
    total = stats.first()
    return (
        ngram_shards.unpack(total.tally)
        if total
        else np.zeros(COUNT_OF_COUNTS_SIZE + WORD_STATS_ROWS * sharder.common, np.int64)
    )
