"""Detect benchmark contamination using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every benchmark
suffix. The search does not shuffle text. Words are runs of ASCII alphanumeric and non-ASCII characters, with only A-Z
lowercased. Positions are zero-based word offsets. A benchmark has ``item_id`` and ``text`` columns.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wakeline.llm.documents import (
    DOC_KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    map_blocks,
    sanitize_text,
    total_text_bytes,
    with_findings,
)
from wakeline.llm.kernels.suffix_arrays import maximal_matches, record_matches
from wakeline.llm.kernels.words import ALPHANUMERIC_LOWER_TABLE, count_words
from wakeline.sources.scratch import materialize

# Defines the words that offsets refer to. The kernels scan bytes instead, which is much cheaper than this regex.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 3 << 20
# The benchmark is sent to tasks in blocks of about this size. Each block requires one pass over the documents.
BENCHMARK_BLOCK_BYTES = 4 << 20


def find_verbatim_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Return ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``start`` for every maximal match.

    A match must span at least ``window_words`` words or an entire item. Items with no words never match.
    """
    matches = _search(
        docs, benchmark, partial(maximal_matches, window_words=window_words)
    )
    return matches.select(
        "item_id", "item_start", "length", col("doc.id").alias("doc_id"), "start"
    )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the longest match starting at each benchmark word that occurs in any document.

    The schema is the same as for ``find_verbatim_matches``. Ties are broken arbitrarily.
    """
    matches = _search(docs, benchmark, record_matches)
    longest_match = F.max(
        struct("length", col("doc.id").alias("doc_id"), "start")
    ).alias("best")
    return (
        matches.groupBy("item_id", "item_start")
        .agg(longest_match)
        .select("item_id", "item_start", "best.*")
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: float = 5
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, ``longest_match``, sorted ``item_ids`` and ``contaminated`` per row.

    A word is a hit if a match from ``find_verbatim_matches`` covers it. A document is contaminated if it has hits and
    they make up at least ``percent`` percent of its words, so documents with no words are never contaminated.
    Item ids are deduplicated. Items with a null id count towards hits but are not listed.
    """
    scores = _score_contamination(docs, benchmark, window_words, percent)
    texts = docs.select("doc_id", document_key(), sanitize_text().alias("text"))
    word_counts = map_blocks(
        texts,
        "text",
        partial(count_words, table=ALPHANUMERIC_LOWER_TABLE),
        "n_words bigint",
    )
    return (
        word_counts.join(scores.hint("merge"), "doc", "left")
        .fillna({"n_hit": 0, "longest_match": 0, "contaminated": False})
        .withColumn("item_ids", coalesce("item_ids", array()))
        .select(
            "doc_id", "n_words", "n_hit", "longest_match", "item_ids", "contaminated"
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: float = 5
) -> DataFrame:
    """Drop rows flagged by ``contamination``. All other rows, including null and empty texts, are unchanged."""
    contaminated = (
        _score_contamination(docs, benchmark, window_words, percent)
        .filter("contaminated")
        .select("doc", "contaminated")
    )
    return (
        with_findings(docs, contaminated)
        .filter(col("contaminated").isNull())
        .select("row.*")
    )


def _search(docs: DataFrame, benchmark: DataFrame, kernel: Callable) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, item_start bigint, length bigint, {DOC_KEY_SCHEMA}, start bigint, n_words bigint"
    num_blocks = 1 + total_text_bytes(items) // BENCHMARK_BLOCK_BYTES

    def search_block(block_idx: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()
        return materialize(
            select_keyed_texts(docs).mapInArrow(
                partial(kernel, tests=block_items, shard_bytes=SHARD_BYTES), schema
            )
        )

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, percent: float
) -> DataFrame:
    """Compute match statistics and the ``contaminated`` flag for each ``doc`` with at least one match."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    matches = _search(
        docs, benchmark, partial(maximal_matches, window_words=window_words)
    )
    match_stats = matches.groupBy("doc", "n_words").agg(
        _count_covered_words(
            collect_set(struct("start", (col("start") + col("length")).alias("end")))
        ).alias("n_hit"),
        F.max("length").alias("longest_match"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return match_stats.withColumn(
        "contaminated", 100 * col("n_hit") >= percent * col("n_words")
    ).drop("n_words")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    return aggregate(
        sort_array(spans), expr("named_struct('words', 0L, 'reach', 0L)"), merge_span
    )["words"]
