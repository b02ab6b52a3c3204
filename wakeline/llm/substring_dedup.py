"""Exact substring deduplication across documents, using sharded Aho-Corasick automata.

Running every document through every automaton would take quadratic time. Instead, each word window is keyed by content
alone, using its minimum shingle hash, and consecutive windows with the same key form a *stretch*.
Stretches are sharded by that key. Each shard verifies its repeated phrases, compiles them into an automaton and scans
its stretches, so each part of a document is checked against the only automaton that can match it.
Hashes are used only for partitioning. Text is compared word for word before it is removed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from wakeline.llm.documents import (
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    sanitize_text,
    with_findings,
)
from wakeline.llm.kernels.phrases import (
    anchor_stretches,
    cut_spans,
    find_repeats,
    quote_stretches,
)
from wakeline.operators.core.joins import lookup_join
from wakeline.sources.scratch import materialize

ANCHOR_WORDS = 8
# Target number of stretches per shard, and the most that a single key may add to a shard.
SHARD_STRETCHES = 2_000


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``, preserving spacing.

    Text is split on ASCII whitespace. A word is removed if it is in a window of ``window_words`` that also occurs
    in a document with a lower id, so repeats within a document or between rows with the same id are kept. Rows
    with a null id are excluded from matching. Null texts are returned as empty strings.
    """
    spans = (
        _compute_repeat_spans(docs, window_words)
        .groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    annotated = with_findings(docs, spans)
    annotated = annotated.select(
        col("doc.id").alias("doc_id"), sanitize_text("row.text").alias("text"), "spans"
    )
    return annotated.mapInArrow(
        cut_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def find_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return ``doc_id`` and the word ranges [``start``, ``end``) that would be removed. Ranges may overlap."""
    return _compute_repeat_spans(docs, window_words).select(
        col("doc.id").alias("doc_id"), "start", "end"
    )


def _compute_repeat_spans(docs: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("window_words must be positive")
    stretches = _split_hot_keys(_find_candidate_passages(docs, width), width)
    shards = _assign_shards(stretches).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: find_repeats(shard, width),
        f"{DOC_KEY_SCHEMA}, start bigint, end bigint",
    )


def _filter_shared_keys(stretches: DataFrame) -> DataFrame:
    """Keep stretches whose key occurs under multiple document ids, since only those can contain a shared window."""
    key_flags = stretches.groupBy("key").agg(
        (F.min("doc.id") < F.max("doc.id")).alias("shared")
    )
    return lookup_join(
        stretches,
        materialize(key_flags.filter("shared").select("key")),
        ["key"],
        "left_semi",
    )


def _materialize_with_salt(stretches: DataFrame) -> DataFrame:
    """Add a salt, ``lot``, that spreads even identical rows, and materialize it so it is stable across task retries."""
    return materialize(
        stretches.withColumn("lot", F.hash(monotonically_increasing_id()))
    )


def _find_candidate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc``, ``key``, ``start`` and ``text``, filtering to shared keys first to avoid copying unique text."""
    texts = select_keyed_texts(docs.filter(isnotnull("doc_id")))
    kernel = partial(
        anchor_stretches, width=width, anchor_words=min(width, ANCHOR_WORDS)
    )
    candidate_spans = _filter_shared_keys(
        materialize(
            texts.mapInArrow(
                kernel, f"{DOC_KEY_SCHEMA}, key bigint, start bigint, end bigint"
            )
        )
    )
    sorted_spans = array_sort(
        collect_set(struct("key", "start", "end")),
        lambda a, b: (a.start - b.start).cast("int"),
    )
    candidate_docs = join_findings(
        texts, candidate_spans.groupBy("doc").agg(sorted_spans.alias("stretches"))
    )
    return _materialize_with_salt(
        candidate_docs.mapInArrow(
            quote_stretches, f"{DOC_KEY_SCHEMA}, key bigint, start bigint, text string"
        )
    )


def _split_hot_keys(stretches: DataFrame, width: int) -> DataFrame:
    """Split stretches into single windows keyed by text hash where boilerplate gives many distinct texts one key."""
    text_counts = stretches.groupBy("key").agg(
        count_distinct(xxhash64("text")).alias("wordings")
    )
    hot_keys = materialize(
        text_counts.filter(col("wordings") > SHARD_STRETCHES).select("key")
    )
    if hot_keys.isEmpty():
        return stretches
    windows = (
        lookup_join(stretches, hot_keys, ["key"], "left_semi")
        .withColumn("words", split("text", " "))
        .withColumn("shift", explode(sequence(lit(0), size("words") - width)))
        .withColumn("text", array_join(F.slice("words", col("shift") + 1, width), " "))
        .select(
            "doc",
            xxhash64("text").alias("key"),
            (col("start") + col("shift")).alias("start"),
            "text",
        )
    )
    return lookup_join(stretches, hot_keys, ["key"], "left_anti").unionByName(
        _materialize_with_salt(_filter_shared_keys(windows))
    )


def _assign_shards(stretches: DataFrame) -> DataFrame:
    """Assign each stretch a ``shard``, salting hot keys across shards and replicating their distinct texts to each.

    A replicated row has the first ``doc`` containing its text and a null ``start``.
    """
    part_counts = stretches.groupBy("key").agg(
        ceil(count("*") / SHARD_STRETCHES).cast("int").alias("parts")
    )
    with_part_counts = lookup_join(
        stretches, materialize(part_counts.filter("parts > 1")), ["key"], "left"
    )
    hot_key_texts = (
        with_part_counts.filter("parts > 1")
        .groupBy("key", "parts", "text")
        .agg(F.min("doc").alias("doc"))
    )
    replicated = hot_key_texts.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )
    salted = with_part_counts.withColumn("part", pmod("lot", "parts")).unionByName(
        replicated, allowMissingColumns=True
    )
    num_shards = 1 + stretches.count() // SHARD_STRETCHES
    return salted.select(
        pmod(xxhash64("key", "part"), lit(num_shards)).alias("shard"),
        "doc",
        "start",
        "text",
    )
