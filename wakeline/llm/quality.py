"""Document quality filtering: length and repetition checks, followed by per-language perplexity bounds."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
)

from wakeline.functions.logic import is_true, let
from wakeline.llm.documents import (
    WHITESPACE,
    document_key,
    map_blocks,
    sanitize_text,
    with_findings,
)
from wakeline.llm.kernels.word_statistics import word_statistics
from wakeline.llm.language_model import (
    SCORE_COLUMNS,
    LanguageModel,
    score_texts,
    train_language_model,
)
from wakeline.operators.core.joins import lookup_join
from wakeline.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Perplexity margins are in nats, i.e. they apply to log perplexity.

    A language's bounds lie ``fence`` interquartile ranges, and at least ``min_margin``, beyond its quartiles.
    Perplexity is a noisy mean for short texts, so the bounds are widened by ``noise / sqrt(n_words)`` on each side.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: float = 20
    fence: float = 1.5
    min_margin: float = 0.4
    noise: float = 8.0


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, five counts, ``base_failed``, ``kept``, and ``perplexity`` with its bounds.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters matching ``SYMBOL_PATTERN``), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in windows that occur more than once). ``base_failed`` is true for texts that
    are too short, including null and blank ones, or too repetitive.

    Other texts are ``kept`` unless they are perplexity outliers, with bounds ``min_perplexity`` and ``max_perplexity``.
    Duplicates in the corpus lower any text's perplexity, but must not cause it to pass or fail. The lower-order model
    is unaffected by duplicates, so it has its own bounds: a text is rejected if it is below both lower bounds or above
    either upper bound.
    ``model`` defaults to one trained on all documents. Documents without a ``lang`` are treated as one language.
    """
    assessed = _apply_quality_rules(docs, rules, model).withColumn(
        "row", expr("explode(sequence(1, rows))")
    )
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    return assessed.select(
        col("doc.id").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        *perplexity_cols,
    )


def remove_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Duplicate rows are kept or dropped together."""
    rejected = _apply_quality_rules(docs, rules, model).filter(~col("kept"))
    annotated = with_findings(
        docs, rejected.groupBy("doc").agg(collect_set("lang").alias("langs"))
    )
    return annotated.filter(
        ~is_true(array_contains("langs", sanitize_text("row.lang")))
    ).select("row.*")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: LanguageModel | None
) -> DataFrame:
    """Return the quality result for each distinct ``doc`` and ``lang``, with its input row count in ``rows``."""
    texts = docs.select(
        document_key(),
        sanitize_text("lang").alias("lang"),
        sanitize_text().alias("text"),
    )
    # Count and score in separate scans. Chaining them would hold the texts in two Python workers per task.
    scores = score_texts(texts, model or train_language_model(docs, leave_one_out=True))
    grouped = (
        _counted(texts, rules)
        .unionByName(scores, allowMissingColumns=True)
        .groupBy("doc", "lang")
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in (*COUNT_COLUMNS, "base_failed", *SCORE_COLUMNS)
    )
    scored = materialize(grouped.agg(count("n_words").alias("rows"), *agg_exprs))
    bounds = (
        scored.filter(~col("base_failed"))
        .groupBy("lang")
        .agg(
            _band("perplexity", rules).alias("band"),
            _band("word_perplexity", rules).alias("word_band"),
        )
    )
    noise_margin = rules.noise / sqrt(greatest("n_words", lit(1)))
    word_perplexity_too_low = (
        log("word_perplexity") < col("word_band.lower") - noise_margin
    )
    too_low = (col("perplexity") < col("min_perplexity")) & word_perplexity_too_low
    word_perplexity_too_high = (
        log("word_perplexity") > col("word_band.upper") + noise_margin
    )
    too_high = (col("perplexity") > col("max_perplexity")) | word_perplexity_too_high
    return (
        lookup_join(scored, materialize(bounds), ["lang"], "left")
        .withColumn("min_perplexity", exp(col("band.lower") - noise_margin))
        .withColumn("max_perplexity", exp(col("band.upper") + noise_margin))
        .withColumn("kept", ~col("base_failed") & ~too_low & ~too_high)
    )


def _counted(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``text`` with the count columns and the ``base_failed`` flag."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    df = df.withColumns(
        {
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)).cast("bigint"),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ).cast("bigint"),
        }
    )
    compute_stats = partial(word_statistics, window_words=rules.repeat_window)
    stats_schema = "n_words bigint, word_chars bigint, n_repeat_words bigint"
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return map_blocks(df, "text", compute_stats, stats_schema).withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _band(perplexity_col: str, rules: QualityRules) -> Column:
    """Compute a language's ``lower`` and ``upper`` log-perplexity bounds from a histogram with 0.01-nat bins.

    Documents are weighted by novelty so that a large group of duplicates does not skew the bounds.
    """
    weight = 1 + (10_000 * col("novelty")).cast("bigint")
    quartiles = percentile(F.round(log(perplexity_col), 2), [0.25, 0.75], weight)
    margin = greatest(
        rules.fence * (quartiles[1] - quartiles[0]), lit(rules.min_margin)
    )
    return struct(
        (quartiles[0] - margin).alias("lower"), (quartiles[1] + margin).alias("upper")
    )
