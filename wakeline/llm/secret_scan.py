"""Finding and masking secrets, by fixed patterns and by how random a token looks. One pass of built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    floor,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

from wakeline.functions.logic import let
from wakeline.llm.documents import sanitize_text, select_texts
from wakeline.llm.secret_model import TOKEN_CHARACTER, SecretModel

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = TOKEN_CHARACTER + "{16,}"
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# A token counts as random if that is about 20,000 times likelier than its being an identifier.
MIN_LOG_RATIO = 10.0


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Per row: ``doc_id`` and its ``spans`` of ``kind``, ``start`` and ``end``, in code points from 0, end excluded.

    The kinds are ``assign``, a credential's name with its value; ``access``, a cloud access key; ``hex``, a long
    hexadecimal run; and ``random``, a long token that the model scores ``min_log_ratio`` or more and that lies in no
    other span. Spans of different kinds may overlap. They are ordered by start, and then by kind in that order.
    Null and empty texts have none.
    """
    spans = _find_secret_spans(col("text"), model, min_log_ratio)
    return select_texts(docs).select(
        "doc_id", transform(spans, lambda span: span.dropFields("rank")).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    mask: str = "[SECRET]",
) -> DataFrame:
    """All rows, with one ``mask`` in ``text`` for each run of overlapping spans. Other texts, and nulls, stay as is."""

    def masked(spans: Column) -> Column:
        # A substring is found by walking the text from its start, but a slice of its characters is not.
        pieces = let(
            split(sanitize_text(), ""),
            lambda characters: _split_around_spans(characters, spans),
        )
        return when(size(spans) > 0, array_join(pieces, mask)).otherwise(col("text"))

    return docs.withColumn(
        "text",
        let(
            let(
                sanitize_text(),
                lambda text: _find_secret_spans(text, model, min_log_ratio),
            ),
            masked,
        ),
    )


def _find_secret_spans(
    text: Column, model: SecretModel, min_log_ratio: float
) -> Column:
    def long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    found = concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT_PATTERN, long_value),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", HEX_PATTERN),
        _find_pattern_spans(
            text,
            "random",
            LONG_TOKEN_PATTERN,
            lambda token: model.score(token) >= min_log_ratio,
        ),
    )

    def without_covered(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda reached: F.filter(
                spans,
                lambda span, at: (span["kind"] != "random")
                | (span["end"] > reached[at]),
            ),
        )

    return let(sort_array(found), without_covered)


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] = isnotnull,
) -> Column:
    """The spans of the accepted matches. A match ends where the matches so far and the gaps before them add up to."""

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            accept(match),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            try_add,
        )
        spans = array_compact(zip_with(matches, ends, span))
        return when(exists(matches, accept), spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """The running sum or maximum of numbers from 0 up, in logarithmically many passes over the array."""

    def widen(totals: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, at: combine(total, coalesce(get(totals, at - reach), lit(0))),
        )

    return let(
        numbers,
        lambda each: aggregate(
            sequence(lit(0), floor(log2(size(each) + 1))), each, widen
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """How far the spans before each one reach, and lastly how far all of them do."""
    return _prefix_scan(array_prepend(spans["end"], 0), greatest)


def _split_around_spans(characters: Column, spans: Column) -> Column:
    """The text before, between and after the runs of overlapping spans."""

    def piece(start: Column, end: Column) -> Column:
        return when(
            start <= end, array_join(F.slice(characters, start + 1, end - start), "")
        )

    return array_compact(
        zip_with(
            _running_max_end(spans),
            array_append(spans["start"], size(characters)),
            piece,
        )
    )
