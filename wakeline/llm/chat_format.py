"""Render conversations as training text with a loss mask, validated by round-trip parsing."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.llm.documents import sanitize_text
from wakeline.llm.kernels.chat_grammar import ChatTemplate
from wakeline.llm.kernels.chat_parts import digest_parts, render_parts
from wakeline.operators.core.joins import lookup_join
from wakeline.sources.scratch import materialize

TURNS_PER_SECTION = 1024
PART_CHARS = 1 << 20


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the rendered ``text`` and its ``loss_spans``.
    Each text is parsed back and compared with its turns, and content that conflicts with the template is escaped
    until they match. The spans cover the texts of ``loss_roles`` as zero-based, end-exclusive code point offsets.

    A conversation usually produces one row. It is split across tasks every ``TURNS_PER_SECTION`` turn numbers, and
    across rows on reaching ``PART_CHARS``. Turns are never split; concatenate in ``part`` order to get the full text.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are preserved. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    sorted_turns = (
        turns.select(
            "conv_id",
            _section_id(),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    kernel = partial(
        render_parts,
        template=template,
        loss_roles=frozenset(loss_roles),
        part_chars=PART_CHARS,
    )
    fields = "part struct<section: bigint, number: int>, text string, loss_spans array<struct<start: int, end: int>>"
    return _stream(sorted_turns, kernel, fields)


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``format_conversations`` output into counts and checksums per ``conv_id``, for comparison with the source.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns. ``loss_sha256`` hashes
    the ``loss_chars`` unescaped characters in the loss mask. ``formatted_chars`` is the length of the rendered text.
    Hashing is sequential, so all parts of a conversation stream through one task in small batches.
    """
    return _digest_conversations(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        template,
    )


def round_trip(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Return the same result as ``format_conversations`` then ``parse_conversations``, with about half the shuffle.

    Conversations within the first ``TURNS_PER_SECTION`` turn numbers are rendered and parsed in the same task.
    """
    # Wrap the id in a struct to get a null-safe join key.
    keyed_turns = turns.select(
        "conv_id", "turn", "role", "text", struct("conv_id").alias("key")
    )
    long_conv_keys = materialize(
        keyed_turns.where(_section_id() != 0).select("key").distinct()
    )
    short_convs, long_convs = (
        format_conversations(
            lookup_join(keyed_turns, long_conv_keys, ["key"], how), template
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_conversations(short_convs, template).unionByName(
        parse_conversations(long_convs, template)
    )


def _section_id() -> Column:
    return coalesce(expr(f"turn DIV {TURNS_PER_SECTION}"), lit(2**63 - 1)).alias(
        "section"
    )


def _digest_conversations(sorted_parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse and hash conversations. Each one's parts must be contiguous and in order within a single partition."""
    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return _stream(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        partial(digest_parts, template=template),
        fields,
    )


def _stream(rows: DataFrame, kernel: Callable, fields: str) -> DataFrame:
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields)])
    return rows.mapInArrow(partial(kernel, schema=to_arrow_schema(schema)), schema)
