"""Shared helpers for sanitizing text, building document keys, and applying kernels to blocks of documents."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wakeline.functions.logic import is_true
from wakeline.llm.kernels.ragged import replace_column
from wakeline.sources.scratch import materialize

DOC_KEY_SCHEMA = "doc struct<id: bigint, digest: bigint>"
WHITESPACE = r"\x20\x09-\x0D"

# Each Bloom filter slot is a 16-byte row, so the broadcast is at most 32 MiB.
FINDINGS_PER_SLOT = 4
MAX_FILTER_SLOTS = 1 << 21


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build ``doc``, a non-null join key that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("digest")
    ).alias("doc")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and the sanitized ``text``."""
    return docs.select(document_key(), sanitize_text().alias("text"))


def join_findings(
    docs: DataFrame, findings: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join documents to ``findings``, which must have at most one row per ``doc``.

    A Bloom filter limits the shuffle to documents that may have findings. Its size is capped, and exceeding its
    capacity only increases the false positive rate.
    """
    findings = materialize(findings)
    num_slots = min(1 + findings.count() // FINDINGS_PER_SLOT, MAX_FILTER_SLOTS)
    slot = pmod(xxhash64("doc"), lit(num_slots)).alias("slot")
    bitmask = expr("shiftleft(1L, hash(doc, 1)) | shiftleft(1L, hash(doc, 2))")
    bloom_filter = broadcast(findings.groupBy(slot).agg(bit_or(bitmask).alias("bits")))
    probed = docs.select("*", slot).join(bloom_filter, "slot", "left")
    is_candidate = is_true(col("bits").bitwiseAND(bitmask) == bitmask)
    joined = (
        probed.filter(is_candidate)
        .select(docs.columns)
        .join(findings.hint("merge"), "doc", how)
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(probed.filter(~is_candidate).select(docs.columns), True)
    )


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` on ``doc``, nesting the document columns in a ``row`` struct to avoid name collisions."""
    return join_findings(
        docs.select(struct("*").alias("row"), document_key()), findings, "left"
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def map_blocks(
    df: DataFrame, column: str, kernel: Callable[[pa.Array], Sequence], fields: str
) -> DataFrame:
    """Replace a non-null column with the ``fields`` computed by ``kernel``, in blocks of a few megabytes."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(fields)])
    # mapInArrow misparses column names containing dots. Renaming is safe because it binds its output by position.
    renamed = df.toDF(
        *(name if name == column else f"_{idx}" for idx, name in enumerate(df.columns))
    )
    return renamed.mapInArrow(
        partial(replace_column, column=column, kernel=kernel), schema
    )
