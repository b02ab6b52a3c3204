"""Encode text to BPE token ids and decode it back.

Long texts are recursively halved into short leaves, ignoring word boundaries, so that any task can encode a leaf.
The leaves are then merged as a tree, re-encoding a growing window around each boundary until both sides agree.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, expr, octet_length

from wakeline.llm.documents import DOC_KEY_SCHEMA, select_keyed_texts, map_blocks
from wakeline.llm.kernels import bpe_tree
from wakeline.llm.kernels.bpe import BpeVocabulary
from wakeline.llm.kernels.ragged import to_list_array


def encode_texts(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    leaf_bytes: int = 32_768,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the tokenizers library for any ``leaf_bytes``.

    Texts that fit in one leaf are encoded without a shuffle. Special token strings encode to a single token, and no
    special tokens are added. Null and empty texts have no tokens. Set ``decoded`` to also return the ``text`` that
    ``decode_tokens`` would produce, without sending the ids to a second Python worker.
    """
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    fields = "token_ids array<int>, text string" if decoded else "token_ids array<int>"

    def build_outputs(token_ids: pa.Array) -> list[pa.Array]:
        return (
            [token_ids, *bpe_tree.decode(token_ids, vocabulary)]
            if decoded
            else [token_ids]
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        columns = zip(
            ("token_ids", "text"),
            build_outputs(bpe_tree.concatenate_leaves(leaves, vocabulary)),
        )
        return pa.table(
            {"doc": leaves["doc"][:1], "rows": leaves["rows"][:1], **dict(columns)}
        )

    texts = select_keyed_texts(docs)
    is_leaf = octet_length("text") <= leaf_bytes
    short_docs = map_blocks(
        texts.filter(is_leaf),
        "text",
        lambda block: build_outputs(to_list_array(*vocabulary.encode(block))),
        fields,
    )
    long_docs = (
        _encode_leaves(texts.filter(~is_leaf), vocabulary, leaf_bytes)
        .groupBy("doc")
        .applyInArrow(merge_leaves, f"{DOC_KEY_SCHEMA}, rows bigint, {fields}")
        .withColumn("rows", expr("explode(sequence(1, rows))"))
    )
    return (
        short_docs.unionByName(long_docs.drop("rows"))
        .select(col("doc.id").alias("doc_id"), "*")
        .drop("doc")
    )


def decode_tokens(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, overwriting any existing ``text`` column.

    Special tokens decode to their strings. Null arrays, null ids and unknown ids produce no text, and truncated
    characters decode to U+FFFD.
    """
    token_ids = coalesce(col("token_ids").try_cast("array<int>"), array())
    normalized = encoded.drop("text").withColumn("token_ids", token_ids)
    return map_blocks(
        normalized,
        "token_ids",
        partial(bpe_tree.decode, vocabulary=vocabulary),
        "text string",
    )


def _encode_leaves(
    texts: DataFrame, vocabulary: BpeVocabulary, leaf_bytes: int
) -> DataFrame:
    split_into_leaves = partial(
        bpe_tree.halve, vocabulary=vocabulary, leaf_bytes=leaf_bytes
    )
    leaves = texts.mapInArrow(
        split_into_leaves, f"{DOC_KEY_SCHEMA}, start bigint, data binary, bitmap binary"
    )
    # This shuffle distributes each text's leaves across tasks and deduplicates the leaves of duplicate rows.
    unique_leaves = leaves.groupBy(*leaves.columns).agg(count("*").alias("rows"))
    return unique_leaves.mapInArrow(
        partial(bpe_tree.encode_leaves, vocabulary=vocabulary),
        f"{DOC_KEY_SCHEMA}, start bigint, rows bigint, ids array<int>, opens array<boolean>",
    )
