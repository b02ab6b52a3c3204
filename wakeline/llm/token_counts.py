"""Exact token counts using vectorized BPE merges, in a single pass with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from wakeline.llm.documents import map_blocks, select_texts
from wakeline.llm.kernels.bpe import BpeVocabulary


def count_tokens(
    docs: DataFrame, vocabulary: BpeVocabulary, limit: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Each block's distinct pre-tokens are stored in one ragged array. In each round, every pre-token merges its
    lowest-ranked pair, and the final symbols are counted. A special token in the text counts as one; none are added.
    Null and empty texts have zero bytes and zero tokens.
    """
    with_byte_counts = select_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    with_token_counts = map_blocks(
        with_byte_counts,
        "text",
        lambda block: [vocabulary.count(block)],
        "n_tokens bigint",
    )
    return with_token_counts.withColumn("over_limit", col("n_tokens") > limit)
