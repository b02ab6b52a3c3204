"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from wakeline.llm.bpe_codec import encode_texts
from wakeline.llm.decontamination import remove_contaminated
from wakeline.llm.quality import remove_low_quality
from wakeline.llm.queries import read_input
from wakeline.llm.secret_model import generate_labelled_samples, train_secret_model
from wakeline.llm.secret_scan import redact_secrets
from wakeline.llm.simhash import remove_near_duplicates
from wakeline.llm.vocabularies import load_vocabulary
from wakeline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outside their language's perplexity range."""
    return remove_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more. Null and empty texts are kept."""
    return remove_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked_df = redact_secrets(
        docs, train_secret_model(generate_labelled_samples(docs))
    )
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, decoded ``text`` and ``n_tokens`` per row. Null text is treated as empty."""
    encoded_df = encode_texts(docs, load_vocabulary(), decoded=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
