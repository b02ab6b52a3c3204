"""Predefined queries. Each runs an operator on a full table in a folder and returns a flat summary row per input."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    trim,
)

from wakeline.llm.bpe_codec import encode_texts
from wakeline.llm.decontamination import contamination
from wakeline.llm.documents import WHITESPACE
from wakeline.llm.html_text import extract_text
from wakeline.llm.license_scan import load_builtin_templates, find_licenses
from wakeline.llm.quality import assess_quality
from wakeline.llm.secret_model import generate_labelled_samples, train_secret_model
from wakeline.llm.secret_scan import PATTERN_KINDS, find_secrets
from wakeline.llm.simhash import find_near_duplicate_groups
from wakeline.llm.substring_dedup import remove_repeated_passages
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.vocabularies import load_vocabulary


def read_input(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return a query's reference DuckDB SQL. Only available for queries with a file in the ``sql`` directory."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_input(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans in each document, with counts and a digest of the pattern-based ones."""
    docs = read_input(spark, folder)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        docs, train_secret_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with benchmark text, with a count and digest of the matching items."""
    return contamination(
        read_input(spark, folder), read_input(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE}]+", " "))
    deduplicated = remove_repeated_passages(read_input(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    return count_tokens(read_input(spark, folder), load_vocabulary())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the matches as JSON."""
    return find_licenses(
        read_input(spark, folder), load_builtin_templates(spark)
    ).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        to_json("matches").alias("matches"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its perplexity under a model trained on all documents, and whether it is kept."""
    return assess_quality(read_input(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token IDs and of the text decoded from them."""
    return encode_texts(
        read_input(spark, folder), load_vocabulary(), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_array(col("token_ids")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's visible text and its length."""
    pages = read_input(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def _hash_array(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)
