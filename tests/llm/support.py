"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = Sequence[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ter san ul be ro fin da ves op".split()
VOCABULARY = [
    first + second + third
    for first in ["", *SYLLABLES]
    for second in SYLLABLES
    for third in SYLLABLES
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = "row doc key spans rows shard run kept n_words fingerprint perplexity token_ids seed a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies to mimic natural language."""
    return " ".join(random.Random(seed).choices(VOCABULARY, ZIPF_WEIGHTS, k=num_words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (905, "Ünï ÇÖDE 😀 日本語\u00a0no\u2003break \x1c\x85 nul\0byte"),
    (906, generate_text(906, 70)),
    (906, generate_text(906, 70)),
    (906, generate_text(907, 70)),
    (None, generate_text(906, 70)),
    (None, generate_text(908, 70)),
    (None, None),
    (-(2**63), generate_text(909, 60)),
    (2**63 - 1, generate_text(909, 60)),
    (910, generate_text(910, 40_000)),
]


def make_documents_table(rows: Rows) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text)`` pairs."""
    schema = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    records = [
        {"doc_id": doc_id, "text": text, "lang": "xx", "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(schema))


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition documents DataFrame, with extra columns to test for name collisions."""
    extra_columns = (lit(name).alias(name) for name in CLASHING_NAMES)
    return (
        spark.createDataFrame(make_documents_table(rows))
        .select("*", *extra_columns)
        .repartition(3)
    )


def write_input_tables(folder: Path, rows: Rows, benchmark_rows: Rows = ()) -> str:
    """Write the ``documents`` and ``benchmark`` Parquet tables to ``folder`` and return its path."""
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    benchmark = (
        make_documents_table(benchmark_rows)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def read_document_rows(folder: str) -> Rows:
    """Read ``(doc_id, text)`` pairs from the ``documents`` table in ``folder``."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return sha256(text.encode()).hexdigest()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
