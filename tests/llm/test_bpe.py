"""Tests for BPE token counts, encoding and decoding, using the tokenizers library as the reference."""

import base64
import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    sha256_hex,
    make_documents_df,
    read_document_rows,
    write_input_tables,
)
from wakeline.llm import queries
from wakeline.llm.bpe_codec import decode_tokens, encode_texts
from wakeline.llm.kernels.bpe import BpeVocabulary
from wakeline.llm.kernels.ragged import to_list_array
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.vocabularies import DEFAULT_TOKENIZER, load_vocabulary

FRAGMENTS = [
    *"'' \n\t\r\x1c\x85\xa0\u2003stmdaé日😀1½!-_\0",
    "re",
    "ve",
    "ll",
    "'S",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]


def random_string(seed: int, alphabet: list[str] | str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


LONG_PRETOKEN_TEXTS = [
    "a" * 5_001,
    "=" * 3_333,
    " " * 700 + "x",
    "ab" * 900,
    "日本" * 400,
    random_string(1, string.ascii_lowercase, 4_000),
]
ADVERSARIAL_ROWS = list(
    enumerate(
        [
            *LONG_PRETOKEN_TEXTS,
            *(random_string(seed, FRAGMENTS, 40) for seed in range(40)),
        ]
    )
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference(vocabulary, library, texts):
    assert to_list_array(*vocabulary.encode(pa.array(texts))).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_token_count_and_round_trip_queries_match_reference(
    spark, library, sample, tmp_path
):
    long_rows = [
        (800, random_string(2, string.ascii_letters, 150_000)),
        (801, "7" * 100_000),
        (801, "7" * 100_000),
    ]
    rows = [
        *read_document_rows(sample),
        *ADVERSARIAL_ROWS,
        *EDGE_CASE_ROWS,
        *long_rows,
        (802, " the" * 1024),
        (803, " the" * 1025),
    ]
    folder = write_input_tables(tmp_path, rows)
    encoded = [
        (doc_id, text or "", reference_token_ids(library, text))
        for doc_id, text in rows
    ]
    assert to_multiset(queries.token_counts(spark, folder)) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in encoded
    )
    assert to_multiset(queries.token_round_trip(spark, folder)) == to_multiset(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    )


@pytest.mark.parametrize("leaf_bytes", [3, 50, 999])
def test_encoding_is_independent_of_leaf_size(spark, vocabulary, library, leaf_bytes):
    rows = [*ADVERSARIAL_ROWS, *EDGE_CASE_ROWS[:-1]]
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert to_multiset(
        encode_texts(make_documents_df(spark, rows), vocabulary, leaf_bytes)
    ) == to_multiset(expected)


def test_boundary_window_expands_to_cover_cascading_merges(spark):
    letters = [letter.encode() for letter in string.ascii_lowercase]
    reversed_merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in reversed_merges
    ]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    docs = make_documents_df(spark, [(1, string.ascii_lowercase)])
    encoded_df = encode_texts(
        docs, BpeVocabulary(token_to_id, reversed_merges, {}), leaf_bytes=13
    )
    assert encoded_df.first().token_ids == [
        token_to_id[left + right] for left, right in reversed_merges[::-2]
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(6)
    id_sequences = [
        [rng.randrange(limit) for _ in range(20)]
        for limit in (256, 60_000)
        for _ in range(50)
    ] + [[50_256], []]
    invalid_rows = [(-1, None), (-2, [None, -5, 64])]
    tokens_df = spark.createDataFrame(
        [*enumerate(id_sequences), *invalid_rows], "n long, token_ids array<long>"
    )
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_sequences)
    ]
    assert to_multiset(
        decode_tokens(tokens_df.selectExpr("*", "1 AS text"), vocabulary)
    ) == to_multiset([*expected, (-1, ""), (-2, "a")])


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).count() == 0
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
    assert to_multiset(
        count_tokens(make_documents_df(spark, [(None, None)]), vocabulary)
    ) == to_multiset([(None, 0, 0, False)])


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_rank_file_encoding_matches_tiktoken(sample, name):
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        text or ""
        for _, text in (*read_document_rows(sample), *ADVERSARIAL_ROWS, *EDGE_CASE_ROWS)
    ]
    actual = to_list_array(*load_vocabulary(str(path)).encode(pa.array(texts)))
    assert actual.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
