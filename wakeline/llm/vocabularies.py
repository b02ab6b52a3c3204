"""Load byte-level BPE vocabularies from Hugging Face tokenizers JSON files or tiktoken rank files."""

import base64
import json
import os
from itertools import pairwise
from pathlib import Path

from wakeline.llm.kernels.bpe import BpeVocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_vocabulary(path: str | None = None) -> BpeVocabulary:
    """Load a vocabulary from a local file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    A ``.tiktoken`` file defines no special tokens or split pattern, so the ``kernels.pretokens`` pattern is used.
    Raises ``ValueError`` for unsupported tokenizers rather than producing ids that differ from the library's.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    return (
        _load_tiktoken(path)
        if path.endswith(".tiktoken")
        else _load_tokenizer_json(path)
    )


def _load_tiktoken(path: str) -> BpeVocabulary:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = [
        _find_last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    return BpeVocabulary(tokens=ranks, merges=merges, specials={})


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Return the pair that merges into ``token``, found by applying lower-ranked merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, token_rank), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"{token!r} is not a merge of two earlier tokens")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


def _load_tokenizer_json(path: str) -> BpeVocabulary:
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = _build_byte_decoder()

    def token_to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    special_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    model = tokenizer["model"]
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BpeVocabulary(
        tokens={
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if _is_in_alphabet(token, byte_decoder)
        },
        merges=[
            (token_to_bytes(left), token_to_bytes(right)) for left, right in merges
        ],
        specials={
            content.encode(): token_id for content, token_id in special_tokens.items()
        },
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map code points to bytes. Printable non-space bytes map to themselves; the rest are numbered from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _is_in_alphabet(token: str, alphabet: dict[int, int]) -> bool:
    return all(ord(character) in alphabet for character in token)


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
