r"""Vectorized byte-level pre-tokenization: find the split points applied before BPE merges for a block of texts.

Splits follow the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.kernels.ragged import mark_run_starts

# A sample letter, digit and symbol. A character's class is the index of the sample it forms a single pre-token with.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
_CONTRACTION_RE = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def mark_pretoken_starts(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a pre-token. Each special token is its own pre-token."""
    raw = np.frombuffer(data, np.uint8)
    char_classes = _classify_chars(data)
    special_spans = list(_find_special_tokens(data, offsets, special_tokens))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
    is_start = np.append(mark_run_starts(char_classes), True) | is_boundary

    # Split off the last whitespace character before other text. If it is a plain space, attach it to that text.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace[raw[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := raw[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    for start, end in map(re.Match.span, _CONTRACTION_RE.finditer(data)):
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return is_start[:-1]


def _find_special_tokens(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            yield from map(re.Match.span, pattern.finditer(data, start, end))


def _classify_chars(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to.

    Each distinct character is classified by the tokenizers library, since Unicode tables differ between libraries.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        return next(
            (
                idx
                for idx, sample in enumerate(_CHAR_CLASS_SAMPLES)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            ),
            _WHITESPACE_CLASS,
        )

    raw = np.frombuffer(data, np.uint8)
    char_classes = np.frombuffer(
        data.translate(bytes(map(classify, range(128))) + bytes(128)), np.uint8
    ).copy()
    non_ascii_idx = np.flatnonzero(raw > 127)
    code_points = np.frombuffer(
        raw[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_idx = np.cumsum(raw[non_ascii_idx] >> 6 == 0b11) - 1
    char_classes[non_ascii_idx] = np.fromiter(
        map(classify, unique_code_points.tolist()), np.uint8
    )[inverse[char_idx]]
    return char_classes
