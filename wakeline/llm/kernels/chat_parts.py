"""Stream sorted turns into rendered parts, and sorted parts into digests, without buffering whole conversations."""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

from wakeline.llm.kernels.chat_grammar import ChatTemplate, Turn, unescape
from wakeline.llm.kernels.ragged import split_batches

ROWS_PER_BATCH = 64


def render_parts(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    template: ChatTemplate,
    loss_roles: Collection[str],
    part_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Render each ``section`` of each conversation, split into parts of roughly ``part_chars`` characters."""

    def iter_parts() -> Iterator[dict]:
        for (conv_id, section), rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        ):
            for part_index, turns in enumerate(
                _chunk_turns(map(itemgetter("role", "text"), rows), part_chars)
            ):
                text, parsed = template.render(turns)
                spans = [
                    (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
                ]
                yield {
                    "conv_id": conv_id,
                    "part": (section, part_index),
                    "text": text,
                    "loss_spans": spans,
                }

    return _to_record_batches(iter_parts(), schema)


def digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    """Parse each conversation's parts and compute SHA-256 digests of its turns and the text in its loss spans."""
    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        (
            {"conv_id": conv_id, **_compute_digests(parts, template)}
            for conv_id, parts in conversations
        ),
        schema,
    )


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        if (parsed := template.parse(part["text"])) is None:
            raise ValueError(
                f"Conversation {part['conv_id']} was not rendered with {template}"
            )
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(parsed)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _chunk_turns(turns: Iterable[Turn], target_chars: int) -> Iterator[list[Turn]]:
    chunk, size = [], 0
    for role, text in turns:
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append((role, text))
        size += len(role) + len(text) + 1
    yield chunk


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches, "text"):
        yield from batch.to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
