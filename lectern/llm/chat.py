"""Conversations as training text, assembled column by column.

A turn is written as ``### role: text</turn>`` and a line break. A backslash goes before
every marker and backslash that a text holds itself, so the original can be read back. For
each batch of turns the lengths of all headers, texts and endings are summed up to their
places in the output, and numpy copies the bytes there, into one Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lectern.llm.words import text_buffers

END = b"</turn>\n"
ESCAPED = r"(\\|###|</turn>)"
TURN = re.compile(rb"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)
OUTPUT = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_lengths array<long>"


def unescape(text: bytes) -> bytes:
    return re.sub(rb"\\(\\|###|</turn>|:)", rb"\1", text)


def read_turns(formatted: bytes) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(role).decode(), unescape(text).decode()) for role, text in TURN.findall(formatted)]


def _copy(out: np.ndarray, places: np.ndarray, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy the pieces of ``source`` to their places in ``out``, all at once."""
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places, lengths) + within] = source[np.repeat(starts, lengths) + within]


def assemble(turns: pa.Table, target: str) -> pa.RecordBatch:
    """One row for each conversation of ``turns`` (conv_id, role, text), which are in order."""
    conv = turns["conv_id"].combine_chunks()
    roles = pc.fill_null(turns["role"], "").combine_chunks().dictionary_encode()
    names = pc.replace_substring_regex(roles.dictionary, r"(\\|###|</turn>|:)", r"\\\1")
    heads, head_at = text_buffers(pc.binary_join_element_wise("### ", names, ": ", ""))
    texts, text_at = text_buffers(pc.replace_substring_regex(pc.fill_null(turns["text"], "").combine_chunks(), ESCAPED, r"\\\1"))
    role = roles.indices.to_numpy(zero_copy_only=False)
    head_length, text_length = np.diff(head_at)[role], np.diff(text_at)
    ends = np.cumsum(head_length + text_length + len(END))
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty(ends[-1], dtype=np.uint8)
    _copy(out, starts, heads, head_at[:-1][role], head_length)
    _copy(out, starts + head_length, texts, text_at[:-1], text_length)
    _copy(out, ends - len(END), np.frombuffer(END, np.uint8), np.zeros(len(ends), np.int64), np.full(len(ends), len(END)))

    first = np.flatnonzero(np.concatenate([[True], _differ(conv)]))
    bounds = np.concatenate([starts[first], ends[-1:]])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    learned = pc.equal(turns["role"], target).fill_null(False).combine_chunks().to_numpy(zero_copy_only=False)
    owner = np.searchsorted(first, np.arange(len(conv)), side="right") - 1
    list_at = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[learned], minlength=len(first)))]).astype(np.int32))
    loss_starts = (starts + head_length - bounds[owner])[learned]
    return pa.record_batch({
        "conv_id": conv.take(pa.array(first)), "n_turns": pa.array(np.diff(np.append(first, len(conv)))),
        "formatted": formatted.cast(pa.string()),
        "loss_starts": pa.ListArray.from_arrays(list_at, pa.array(loss_starts, pa.int64())),
        "loss_lengths": pa.ListArray.from_arrays(list_at, pa.array(text_length[learned], pa.int64()))})


def _differ(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first differs from the one before (null equals null)."""
    filled, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    return (filled[1:] != filled[:-1]) | (null[1:] != null[:-1])


def _format(target: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_turns = None  # of the last conversation, which may go on in the next batch
        for batch in batches:
            turns = pa.Table.from_batches([batch])
            if open_turns is not None:
                turns = pa.concat_tables([open_turns, turns])
            if not turns.num_rows:
                continue
            changes = np.flatnonzero(_differ(turns["conv_id"].combine_chunks()))
            last = int(changes[-1]) + 1 if len(changes) else 0
            if last:
                yield assemble(turns.slice(0, last), target)
            open_turns = turns.slice(last)
        if open_turns is not None:
            yield assemble(open_turns, target)
    return run


def format_conversations(turns: DataFrame, target: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), rows taken by turn.

    ``formatted`` is the text; ``loss_starts`` and ``loss_lengths`` are the byte spans to
    learn from, the texts of the ``target`` role. Null roles and texts count as empty; equal
    turns are taken by role, then text; repeated rows are repeated turns; rows without a
    conv_id make one conversation. Other columns are ignored.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(_format(target), OUTPUT)
