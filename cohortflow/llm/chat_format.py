"""Format conversations for training, with a loss mask that fits exactly.

A conversation is rendered as one text: every turn is ``<|turn|>`` role
``<|text|>`` text ``<|end|>``. Anything in a role or text that could be read
as a marker gets a backslash after its ``<``, which reading takes out again,
so the rendered text holds the conversation without loss. The whole text is
encoded once, the markers as ids of their own, and each token knows the
characters it covers. The loss falls on the tokens inside assistant texts;
they are found by binary search between the sorted token and turn spans.

Defined results: a null role or text is empty; turns come in order of
``turn``, nulls first, ties by role and text; repeated rows are repeated
turns; rows without a conversation id form one conversation; an empty table
gives no rows. Other columns of the input are not carried over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.subwords import vocabulary_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class Formatted(NamedTuple):
    """``ids`` with the span of characters of each (``starts``, ``ends``) and
    whether the loss counts it (``mask``)."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    mask: np.ndarray


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, np.ndarray]:
    """The text of a conversation and the spans of the learned turns' texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The conversation that ``render`` was given."""
    turns = text.split(TURN)[1:]
    return [tuple(unescaped(part) for part in turn.removesuffix(END).split(TEXT)) for turn in turns]


def chat_tokenizer(path: str):
    """The vocabulary with the markers added as tokens of their own."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False, special=True) for marker in (TURN, TEXT, END)])
    return tokenizer


def masked(text: str, spans: np.ndarray, encoding) -> Formatted:
    """Token spans against turn spans: a token counts if it lies in the last
    turn that begins at or before it."""
    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
    starts, ends = offsets[:, 0], offsets[:, 1]
    turn = np.searchsorted(spans[:, 0], starts, side="right") - 1
    mask = (turn >= 0) & (ends <= spans[turn, 1]) if len(spans) else np.zeros(len(starts), bool)
    return Formatted(text, np.array(encoding.ids, np.int32), starts, ends, mask)


def learned_text(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, once and in order, as it was before escaping.
    Several tokens may cover one character; markers part the turns."""
    own = np.flatnonzero(mask)
    if not len(own):
        return ""
    apart = np.flatnonzero(starts[own][1:] > ends[own][:-1]) + 1
    runs = zip(own[np.append(0, apart)], own[np.append(apart - 1, len(own) - 1)], strict=True)
    return "".join(unescaped(text[starts[a] : ends[b]]) for a, b in runs)


def format_conversations(rows: DataFrame, vocabulary: str | None = None, learned: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text):
    ``conv_id``, ``formatted`` text, and per token ``ids``, ``starts`` and
    ``ends`` (characters) and ``loss_mask``."""
    path = vocabulary or vocabulary_file()
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns")
    conversations = rows.groupBy("conv_id").agg(turns).select("conv_id", "turns.role", "turns.text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(path)
        for whole in batches:
            for low in range(0, whole.num_rows, 64):
                batch = whole.slice(low, 64)
                pairs = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
                rendered = [render(list(zip(roles, texts, strict=True)), learned) for roles, texts in pairs]
                encodings = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                done = [masked(text, spans, encoding) for (text, spans), encoding in zip(rendered, encodings, strict=True)]
                first = np.cumsum([0, *(len(d.ids) for d in done)]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(first, np.concatenate([getattr(d, name) for d in done]).astype(kind)) for name, kind in (("ids", np.int32), ("starts", np.int32), ("ends", np.int32))]
                mask = pa.ListArray.from_arrays(first, pa.array(np.concatenate([d.mask for d in done])))
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([d.text for d in done]), *columns, mask], ["conv_id", "formatted", "ids", "starts", "ends", "loss_mask"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(formatted, f"conv_id {kind}, formatted string, ids array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` holds, read back from it:
    per conversation its turns and the text under the loss mask, as digests."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for text, starts, ends, mask in zip(*(batch.column(c) for c in ("formatted", "starts", "ends", "loss_mask")), strict=True):
                whole = text.as_py()
                turns = read_turns(whole)
                flags = mask.values.to_numpy(zero_copy_only=False).astype(bool)
                loss = learned_text(whole, starts.values.to_numpy(), ends.values.to_numpy(), flags)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(whole)))
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digested, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
