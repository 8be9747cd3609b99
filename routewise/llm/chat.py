"""Conversations as training texts, with a loss mask aligned to the tokens.

A conversation is rendered as one text,

    <|turn|>role<|text|>words of the turn<|end|>  for each turn,

and encoded once.  Where a role or text itself has `<|`, a backslash goes
between the two signs (one more where there are some already), so no text can
pass for a mark, and taking one backslash away restores it.  The marks are
single tokens, so tokens never span the border of a turn: the tokens to learn
from are found by binary search of the assistant texts' spans among the
sorted token offsets.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.tasks import map_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

FORMATTED = ("conv_id long, text string, token_ids array<int>, token_starts array<int>, "
             "token_ends array<int>, in_loss array<boolean>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<" in text else text


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans of the learned texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == LEARNED_ROLE and body:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = [turn.split(TEXT) for turn in text.replace(TURN, "").split(END)[:-1]]
    return [(unescape(role), unescape(body)) for role, body in turns]


@lru_cache(maxsize=2)
def chat_tokenizer(model_json: bytes):
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_buffer(model_json)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Render and encode conversations given as rows (conv_id, turn, role, text).

    One row per conv_id (null is one of them): the rendered text, its token
    ids, their first and end characters, and whether each is learned from.
    Turns are ordered by turn, then role, then text, nulls first; repeated
    rows are turns of their own; null roles and texts count as empty.  Other
    columns are left out.  A conversation is one training example and is
    rendered in one piece.
    """
    spark = rows.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batch):
        tokenizer = chat_tokenizer(model.value)
        for first in range(0, batch.num_rows, 200):
            part = batch.slice(first, 200)
            rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
            out = {"conv_id": part.column("conv_id"), "text": pa.array([text for text, _ in rendered], pa.string())}
            ids, starts, ends, learned = [], [], [], []
            for text, spans in rendered:
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                edges = np.searchsorted(offsets[:, 0], np.array(spans, np.int64).reshape(-1, 2))
                change = np.zeros(len(offsets) + 1, np.int64)
                np.add.at(change, edges[:, 0], 1)
                np.add.at(change, edges[:, 1], -1)
                ids.append(np.array(encoded.ids, np.int32))
                starts.append(offsets[:, 0])
                ends.append(offsets[:, 1])
                learned.append(np.cumsum(change[:-1]) > 0)
            yield out | {"token_ids": pa.array(ids, pa.list_(pa.int32())), "token_starts": pa.array(starts, pa.list_(pa.int32())),
                         "token_ends": pa.array(ends, pa.list_(pa.int32())), "in_loss": pa.array(learned, pa.list_(pa.bool_()))}

    return map_batches(whole, encode, FORMATTED)


def learned_text(text: str, starts: np.ndarray, ends: np.ndarray, in_loss: np.ndarray) -> str:
    """What the learned tokens cover, unescaped.  Tokens that share a
    character (its bytes) cover it once; each turn is unescaped by itself."""
    spans: list[list[int]] = []
    for start, end in zip(starts[in_loss].tolist(), ends[in_loss].tolist()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return "".join(unescape(text[start:end]) for start, end in spans)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    turns_sha256 covers role, newline, text, newline of each turn;
    loss_sha256 covers all text under the loss mask.
    """
    def digest(batch):
        for first in range(0, batch.num_rows, 200):
            part = batch.slice(first, 200)
            texts = part.column("text").to_pylist()
            turns = [parse(text) for text in texts]
            said = ["".join(f"{role}\n{text}\n" for role, text in own) for own in turns]
            learned = [learned_text(text, *(np.asarray(part.column(c)[i].values.to_numpy(zero_copy_only=False), t) for c, t in
                                            (("token_starts", int), ("token_ends", int), ("in_loss", bool))))
                       for i, text in enumerate(texts)]
            yield {"conv_id": part.column("conv_id"), "n_turns": pa.array([len(own) for own in turns], pa.int64()),
                   "turns_sha256": [_sha256(text) for text in said],
                   "loss_chars": pa.array([len(text) for text in learned], pa.int64()),
                   "loss_sha256": [_sha256(text) for text in learned],
                   "formatted_chars": pa.array([len(text) for text in texts], pa.int64())}

    return map_batches(formatted, digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
