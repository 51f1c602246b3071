"""Format conversations for training, with a loss mask over the assistant's tokens.

A conversation is rendered whole, then encoded once. The encoder reports each
token's place in the rendered text, and a binary search over the sorted spans
of the assistant's texts says which tokens count for the loss. The template's
markers are tokens of their own, so no token reaches across a span's border.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType
from tokenizers import AddedToken, Tokenizer

from chunkwise.functions import names

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
LOSS_ROLES = ("assistant",)
_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without ``<|``, so that no marker can occur in it; :func:`unescape` undoes it."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], loss_roles: Sequence[str]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the sorted spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role in loss_roles and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(starts: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their first characters, lie in one of the sorted spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    begins, ends = np.array(spans).T
    at = np.searchsorted(begins, starts, side="right") - 1
    return (at >= 0) & (starts < ends[at])


def chat_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the template's markers as tokens; its own control strings are plain text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(m, normalized=False, special=False) for m in MARKERS])
    return tokenizer


def _format(definition: str, loss_roles: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, columns = batch.slice(at, 256), [[], [], [], [], []]
                for turns in part.column(1).to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in turns], loss_roles)
                    encoded = tokenizer.encode(text, add_special_tokens=False)
                    offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                    row = text, encoded.ids, offsets[:, 0], offsets[:, 1], loss_mask(offsets[:, 0], spans)
                    for column, value in zip(columns, row):
                        column.append(value)
                kinds = pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())
                arrays = [part.column(0), *map(pa.array, columns, kinds)]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=[batch.schema.names[0], "formatted", "ids", "starts", "ends", "loss"])

    return run


def format_conversations(
    turns: DataFrame, tokenizer: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """One row per conversation: ``formatted`` text, token ``ids``, ``starts``, ``ends`` and ``loss``.

    ``tokenizer`` is the path of a tokenizer's JSON file on the machine that
    starts the job. Turns are ordered by number (null first), equal numbers by
    role and text; repeated rows are repeated turns. Null roles and texts count
    as empty; rows without a conversation id form one conversation. A
    conversation must fit into a task, as it is encoded whole. An empty table
    gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    role, text = (F.coalesce(names.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(names.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    whole = turns.groupBy(names.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = whole.drop("turns").schema.add("formatted", "string")
    for column in ("ids", "starts", "ends"):
        schema = schema.add(column, ArrayType(IntegerType()))
    return whole.mapInArrow(_format(definition, tuple(loss_roles)), schema.add("loss", ArrayType(BooleanType())))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    pieces = (p.split(TEXT) for p in formatted.removesuffix(END).split(END)) if formatted else ()
    return [(unescape(role.removeprefix(TURN)), unescape(text)) for role, text in pieces]


def read_loss_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the mask, one for each unbroken run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss, [0]])))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, *tokens in zip(*(batch.column(i) for i in range(1, 5))):
            starts, ends, loss = (np.asarray(t.values.to_numpy(zero_copy_only=False)) for t in tokens)
            turns = read_turns(text := text.as_py())
            learned = "".join(read_loss_texts(text, starts, ends, loss.astype(np.int8)))
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows)) or [()] * 5
        kinds = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, kinds)],
            names=[batch.schema.names[0], "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and report, read back from the result, what each holds.

    The tokenizer's folder defaults to the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    formatted = format_conversations(turns, path).select("conv_id", "formatted", "starts", "ends", "loss")
    return formatted.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
