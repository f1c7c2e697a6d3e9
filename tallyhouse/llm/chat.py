"""Apply a chat template to conversations, producing training text and the spans used for loss masking."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)

_CHUNK_BYTES = 1 << 20
_TURNS_PER_PART = 1024
_FORMATTED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These three delimiters and the ``reserved`` strings of other templates are special tokens. A token in a role or
    text is escaped by inserting a backslash after its first character, in addition to any already there. Nothing else
    changes, so removing one backslash restores the original. Each token must start with a punctuation character that
    does not appear past the first position of any token.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        heads = {token[:1] for token in self.control_strings}
        tails = [token[1:] for token in self.control_strings]
        if (
            not all(tails)
            or (heads | {"\\"}) & set("".join(tails))
            or any(re.match(r"[\w\\]", head) for head in heads)
        ):
            raise ValueError(
                "Control strings must begin with punctuation that none of them holds further on."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Special tokens that must be escaped in roles and texts."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in ``text``."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        patterns = (
            rf"(?<={re.escape(token[0])})\\(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )
        return F.regexp_replace(text, rf"(?=\\)(?:{'|'.join(patterns)})", "")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns with unescaped ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.text_start, 1)
            text = F.substring_index(
                F.substring_index(turn, self.text_start, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = _TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    The result has ``conv_id``, ``part``, ``formatted`` and ``loss_spans``. Spans are end-exclusive code point offsets
    and cover exactly the texts of the template's ``trained_roles``.

    A conversation produces one row if its turn numbers are below ``part_turns``. Longer ones are split into parts of
    at most that many turns, formatted by separate tasks. Concatenate them in ``part`` order to get the full text.

    A null role or text is treated as empty, and null IDs form one conversation. Rows are not deduplicated. Ties on
    turn number are broken by role and text, and null turn numbers go in a final part. Empty input produces empty
    output, and extra columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "text"
    )
    escaped_cols = [
        template.escape(F.col(name)).alias(name) for name in ("role", "text")
    ]
    parts_df = (
        turns_df.select(
            "conv_id", _part_index(part_turns).alias("stretch"), "turn", role, text
        )
        .withColumn("index", F.row_number().over(turn_window) - 1)
        .groupBy(
            "conv_id", "stretch", F.floor(F.col("index") / part_turns).alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("index", *escaped_cols))).alias(
                "turns"
            )
        )
    )

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def render(conversations: pa.Array) -> pa.Array:
        return _format_batch(conversations, template)

    result_df = parts_df.select(
        "conv_id",
        F.struct("stretch", "piece").alias("part"),
        render("turns").alias("output"),
    )
    return result_df.select("conv_id", "part", "output.*")


def find_multipart_conversations(
    turns_df: DataFrame, *, part_turns: int = _TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for conversations that :func:`format_conversations` splits into parts.

    The ``text`` column is not read.
    """
    part_index = _part_index(part_turns)
    return (
        turns_df.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            (F.min(part_index) < F.max(part_index)).alias("spread"),
        )
        .filter(F.col("spread") | (F.col("n_turns") > part_turns))
        .drop("spread")
    )


def _part_index(part_turns: int) -> Column:
    return F.floor(
        F.greatest(F.coalesce("turn", F.lit(2**63 - 1)), F.lit(0)) / part_turns
    )


def _format_batch(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Format a batch by computing offsets for each turn's five segments and copying them by column into one buffer."""
    turns = conversations.flatten()
    conv_offsets = sizes_to_offsets(conversations.value_lengths().to_numpy())
    role = turns.field("role")
    text = turns.field("text")
    start_tokens, sep_tokens, end_tokens = (
        pa.repeat(token, len(turns)) for token in template.control_strings[:3]
    )
    segments = [start_tokens, role, sep_tokens, text, end_tokens]

    byte_offsets = sizes_to_offsets(
        np.column_stack([byte_lengths(segment) for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        _scatter(segment, output, byte_offsets[index : -1 : len(segments)])
    offsets = pa.py_buffer(byte_offsets[conv_offsets * len(segments)])
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(conversations), [None, offsets, buffer]
    ).cast(pa.string())

    n_chars = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    turn_starts = sizes_to_offsets(n_chars.sum(axis=1))
    relative_starts = turn_starts[:-1] - np.repeat(
        turn_starts[conv_offsets[:-1]], np.diff(conv_offsets)
    )
    text_starts = relative_starts + n_chars[:, :3].sum(axis=1)
    loss_mask = pc.is_in(role, pa.array(template.trained_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    spans = pa.StructArray.from_arrays(
        [text_starts, text_starts + n_chars[:, 3]], ["start", "end"]
    ).filter(loss_mask)
    loss_spans = pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(loss_mask)[conv_offsets], pa.int32()), spans
    )
    return pa.StructArray.from_arrays(
        [formatted, loss_spans], ["formatted", "loss_spans"]
    )


def _scatter(values: pa.Array, output: np.ndarray, dest_offsets: np.ndarray) -> None:
    """Copy each value to its offset in ``output``, in chunks because the indices use 8x the memory of the data."""
    data, offsets = flatten_bytes(values)
    sizes = np.diff(offsets)
    for chunk in chunk_by_size(sizes, _CHUNK_BYTES):
        output[concat_ranges(dest_offsets[chunk], sizes[chunk])] = data[
            offsets[chunk.start] : offsets[chunk.stop]
        ]
