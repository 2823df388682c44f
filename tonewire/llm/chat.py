"""Formatting conversations as token ids with a loss mask.

A turn has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. It is never tokenized as a whole:
roles and texts are encoded separately, with the special token ids inserted between them. As a
result, no token crosses a loss mask boundary and no text can produce a special token id. Special
token strings in a text are also escaped, which keeps the formatted string unambiguous.
"""

import re
from collections.abc import Iterable
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from tokenizers import Tokenizer, decoders, pre_tokenizers

from tonewire.llm.bpe import BytePairCodec
from tonewire.llm.buffers import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    iter_row_slices,
)
from tonewire.llm.documents import text_or_empty, with_struct_fields
from tonewire.llm.resources import broadcast_model, read_tokenizer
from tonewire.operators.joins import join_broadcast_if_small, join_skewed
from tonewire.operators.ordering import add_row_index
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.operators.sizing import measure_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
MAX_TURNS_PER_PART = 1024

_TURNS_PER_SLICE = 2048
_ID_LISTS = pa.list_(pa.int32())


class ChatTemplate:
    """Converts turns to and from token ids. The tokenizer must be lossless, as byte-level ones are.

    The turn start and end tokens are added to its vocabulary if missing. The loss mask covers the
    texts of ``trained_roles`` and, if ``train_on_end`` is set, their end tokens.
    """

    def __init__(
        self,
        tokenizer_json: str,
        trained_roles: Iterable[str] = ("assistant",),
        train_on_end: bool = False,
    ):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([TURN_START, TURN_END])
        self._codec = _select_codec(tokenizer)
        self.start_id, self.end_id = map(tokenizer.token_to_id, (TURN_START, TURN_END))
        self._trained_roles = frozenset(trained_roles)
        self._train_on_end = train_on_end

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_tokens = [token.content for token in added_tokens if token.special]
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._control = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_parts)
        )

    def escape(self, text: str) -> str:
        """Insert a backslash after each special token's first character, even if already escaped."""
        return self._control.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build (input_ids, loss_mask, text) from lists of (role, text) that contain no nulls."""
        turns = conversations.flatten()
        roles = turns.field("role").to_pylist()
        headers = [self.escape(_escape_role(role)) + "\n" for role in roles]
        texts = [self.escape(text) for text in turns.field("text").to_pylist()]

        # Encode each distinct segment once. Each turn is five indices into the segment pool.
        segments = dict.fromkeys(["\n", *headers, *texts])
        pool_index = {segment: i for i, segment in enumerate(segments, start=2)}
        special_ids = pa.array([[self.start_id], [self.end_id]], _ID_LISTS)
        pool = pa.concat_arrays([special_ids, self._encode(segments)])
        layout = [
            (0, pool_index[header], pool_index[text], 1, 2)
            for header, text in zip(headers, texts)
        ]
        turn_segments = pool.take(np.array(layout, np.int64).ravel())

        offsets = sizes_to_offsets(turn_segments.value_lengths().to_numpy())
        trained_starts = 5 * np.flatnonzero(
            [role in self._trained_roles for role in roles]
        )
        mask_deltas = np.zeros(offsets[-1], np.int8)
        mask_deltas[offsets[trained_starts + 2]] += 1
        mask_deltas[offsets[trained_starts + 3 + self._train_on_end]] -= 1

        turn_offsets = sizes_to_offsets(conversations.value_lengths().to_numpy())
        formatted_turns = [
            f"{TURN_START}{header}{text}{TURN_END}\n"
            for header, text in zip(headers, texts)
        ]
        transcripts = [
            "".join(formatted_turns[start:end])
            for start, end in zip(turn_offsets, turn_offsets[1:])
        ]
        return to_struct_array(
            input_ids=to_list_array(turn_segments.flatten(), offsets[5 * turn_offsets]),
            loss_mask=to_list_array(
                mask_deltas.cumsum() > 0, offsets[5 * turn_offsets]
            ),
            text=pa.array(transcripts, pa.string()),
        )

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode formatted token ids into a (role, text) pair per turn."""
        starts = np.flatnonzero(ids == self.start_id)
        ends = np.flatnonzero(ids == self.end_id)
        turns = (
            self.unescape(self._decode(ids[start + 1 : end]))
            for start, end in zip(starts, ends)
        )
        return [
            (_unescape_role(role), text)
            for role, text in (t.split("\n", 1) for t in turns)
        ]

    def read_trained(self, ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of ids where the loss mask is true."""
        edges = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
        return [
            self.unescape(self._decode(ids[start:end]))
            for start, end in edges.reshape(-1, 2)
        ]

    def _encode(self, segments: Iterable[str]) -> pa.ListArray:
        return self._codec.encode(pa.array(list(segments), pa.string()))

    def _decode(self, ids: np.ndarray) -> str:
        return self._codec.decode_one(ids)


class _LibraryCodec:
    """Adapts any tokenizer to the :class:`BytePairCodec` methods that a template uses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, _ID_LISTS)

    def decode_one(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _select_codec(tokenizer: Tokenizer) -> BytePairCodec | _LibraryCodec:
    """Prefer the codec that encodes each distinct word once, if it reproduces the library's ids.

    Only the standard byte-level pre-tokenizer is known to keep words from spanning whitespace.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and isinstance(tokenizer.decoder, decoders.ByteLevel)
    ):
        # BytePairCodec raises ValueError for models and options that it cannot reproduce.
        with suppress(ValueError):
            return BytePairCodec(tokenizer.to_str())
    return _LibraryCodec(tokenizer)


def load_template(
    spark: SparkSession, path: str | None = None, **options
) -> ChatTemplate:
    """Load a template from a tokenizer file, by default a byte-level one in ``$TOKENIZER_DIR``."""
    return ChatTemplate(read_tokenizer(spark, path, DEFAULT_TOKENIZER), **options)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, max_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_parts, input_ids, loss_mask, text).

    Each conversation produces one row, part 0. One with more than ``max_turns`` rows continues in
    parts 1, 2 and so on, formatted by separate tasks. Nothing is truncated, however long the text.

    Rows are sorted by ``turn``, nulls last, then by role and text; duplicates are kept. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and an empty table gives no rows.
    """
    get_template = broadcast_model(turns.sparkSession, template)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>, text string")
    def assemble(conversations: pa.Array) -> pa.Array:
        slices = iter_row_slices(
            sizes_to_offsets(conversations.value_lengths().to_numpy()), _TURNS_PER_SLICE
        )
        return pa.concat_arrays(
            [get_template().assemble(conversations[row_slice]) for row_slice in slices]
        )

    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    sort_cols = normalized.columns[1:]
    parts = _with_parts(normalized, max_turns).withColumn(
        "conv_id", col("conversation.conv_id")
    )
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    grouped = parts.groupBy("conv_id", "part", "n_parts").agg(sorted_turns)
    return with_struct_fields(grouped, assemble("turns")).drop("turns")


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only long conversations need a distributed row index."""
    long_convs = (
        turns.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    size = measure_size(long_convs)
    single_part_cols = {"part": expr("0L"), "n_parts": expr("1L")}
    if not size.rows:
        return turns.withColumns(single_part_cols)
    single_part_turns, multipart_turns = (
        join_broadcast_if_small(turns, long_convs, "conversation", how, size)
        for how in ("left_anti", "left_semi")
    )
    indexed = add_row_index(multipart_turns, turns.columns)
    n_parts = ceil(count("*") / max_turns).alias("n_parts")
    conv_stats = indexed.groupBy("conversation").agg(
        F.min("row_index").alias("first"), n_parts
    )
    part = expr(f"(row_index - first) div {max_turns}").alias("part")
    with_parts = join_skewed(indexed, conv_stats, ["conversation"]).select(
        *turns.columns, part, "n_parts"
    )
    return single_part_turns.withColumns(single_part_cols).unionByName(with_parts)


def _escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda match: "\n" if match[1] == "n" else "\\", role)


register_pickle_by_value(__name__)
