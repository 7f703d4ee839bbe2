"""Tokenize conversations into training sequences with loss masks.

Spark sorts the turns, and tasks stream them into sequences. Each turn is encoded separately and
wrapped in special token IDs (see ``chat_template``), so the mask is computed without searching the
rendered string. A task holds at most one sequence of a conversation at a time.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from georec.llm.buffers import SLICE_BYTES, find_true_runs, split_batches
from georec.llm.chat_template import BOS_TOKEN, ChatCodec, read_vocabulary, unescape
from georec.llm.columns import text_or_empty

KEY_FIELDS = [("conv_id", pa.int64()), ("section", pa.int64()), ("part", pa.int32())]
SEQUENCE_SCHEMA = pa.schema(
    [
        *KEY_FIELDS,
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("text", pa.string()),
    ]
)
TRANSCRIPT_SCHEMA = pa.schema(
    [
        *KEY_FIELDS,
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)

Item = TypeVar("Item")
RowConverter = Callable[[Iterator[dict]], Iterator[tuple[int, tuple]]]


def format_conversations(
    turns: DataFrame,
    vocab_path: str | None = None,
    learn_to_stop: bool = True,
    section_turns: int = 1024,
    max_tokens: int = 2**20,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``input_ids``, ``loss_mask`` and ``text``.

    The loss mask covers assistant messages and, if ``learn_to_stop`` is set, their end-of-turn
    tokens. ``vocab_path`` is the path to a byte-level BPE rank file; see ``read_vocabulary``.

    A conversation normally produces one row. Very long ones span multiple rows, ordered by
    ``section`` (nulls last) and ``part``. Each range of ``section_turns`` turn numbers is processed
    independently, and a new part starts at the next turn boundary once the current one reaches
    ``max_tokens``. Nothing is truncated.

    Turns are ordered by turn number, then by role and text; null turn numbers go last, in a
    separate section. Null roles and texts are treated as empty, duplicate rows become repeated
    turns, and all rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocab_path)
    )

    def build_sequences(rows: Iterator[dict]) -> Iterator[tuple[int, tuple]]:
        codec = ChatCodec(broadcast_ranks.value)
        for key, section_rows in groupby(rows, itemgetter("conv_id", "section")):
            encoded = (
                codec.encode_turn(row["role"], row["text"]) for row in section_rows
            )
            for part, chunk in enumerate(
                _chunk_by_size(((len(ids), ids) for ids in encoded), max_tokens)
            ):
                ids = np.array(
                    [codec.reserved[BOS_TOKEN], *chain.from_iterable(chunk)], np.int32
                )
                mask = codec.loss_mask(ids, learn_to_stop)
                yield ids.nbytes, (*key, part, ids, mask, codec.render(ids))

    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.floor(F.col("turn") / section_turns).alias("section"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return _map_rows(sorted_turns, build_sequences, SEQUENCE_SCHEMA)


def decode_sequences(sequences: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Decode each sequence into ``turns`` and the unescaped ``loss_text`` its loss mask selects."""
    broadcast_ranks = sequences.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocab_path)
    )

    def decode_rows(rows: Iterator[dict]) -> Iterator[tuple[int, tuple]]:
        codec = ChatCodec(broadcast_ranks.value)
        for row in rows:
            ids = np.array(row["input_ids"])
            loss_spans = zip(
                *find_true_runs(np.array(row["loss_mask"]), [0]), strict=True
            )
            loss_text = "".join(
                unescape(codec.render(ids[start:end])) for start, end in loss_spans
            )
            key = (row[name] for name, _ in KEY_FIELDS)
            yield ids.nbytes, (
                *key,
                codec.decode_turns(ids),
                loss_text,
                len(row["text"]),
            )

    return _map_rows(sequences, decode_rows, TRANSCRIPT_SCHEMA)


def conversation_digests(transcripts: DataFrame) -> DataFrame:
    """Aggregate ``decode_sequences`` output per conversation, for auditing a formatted dataset.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes all text selected by the loss mask. Partial digests cannot be merged, so
    each conversation is streamed through a single task.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple[int, tuple]]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                turns_hash.update(part["text"].encode())
                loss_hash.update(part["loss_text"].encode())
                n_turns += part["turns"]
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield turns_hash.block_size, row

    serialized_turns = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    sorted_parts = (
        transcripts.withColumns(
            {"text": F.array_join(serialized_turns, ""), "turns": F.size("turns")}
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("section").asc_nulls_last(), "part")
    )
    return _map_rows(sorted_parts, compute_digests, DIGEST_SCHEMA)


def _map_rows(df: DataFrame, convert: RowConverter, schema: pa.Schema) -> DataFrame:
    """Stream each partition's rows through ``convert``, which yields ``(byte_size, row)`` pairs."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for chunk in _chunk_by_size(convert(rows), SLICE_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)], schema
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _chunk_by_size(
    sized_items: Iterable[tuple[int, Item]], limit: int
) -> Iterator[list[Item]]:
    """Group items into chunks, emitting each as soon as its total size reaches ``limit``."""
    chunk, total = [], 0
    for size, item in sized_items:
        chunk.append(item)
        total += size
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk
