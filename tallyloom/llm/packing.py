"""Pack documents into training sequences using best-fit decreasing bin packing.

A document longer than the window is first split into full windows and a remainder; no other document
is split. Pieces are then placed, longest first, into the open window with the least free space that fits them.
Documents are hash-partitioned by id into size-bounded pools that are packed independently. A full pool fills
about a thousand windows, so the extra padding is negligible, and the texts are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.documents import select_id_and_valid_text, split_text_batches
from tallyloom.llm.tokens import TOKEN_TYPE, Vocabulary
from tallyloom.llm.words import concat_ranges
from tallyloom.session import get_shuffle_partitions

_SEQUENCES_PER_POOL = 1 << 32
_MAX_POOLS_PER_TASK = 64
_SEPARATE_COPIES = 4
_PIECES_DDL = """
    id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


class OpenWindows:
    """Partially filled windows, indexed by free space in a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, window: int, free_space: int) -> None:
        """Record that ``window`` can hold ``free_space`` more tokens."""
        self._windows.setdefault(free_space, []).append(window)
        node = self._leaves + free_space
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fit window for ``length`` tokens with its free space, or ``None`` if none fits."""
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1

        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        occupied[node] = bool(self._windows[free_space])
        while node > 1 and not occupied[node]:
            node //= 2
            occupied[node] = occupied[2 * node] or occupied[2 * node + 1]
        return window, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and offset of each piece. Pieces of equal length are placed in input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, free_space = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - free_space
        if free_space > length:
            open_windows.add(window, free_space - length)
    return windows, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``window`` tokens.

    The columns are the id, ``copy``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``, the tokens as little-endian 32-bit integers.
    Sequence ids are not contiguous. The result does not depend on how the input is partitioned. A task holds
    about ``pool_bytes`` of text at a time.

    A null or empty text encodes to just the end token, and a long one spans multiple windows. Rows with the same
    id, including null, are all packed and numbered by ``copy``; up to four copies are kept in separate sequences.
    Empty input returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    texts = select_id_and_valid_text(docs, id_column, text_column)
    # Add 64 bytes of per-row overhead so that a pool of empty texts is also bounded.
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + 64)).first()[0] or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)
    pools_per_task = min(
        max(num_pools // get_shuffle_partitions(docs.sparkSession), 1),
        _MAX_POOLS_PER_TASK,
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pool(batches, broadcast_vocabulary.value, window)

    pooled = texts.withColumn("pool", pmod(xxhash64("id"), lit(num_pools)))
    pooled = pooled.withColumn("task", floor(col("pool") / pools_per_task).cast("int"))
    pooled = pooled.repartitionById(
        math.ceil(num_pools / pools_per_task), "task"
    ).withColumn("tie", xxhash64("text"))
    return (
        pooled.groupBy("task", "pool")
        .applyInArrow(pack, _PIECES_DDL)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``input_ids``, with ``n_tokens`` before padding and the pieces' start ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two. Expects the output of
    :func:`pack_documents`, which already handles null, empty, long and duplicate texts and assigns unique
    positions. Empty input returns no sequences, and other columns are ignored.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )

    @arrow_udf("array<int>")
    def unpack_token_ids(parts: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(b"".join(ids), "<i4") for ids in parts.to_pylist()],
            pa.list_(pa.int32()),
        )

    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    input_ids = concat(
        unpack_token_ids("pieces.ids"), array_repeat(lit(pad_id), pad_length)
    ).alias("input_ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), input_ids
    )


def _pack_pool(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, window: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise a pool's texts batch by batch, then pack the pieces once all their lengths are known."""
    pieces = pa.Table.from_batches(
        [_cut(chunk, vocabulary, window) for chunk in split_text_batches(batches)]
    )
    is_first = pc.equal(pieces["start"], 0).to_numpy()
    doc_indices = np.cumsum(is_first) - 1
    positions, copy_numbers = (
        values[doc_indices]
        for values in _positions_and_copy_numbers(pieces.drop("ids").filter(is_first))
    )
    order = np.argsort(positions, kind="stable")
    lengths = pieces["length"].to_numpy()
    copy_groups = copy_numbers[order] % _SEPARATE_COPIES

    sequence_ids, offsets = np.empty((2, len(pieces)), np.int64)
    next_sequence_id = pieces["pool"][0].as_py() * _SEQUENCES_PER_POOL
    for copy_group in np.unique(copy_groups):
        piece_indices = order[copy_groups == copy_group]
        windows, offsets[piece_indices] = best_fit_decreasing(
            lengths[piece_indices], window
        )
        sequence_ids[piece_indices] = next_sequence_id + windows
        next_sequence_id += windows.max() + 1
    for name, values in {
        "copy": copy_numbers,
        "sequence_id": sequence_ids,
        "offset": offsets,
    }.items():
        pieces = pieces.append_column(name, pa.array(values))
    yield from pieces.drop(["pool", "tie"]).to_batches()


def _cut(chunk: pa.RecordBatch, vocabulary: Vocabulary, window: int) -> pa.RecordBatch:
    tokens = vocabulary.encode(chunk["text"])
    piece_counts = -(-tokens.sizes // window)
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    doc_tokens = tokens.sizes[doc_indices]
    length = np.minimum(doc_tokens - start, window)
    byte_offsets = pa.array(np.r_[0, np.cumsum(length)] * TOKEN_TYPE.itemsize).cast(
        pa.int32()
    )
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(length),
        [None, byte_offsets.buffers()[1], pa.py_buffer(tokens.values)],
    )
    metadata = {name: chunk[name].take(doc_indices) for name in ("id", "pool", "tie")}
    return pa.record_batch(
        metadata
        | {"start": start, "length": length, "doc_tokens": doc_tokens, "ids": ids}
    )


def _positions_and_copy_numbers(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort position, independent of shuffle order, and its copy number within its id."""
    positions = np.argsort(
        pc.sort_indices(docs, [("id", "ascending"), ("tie", "ascending")]).to_numpy()
    )
    group_starts = pc.rank(docs["id"], tiebreaker="min").to_numpy().astype(np.int64) - 1
    return positions, positions - group_starts
