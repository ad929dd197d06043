"""Pack documents into training sequences of nearly equal length and compute cost.

With attention masked at document boundaries, a piece of ``n`` tokens costs ``n`` for the dense
layers plus a multiple of ``n * n`` for attention. Pieces are assigned greedily, longest first, to
the lowest-cost sequence with enough free space. This balances load and avoids straggler devices.

Each task packs its own rows in windows of a few thousand documents. There is no shuffle, memory is
bounded by the window size, and input order (such as a curriculum) carries over to the sequences.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import lengths_to_offsets
from orderlake.llm.batches import (
    binary_array,
    map_batches,
    sanitize_text,
    chunk_text_batches,
)
from orderlake.llm.encoder import RunEncoder, read_tokenizer, split_runs

_PIECE_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long, sequence_cost double, stretch array<long>"""


@dataclass(frozen=True)
class PackingOptions:
    """Sequence packing configuration.

    ``end_id`` is the end token appended to every document. ``attention_weight`` is the cost of a
    token pair relative to a single token: 1 / (6 * model width). Documents are not split to fill
    gaps smaller than ``least_gap`` tokens. Up to ``window_bytes`` of text are packed together.
    """

    capacity: int = 2048
    end_id: int = 1
    attention_weight: float = 1 / (6 * 1024)
    least_gap: int = 8
    window_bytes: int = 4 << 20

    def __post_init__(self):
        if not 1 <= self.least_gap <= self.capacity:
            raise ValueError("The least gap must be from 1 to the capacity.")

    def cost(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return n_tokens + self.attention_weight * n_tokens * n_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    options: PackingOptions = PackingOptions(),
    stretch: Column | None = None,
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``), putting each token in exactly one piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It is
    placed at ``offset`` in sequence ``sequence_id``, which is filled contiguously from 0. ``ids``
    holds its token ids as little-endian uint32. Sequence ids increase within a partition but are
    not consecutive overall.

    ``stretch`` is a numeric array key, such as ``storage_order_key``, identifying runs of rows that
    must be packed separately. It is included in the output so that sequences can be read in order
    of ``stretch``, then id.

    Null text is treated as empty and yields only the end token. Long texts fill whole sequences
    first. Every row is packed regardless of id, so a duplicated document is trained on twice. Ties
    in document length or sequence cost go to the earlier document or sequence.
    """
    pack_fn = partial(
        _pack_windows, definition=read_tokenizer(tokenizer_file), options=options
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        (F.lit(None) if stretch is None else stretch)
        .cast("array<long>")
        .alias("stretch"),
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    pieces = map_batches(texts, pack_fn, _PIECE_SCHEMA)
    pieces = pieces.withColumn("sequence_id", partition_offset + F.col("sequence_id"))
    return pieces.drop("stretch") if stretch is None else pieces


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids`` and ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def place_pieces(lengths: list[int], options: PackingOptions) -> np.ndarray:
    """Return (document, start, length, sequence, offset) rows, sorted by document and start.

    Starts with the minimum number of sequences that can hold all tokens. A piece that fits in none
    is split: it fills the sequence with the most free space, and the remainder is requeued.
    """
    capacity = options.capacity
    n_sequences = -(-sum(lengths) // capacity)
    piece_heap = [(-length, doc, 0) for doc, length in enumerate(lengths)]
    heapq.heapify(piece_heap)
    # Sequences stay in a max-heap by free space until a piece fits, then move to a min-heap by cost.
    space_heap = [(-capacity, 0.0, sequence) for sequence in range(n_sequences)]
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while piece_heap:
        neg_size, doc, start = heapq.heappop(piece_heap)
        length = -neg_size
        while space_heap and -space_heap[0][0] >= length:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_size))
        if cost_heap:
            cost, sequence, n_free = heapq.heappop(cost_heap)
        elif space_heap and -space_heap[0][0] >= options.least_gap:
            neg_size, cost, sequence = heapq.heappop(space_heap)
            n_free = -neg_size
        else:
            cost, sequence, n_free = 0.0, n_sequences, capacity
            n_sequences += 1
        n_placed = min(length, n_free)
        placements.append((doc, start, n_placed, sequence, capacity - n_free))
        if n_placed < length:
            heapq.heappush(piece_heap, (n_placed - length, doc, start + n_placed))
        elif n_placed < n_free:
            heapq.heappush(
                space_heap, (n_placed - n_free, cost + options.cost(n_placed), sequence)
            )
    return np.array(sorted(placements), np.int64).reshape(-1, 5)


def _pack_windows(
    batches: Iterator[pa.RecordBatch], definition: str, options: PackingOptions
) -> Iterator[pa.RecordBatch]:
    encoder, base_sequence_id = None, 0
    for window in chunk_text_batches(
        _split_batches_by_stretch(batches), options.window_bytes
    ):
        encoder = encoder or RunEncoder(definition)
        runs, run_offsets = split_runs(window["text"])
        encoded = encoder.encode(runs)
        token_offsets = encoded.offsets.to_numpy()[run_offsets].astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], options.end_id)
        doc_tokens = np.diff(token_offsets) + 1
        doc, start, length, sequence, offset = place_pieces(
            doc_tokens.tolist(), options
        ).T
        costs = np.bincount(sequence, options.cost(length))
        yield pa.record_batch(
            {
                "doc_id": window["doc_id"].take(doc),
                "start": start,
                "length": length,
                "ids": binary_array(
                    ids.astype("<u4", copy=False), lengths_to_offsets(length)
                ),
                "doc_tokens": doc_tokens[doc],
                "sequence_id": base_sequence_id + sequence,
                "offset": offset,
                "sequence_cost": costs[sequence],
                "stretch": window["stretch"].take(doc),
            }
        )
        base_sequence_id += len(costs)


def _split_batches_by_stretch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``stretch`` changes, preserving row order."""
    for batch in batches:
        start = 0
        for _, run in groupby(batch["stretch"].to_pylist()):
            length = len(list(run))
            yield batch.slice(start, length)
            start += length
