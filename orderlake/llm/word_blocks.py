"""Store documents as blocks of hashed words and look up corpus-wide n-gram counts per block.

Each block computes its n-grams twice: once to request their totals, and again when it is cogrouped
with the responses. This avoids shuffling the text or the n-gram positions.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.functions.numbers import sum_or_zero
from orderlake.llm.arrays import distinct
from orderlake.llm.batches import (
    CHUNK_BYTES,
    list_array,
    map_batches,
    sanitize_text,
    chunk_text_batches,
)
from orderlake.llm.key_totals import (
    REQUEST_SCHEMA,
    KeyTotals,
    aggregate_key_counts,
    group_round_robin,
    read_totals,
    build_request_rows,
)
from orderlake.llm.tables import repartition_if_few_files
from orderlake.llm.words import Words
from orderlake.operators.frames import union_all
from orderlake.sources.scratch import materialize_with_metrics

# Target number of words per block and n-grams per bucket. A task needs about 200 bytes for each.
BLOCK_WORDS = settings.Setting("spark.orderlake.llm.blockWords", 1 << 20)

_BLOCK_SCHEMA = """part int, n_words long, doc_ids array<long>, counts array<long>, vocabulary binary,
    codes binary"""


@dataclass(frozen=True)
class Block:
    """Complete documents from one part of the corpus.

    ``words`` holds the concatenated word hashes, and ``counts`` the number of words per document.
    """

    part: int
    doc_ids: pa.Array
    counts: np.ndarray
    words: np.ndarray


# Returns a block's distinct keys in ascending order, and the count of each.
BlockKeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks:
    """The ``text`` of every document as lowercased, hashed words, stored in blocks.

    ``part`` assigns each document an index below ``parts``. Each block belongs to a single part.
    """

    def __init__(self, docs: DataFrame, part: Column | None = None, parts: int = 1):
        spark = docs.sparkSession
        block_words = BLOCK_WORDS.get(spark)
        texts = repartition_if_few_files(docs).select(
            F.col("doc_id").cast("long"),
            sanitize_text().alias("text"),
            (F.lit(0) if part is None else part).alias("part"),
        )
        blocks = map_batches(
            texts, partial(_split_into_blocks, block_words=block_words), _BLOCK_SCHEMA
        )

        def sum_by_part(value: Column) -> Column:
            return F.array(
                *(sum_or_zero(F.when(F.col("part") == p, value)) for p in range(parts))
            )

        # monotonically_increasing_id stores the partition id above a 33-bit row index.
        partition_id = F.shiftright("id", 33)
        row_index = F.col("id") % (1 << 33)
        materialized, metrics = materialize_with_metrics(
            blocks.withColumn("id", F.monotonically_increasing_id()),
            "word-blocks",
            docs=sum_by_part(F.size("doc_ids")),
            words=sum_by_part(F.col("n_words")),
            blocks=sum_by_part(F.lit(1)),
            per_task=F.max(row_index) + 1,
        )
        block_id = partition_id * (metrics["per_task"] or 1) + row_index
        self._rows = materialized.withColumn("block", block_id.cast("int")).drop("id")
        self.n_docs = metrics["docs"]
        self.n_words = metrics["words"]
        self._n_blocks = metrics["blocks"]
        n_full_blocks = (sum(self.n_docs) + sum(self.n_words)) // block_words
        self._buckets = max(n_full_blocks, spark.sparkContext.defaultParallelism)

    def count(
        self,
        tally: BlockKeyCounter,
        part_weights: Sequence[Sequence[int]] = ((1,),),
        key_bytes: int = 8,
    ) -> KeyTotals:
        """Sum the per-key counts from ``tally`` over all blocks with ``aggregate_key_counts``."""

        def make_requests(buckets: int, key_bytes: int) -> DataFrame:
            request_fn = partial(
                _build_requests, tally=tally, buckets=buckets, key_bytes=key_bytes
            )
            return map_batches(self._rows, request_fn, REQUEST_SCHEMA)

        return aggregate_key_counts(
            make_requests, self._buckets, np.array(part_weights), key_bytes
        )

    def apply(
        self,
        compute: Callable[[Block, list[np.ndarray]], pa.Table],
        counts: list[KeyTotals],
        schema: str,
        part: int | None = None,
    ) -> DataFrame:
        """Call ``compute`` on each block with its totals from each entry in ``counts``.

        If ``part`` is given, only that part's blocks are processed. Rows of the totals are in the
        same order as the keys that the corresponding ``tally`` returned for the block.
        """
        widths = [len(count.n_keys) for count in counts]
        blocks, n_blocks = self._rows, sum(self._n_blocks)
        responses = union_all(
            c.answers.withColumn("count", F.lit(i)) for i, c in enumerate(counts)
        )
        if part is not None:
            blocks, responses = (
                df.filter(F.col("part") == part) for df in (blocks, responses)
            )
            n_blocks = self._n_blocks[part]

        def process_block(block_rows: pa.Table, response_rows: pa.Table) -> pa.Table:
            by_count = (
                response_rows.filter(pc.equal(response_rows["count"], i))
                for i in range(len(widths))
            )
            return compute(
                _read_block(block_rows, 0), list(map(read_totals, by_count, widths))
            )

        cogrouped = group_round_robin(blocks, "block", n_blocks).cogroup(
            group_round_robin(responses, "block", n_blocks)
        )
        return cogrouped.applyInArrow(process_block, schema)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    buffers: dict[int, list[Block]] = {}
    for chunk in chunk_text_batches(batches, min(CHUNK_BYTES, 2 * block_words)):
        for part in pc.unique(chunk["part"]).to_pylist():
            rows = chunk.filter(pc.equal(chunk["part"], part))
            words = Words.between_spaces(rows["text"])
            buffer = buffers.setdefault(part, [])
            buffer.append(Block(part, rows["doc_id"], words.counts, words.hashes()))
            if sum(len(b.words) + len(b.counts) for b in buffer) >= block_words:
                yield _serialize_block(buffers.pop(part))
    yield from map(_serialize_block, buffers.values())


def _serialize_block(pieces: list[Block]) -> pa.RecordBatch:
    """Merge partial blocks and serialize them as one row.

    Words are dictionary-encoded by frequency and split into byte planes to improve compression.
    """
    vocabulary, word_ids = distinct(np.concatenate([piece.words for piece in pieces]))
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    codes = np.argsort(by_frequency).astype("<u4")[word_ids]
    doc_ids = pa.concat_arrays([piece.doc_ids for piece in pieces])
    offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "part": pa.array([pieces[0].part], pa.int32()),
            "n_words": [len(codes)],
            "doc_ids": list_array(doc_ids, offsets),
            "counts": list_array(
                np.concatenate([piece.counts for piece in pieces]), offsets
            ),
            "vocabulary": [vocabulary[by_frequency].tobytes()],
            "codes": [
                zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
            ],
        }
    )


def _read_block(rows: pa.Table | pa.RecordBatch, row_index: int) -> Block:
    byte_planes = np.frombuffer(
        zstandard.decompress(rows["codes"][row_index].as_py()), np.uint8
    )
    codes = np.column_stack(byte_planes.reshape(4, -1)).view("<u4").ravel()
    words = np.frombuffer(rows["vocabulary"][row_index].as_py(), np.uint64)[codes]
    counts = rows["counts"][row_index].values.to_numpy()
    return Block(
        rows["part"][row_index].as_py(),
        rows["doc_ids"][row_index].values,
        counts,
        words,
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch],
    tally: BlockKeyCounter,
    buckets: int,
    key_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = _read_block(batch, row_index)
            yield build_request_rows(
                block_id, block.part, *tally(block), buckets, key_bytes
            )
