"""Aggregate hashed key counts across all blocks of a corpus and return the totals to each block.

Shuffling one row per n-gram would move many times the corpus size, so keys are packed in batches:

1. Each block pre-aggregates its keys, so even the most frequent key is sent only once per block.
   The block sends one request per hash range, or *bucket*.
2. Each bucket sums the counts it receives and responds with only the totals, in request key order.

There are as many buckets as blocks, so per-task memory stays constant as the corpus grows. When
there are so many buckets that a request would hold only a few keys, blocks send wider hash ranges
to *relays*. A relay merges requests from many blocks, forwards them to the buckets as a single
block, and routes the responses back.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.functions.numbers import sum_or_zero
from orderlake.llm.arrays import distinct, run_start_mask
from orderlake.llm.batches import binary_array, flat_bytes, list_array, struct_array
from orderlake.llm.tables import releasing_shuffles
from orderlake.sources.scratch import materialize, materialize_with_metrics

# Maximum number of buckets a block sends to without relays. Does not affect the totals.
FAN_OUT = settings.Setting("spark.orderlake.llm.fanOut", 4096)

_COUNTS_TYPE = "struct<small: binary, large: array<long>>"
REQUEST_SCHEMA = f"block int, part int, bucket int, keys binary, counts {_COUNTS_TYPE}"
_RESPONSE_SCHEMA = f"block int, part int, bucket int, totals {_COUNTS_TYPE}"
_OVERFLOW_MARKER = 255
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class KeyTotals:
    """Responses to all requests, and the number of keys with a nonzero total for each measure."""

    answers: DataFrame
    n_keys: list[int]


def aggregate_key_counts(
    build_requests: Callable[[int, int], DataFrame],
    buckets: int,
    part_mask: np.ndarray,
    key_bytes: int,
) -> KeyTotals:
    """Compute key totals for the requests returned by ``build_requests(buckets, key_bytes)``.

    Supports multiple measures: ``part_mask[part, measure]`` is 1 if the part contributes to it.

    A key's high bits select its bucket, and only its low ``key_bytes`` bytes are sent. With fewer
    than eight, two keys in a bucket collide and share totals with probability ``1 / 256 ** key_bytes``.
    """
    direct_requests = build_requests(buckets, key_bytes)
    with releasing_shuffles(direct_requests.sparkSession):
        if buckets <= FAN_OUT.get(direct_requests.sparkSession):
            return _aggregate_by_bucket(direct_requests, buckets, part_mask, key_bytes)
        n_ranges = math.isqrt(buckets)
        sender_group = F.floor(F.col("block") / n_ranges) * len(part_mask) + F.col(
            "part"
        )
        relay = (sender_group * n_ranges + F.col("bucket")).cast("int")
        relay_requests = materialize(
            build_requests(n_ranges, 8).withColumn("relay", relay), "relayed-requests"
        )
        return _aggregate_via_relays(relay_requests, buckets, part_mask, key_bytes)


def group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by a nearly consecutive id, assigning groups to partitions round-robin to balance tasks.

    An odd partition count also spreads ids that have an even stride.
    """
    return df.repartitionById(min(n_groups, _MAX_TASKS) | 1, id_col).groupBy(id_col)


def build_request_rows(
    block: int,
    part: int,
    keys: np.ndarray,
    counts: np.ndarray,
    buckets: int,
    key_bytes: int,
) -> pa.RecordBatch:
    """Build one request per non-empty bucket from a block's keys, which must be sorted ascending."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    bucket_starts = np.flatnonzero(run_start_mask(bucket))
    offsets = np.append(bucket_starts, len(keys))
    low_bytes = keys.astype("<u8", copy=False).view("S8").astype(f"S{key_bytes}")
    return pa.record_batch(
        {
            "block": np.full(len(bucket_starts), block, np.int32),
            "part": np.full(len(bucket_starts), part, np.int32),
            "bucket": bucket[bucket_starts].astype(np.int32),
            "keys": binary_array(low_bytes, offsets),
            "counts": _pack_counts(counts[:, None], offsets),
        }
    )


def read_totals(answers: pa.Table, n_measures: int) -> np.ndarray:
    """Decode one block's responses into a matrix with one row of totals per key."""
    return _unpack_counts(answers.sort_by("bucket")["totals"]).reshape(-1, n_measures)


def _aggregate_by_bucket(
    requests: DataFrame, buckets: int, part_mask: np.ndarray, key_bytes: int
) -> KeyTotals:
    n_measures = part_mask.shape[1]

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        _, key_indices, offsets = _decode_request_keys(bucket_requests, key_bytes)
        counts = _unpack_counts(bucket_requests["counts"])
        parts = bucket_requests["part"].to_numpy()
        masked_counts = (
            counts * np.repeat(mask[parts], np.diff(offsets)) for mask in part_mask.T
        )
        totals = np.column_stack(
            [
                np.bincount(key_indices, weights).astype(np.int64)
                for weights in masked_counts
            ]
        )
        first_row_offsets = np.minimum(np.arange(len(offsets)), 1) * n_measures
        n_keys = list_array(np.count_nonzero(totals, axis=0), first_row_offsets)
        return _build_response_rows(
            bucket_requests, totals.take(key_indices, 0), offsets
        ).append_column("n_keys", n_keys)

    by_bucket = group_round_robin(requests, "bucket", buckets)
    responses, metrics = materialize_with_metrics(
        by_bucket.applyInArrow(
            aggregate_bucket, f"{_RESPONSE_SCHEMA}, n_keys array<long>"
        ),
        "key-totals",
        n_keys=F.array(
            *(sum_or_zero(F.get("n_keys", measure)) for measure in range(n_measures))
        ),
    )
    return KeyTotals(responses.drop("n_keys"), metrics["n_keys"])


def _aggregate_via_relays(
    relay_requests: DataFrame, buckets: int, part_mask: np.ndarray, key_bytes: int
) -> KeyTotals:
    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices, _ = _decode_request_keys(requests, 8)
        counts = np.bincount(key_indices, _unpack_counts(requests["counts"])).astype(
            np.int64
        )
        relay = requests["relay"][0].as_py()
        part = requests["part"][0].as_py()
        return pa.table(
            build_request_rows(relay, part, keys, counts, buckets, key_bytes)
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, key_indices, offsets = _decode_request_keys(requests, 8)
        return _build_response_rows(
            requests,
            read_totals(responses, part_mask.shape[1]).take(key_indices, 0),
            offsets,
        )

    by_relay = group_round_robin(relay_requests, "relay", buckets)
    totals = _aggregate_by_bucket(
        by_relay.applyInArrow(merge_requests, REQUEST_SCHEMA),
        buckets,
        part_mask,
        key_bytes,
    )
    cogrouped = by_relay.cogroup(group_round_robin(totals.answers, "block", buckets))
    return KeyTotals(
        materialize(
            cogrouped.applyInArrow(route_responses, _RESPONSE_SCHEMA), "answers"
        ),
        totals.n_keys,
    )


def _decode_request_keys(
    requests: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each received key's index into them, and the request offsets."""
    data, offsets = flat_bytes(requests["keys"].combine_chunks())
    keys = data.view(f"S{key_bytes}").astype("S8").view("<u8")
    return *distinct(keys << np.uint64(64 - 8 * key_bytes)), offsets // key_bytes


def _build_response_rows(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    routing_columns = requests.select(["block", "part", "bucket"])
    return routing_columns.append_column("totals", _pack_counts(totals, offsets))


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range of rows at one byte per count, with an overflow list for the few large counts."""
    flat = counts.ravel()
    offsets = offsets * counts.shape[1]
    overflow_indices = np.flatnonzero(flat >= _OVERFLOW_MARKER)
    return struct_array(
        small=binary_array(
            np.minimum(flat, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        large=list_array(
            flat[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    )


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.combine_chunks().flatten()
    counts = flat_bytes(small)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = large.flatten().to_numpy()
    return counts
