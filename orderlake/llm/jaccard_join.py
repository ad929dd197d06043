"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Every document would have to probe a single corpus-wide tree, so the index is split into pages:

1. Compute each shingle's document frequency. Shingles unique to one document cannot contribute to
   an overlap and are excluded from the count vectors. Documents with the same remaining shingles
   and the same size, such as duplicates or instances of one template, have the same links and are
   collapsed to one representative.
2. Index each set on one page, chosen by a locality-sensitive hash. Skewed pages are split, so page
   size stays bounded however large a group of near-duplicates is.
3. Apply prefix filtering (Xiao, Wang, Lin and Yu, 2008): similar sets share one of their rarest
   shingles, so a set probes only the pages containing one. Frequent passages add no candidates.
4. On each page, an R-tree bounds the overlap of indexed sets with each other and with probe sets.
   The remaining candidate pairs are verified on their shingles and emitted as a link summary.

Counting links among near-duplicates that step 1 does not collapse is quadratic in their number.
That work is distributed across the cluster as page pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_start_mask,
    run_sums,
    mix64,
)
from orderlake.llm.batches import binary_array, list_array
from orderlake.llm.count_rtree import (
    CountRTree,
    build_count_vectors,
    pair_sums,
    meets_jaccard_threshold,
)
from orderlake.llm.links import LINK_SUMMARY_SCHEMA, LinkSummary, merge_summaries
from orderlake.llm.tables import deduplicate_by_id, releasing_shuffles
from orderlake.llm.word_blocks import Block, WordBlocks
from orderlake.llm.words import ngram_hashes
from orderlake.operators.lookup import LookupTable, salted_join
from orderlake.sources.scratch import materialize

# Sets per page. Every _SHINGLES_PER_SET shingles in a set count as one additional set.
PAGE_SETS = settings.Setting("spark.orderlake.llm.pageSets", 256)
_SHINGLES_PER_SET = 512

# A count vector has about one dimension per four shingles, clamped to these limits.
_FEWEST_GROUPS, _MOST_GROUPS = 16, 256

_SET_KEY = ["set_hash", "set_check"]
_PROFILE_SCHEMA = """doc_id long, n_shingles long, n_probes int, n_indexed int, set_hash long,
    set_check long, links_its_like boolean, home long, rarest array<long>, shared binary"""


def group_similar_documents(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by shingle Jaccard similarity >= ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in its
    connected component) and ``n_links`` (number of direct neighbours).

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text
    has no shingles and no links. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the greatest text.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    return _groups(texts, threshold, shingle_words)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the minimum-id row of each ``group_similar_documents`` group, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    groups = _groups(docs, threshold, shingle_words)
    duplicates = LookupTable(
        groups.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    return duplicates.attach_to(docs, ["doc_id"], ["doc_id"], "anti")


def _groups(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Compute ``group_similar_documents`` for documents whose ids are already unique."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word.")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    profiles = _build_profiles(docs, min_similarity, shingle_words)
    candidates = profiles.filter("n_probes > 0")
    representatives = candidates.groupBy(*_SET_KEY, "links_its_like").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    )
    sets = _assign_pages(candidates, representatives)
    components = merge_summaries(_find_links(sets, candidates, min_similarity))
    n_internal_links = F.when(F.col("links_its_like"), F.col("copies") - 1).otherwise(0)
    set_components = sets.join(components, "id", "left").select(
        *_SET_KEY,
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + n_internal_links).alias("n_links"),
    )
    members = profiles.select("doc_id", "n_shingles", *_SET_KEY)
    component_lookup = LookupTable(set_components.filter("n_links > 0"), "linked-sets")
    return component_lookup.attach_to(members, _SET_KEY, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _build_profiles(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Build one shingle profile per document.

    Truncated keys are safe: a collision inflates a count, which only retains an unneeded shingle.
    """
    blocks = WordBlocks(docs)
    doc_freqs = blocks.count(partial(_count_shingles, width=width), key_bytes=4)
    profile_fn = partial(_profile_block, threshold=threshold, width=width)
    with releasing_shuffles(docs.sparkSession):
        return materialize(
            blocks.apply(profile_fn, [doc_freqs], _PROFILE_SCHEMA), "shingle-sets"
        )


def _build_shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and its sorted, unique (document, shingle) index pairs."""
    n_windows = np.maximum(block.counts - width + 1, np.minimum(block.counts, 1))
    window_ends = concat_ranges(np.cumsum(block.counts) - n_windows, n_windows)
    keys, key_indices = distinct(
        ngram_hashes(block.words, block.counts, width)[window_ends]
    )
    pairs = np.sort(run_indices(n_windows) << 32 | key_indices)
    pairs = pairs[run_start_mask(pairs)]
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys, _, key_indices = _build_shingle_sets(block, width)
    return keys, np.bincount(key_indices)


def _profile_block(
    block: Block, totals: list[np.ndarray], threshold: Fraction, width: int
) -> pa.Table:
    """Profile each document, listing its shared shingles by ascending frequency if it can link.

    Any similar set contains one of the first ``n_probes`` shingles, and any similar set of equal or
    greater size contains one of the first ``n_indexed``. ``home`` is the maximum hash among the
    remaining shingles, which near-duplicates tend to share.
    """
    keys, doc_indices, key_indices = _build_shingle_sets(block, width)
    shingles = keys[key_indices]
    doc_freqs = totals[0][key_indices, 0]
    sizes = np.bincount(doc_indices, minlength=len(block.counts))
    masked_shingles = np.where(doc_freqs > 1, shingles, np.uint64(1))
    set_hashes = [
        run_sums(keys, lengths_to_offsets(sizes))
        for keys in (masked_shingles, mix64(masked_shingles))
    ]
    n_shared = run_sums(doc_freqs > 1, lengths_to_offsets(sizes))

    def prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared).astype(np.int32)

    n_probes = prefix_lengths(threshold)
    n_indexed = prefix_lengths(2 * threshold / (1 + threshold))
    eligible = np.flatnonzero((doc_freqs > 1) & (n_probes > 0)[doc_indices])
    shared = shingles[
        eligible[np.lexsort((doc_freqs[eligible], doc_indices[eligible]))]
    ]
    offsets = lengths_to_offsets(n_shared * (n_probes > 0))
    n_rare = np.maximum(n_probes - 1, 0)
    n_common = np.diff(offsets) - n_rare
    locality_hash = np.zeros(len(sizes), np.uint64)
    np.maximum.at(
        locality_hash,
        run_indices(n_common),
        shared[concat_ranges(offsets[:-1] + n_rare, n_common)],
    )
    probe_prefixes = shared[concat_ranges(offsets[:-1], n_probes)].view(np.int64)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_probes": n_probes,
            "n_indexed": n_indexed,
            "set_hash": set_hashes[0].view(np.int64),
            "set_check": set_hashes[1].view(np.int64),
            "links_its_like": meets_jaccard_threshold(n_shared, 2 * sizes, threshold),
            "home": locality_hash.view(np.int64),
            "rarest": list_array(probe_prefixes, lengths_to_offsets(n_probes)),
            "shared": binary_array(shared, offsets),
        }
    )


def _assign_pages(candidates: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return one row per distinct set with its index ``page``, omitting the full shingle list."""
    metadata = candidates.selectExpr(
        "doc_id AS id", "n_shingles", "n_indexed", "home", "rarest"
    )
    sets = materialize(representatives.join(metadata, "id"), "different-sets")
    page = F.xxhash64("home", F.pmod(F.xxhash64("id"), "shares"))
    return (
        _find_skewed_keys(sets, "home")
        .attach_to(sets, ["home"], ["id"], "left")
        .withColumn("page", page)
    )


def _find_skewed_keys(sets: DataFrame, key: str) -> LookupTable:
    """Find keys whose sets exceed one page, with the number of splits (``shares``) for each."""
    load = F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_SET)
    n_splits = F.ceil(load / PAGE_SETS.get(sets.sparkSession)).alias("shares")
    return LookupTable(
        sets.groupBy(key).agg(n_splits).filter("shares > 1"), f"crowded-{key}s"
    )


def _find_probe_pages(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with every other ``page`` that passes the prefix and size filters.

    Both sides are aggregated by page first, so near-duplicates share one lookup per shingle.
    """
    size = F.col("n_shingles")
    indexed_shingle = F.explode(F.slice("rarest", 1, F.col("n_indexed"))).alias(
        "shingle"
    )
    inverted_index = (
        sets.select("page", size, indexed_shingle)
        .groupBy("shingle", "page")
        .agg(F.min(size).alias("least"), F.max(size).alias("most"))
    )
    probes = (
        sets.withColumn("shingle", F.explode("rarest"))
        .groupBy("shingle", F.col("page").alias("own_page"))
        .agg(F.collect_list(F.struct("id", "copies", size)).alias("askers"))
    )

    def passes_size_filter(probe: Column) -> Column:
        max_size = F.col("most") * threshold.denominator / threshold.numerator
        return probe["n_shingles"].between(F.col("least"), max_size)

    matching_probes = F.array_distinct(
        F.flatten(F.collect_list(F.filter("askers", passes_size_filter)))
    )
    return (
        salted_join(
            materialize(probes, "probes"),
            inverted_index,
            ["shingle"],
            F.xxhash64("own_page"),
        )
        .filter(F.col("page") != F.col("own_page"))
        .groupBy("own_page", "page")
        .agg(matching_probes.alias("askers"))
        .select("page", F.inline("askers"))
    )


def _find_links(
    sets: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return link summaries. Each pair is found once, on the page that indexes its smaller set.

    Pages with many probes are replicated, and each replica (``turn``) handles one page of probes.
    """
    probe_pages = materialize(_find_probe_pages(sets, threshold), "visits")
    probe_sets = probe_pages.select(
        "id", "copies", "page", F.lit(True).alias("visiting")
    )
    indexed_sets = sets.select("id", "copies", "page", F.lit(False).alias("visiting"))
    n_replicas = F.coalesce("shares", F.lit(1))
    probe_replica = F.array(F.pmod(F.xxhash64("id", "page"), n_replicas))
    replicas = F.when(F.col("visiting"), probe_replica).otherwise(
        F.sequence(F.lit(0), n_replicas - 1)
    )
    return (
        _find_skewed_keys(probe_pages, "page")
        .attach_to(indexed_sets.unionByName(probe_sets), ["page"], ["id"], "left")
        .join(candidates.selectExpr("doc_id AS id", "n_shingles", "shared"), "id")
        .withColumn("turn", F.explode(replicas))
        .repartitionByRange("page", "turn")
        .sortWithinPartitions("page", "turn", "visiting", "id")
        .mapInArrow(partial(_search_pages, threshold=threshold), LINK_SUMMARY_SCHEMA)
    )


@dataclass(frozen=True)
class _ShingleSets:
    """A columnar batch of shingle sets.

    Set ``i`` has ``sizes[i]`` shingles, of which ``counts[i]`` are in the flat ``shared`` array.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, rows: list[dict]) -> Self:
        metadata = [
            (r["id"], r["copies"], r["n_shingles"], len(r["shared"]) // 8) for r in rows
        ]
        shared = np.frombuffer(b"".join(row["shared"] for row in rows), np.uint64)
        return cls(*np.array(metadata).T, shared)


class _PageIndex:
    """Index of one page's sets, with an R-tree to find candidates and bitmaps to verify them."""

    def __init__(self, indexed_sets: _ShingleSets):
        self._residents = indexed_sets
        self._groups = int(
            min(max(indexed_sets.counts.mean() / 4, _FEWEST_GROUPS), _MOST_GROUPS)
        )
        self._tree = CountRTree(self._points(indexed_sets), indexed_sets.sizes)
        self._shingles = distinct(indexed_sets.shared)[0]
        self._bitmaps = self._bitmaps_of(indexed_sets)

    def links(self, queries: _ShingleSets, threshold: Fraction) -> pa.RecordBatch:
        """Summarize links from each query to the indexed sets that precede it by (size, id)."""
        indexed_sets = self._residents
        query_idx, match_idx = self._tree.search(
            self._points(queries), queries.sizes, threshold
        )
        size_diff = queries.sizes[query_idx] - indexed_sets.sizes[match_idx]
        precedes_query = (size_diff > 0) | (size_diff == 0) & (
            queries.ids[query_idx] > indexed_sets.ids[match_idx]
        )
        query_idx = query_idx[precedes_query]
        match_idx = match_idx[precedes_query]
        overlap = pair_sums(
            _count_common_bits,
            self._bitmaps_of(queries),
            query_idx,
            self._bitmaps,
            match_idx,
        )
        similar = meets_jaccard_threshold(
            overlap, queries.sizes[query_idx] + indexed_sets.sizes[match_idx], threshold
        )
        summary = LinkSummary(
            np.append(indexed_sets.ids, queries.ids),
            np.append(indexed_sets.copies, queries.copies),
        )
        summary.add(match_idx[similar], len(indexed_sets.ids) + query_idx[similar])
        return summary.rows()

    def _points(self, sets: _ShingleSets) -> np.ndarray:
        return build_count_vectors(sets.shared, sets.counts, self._groups)

    def _bitmaps_of(self, sets: _ShingleSets) -> np.ndarray:
        """Build a bitmap for each set, with one bit per shingle on the page."""
        bit = np.searchsorted(self._shingles[:-1], sets.shared)
        on_page = self._shingles[bit] == sets.shared
        bit = bit[on_page]
        set_idx = run_indices(sets.counts)[on_page]
        width = len(self._shingles) // 64 + 1
        bitmaps = np.zeros(len(sets.ids) * width, np.uint64)
        np.add.at(
            bitmaps,
            set_idx * width + bit // 64,
            np.uint64(1) << (bit % 64).view(np.uint64),
        )
        return bitmaps.reshape(-1, width)


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left & right)


def _search_pages(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Query one page at a time with its probe sets, and self-join it in its first replica only."""

    def iter_summaries() -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, replica, is_probe), sets in groupby(
            rows, itemgetter("page", "turn", "visiting")
        ):
            sets = _ShingleSets.of(list(sets))
            if not is_probe:
                page_index = _PageIndex(sets)
            if is_probe or replica == 0:
                yield page_index.links(sets, threshold)

    return map(pa.concat_batches, batched(iter_summaries(), 256))
