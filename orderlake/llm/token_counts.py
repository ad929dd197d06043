"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a few whole pre-tokens, and every node stores the
character and token counts of its subtree. An edit finds the affected leaves by character offset,
including one extra character on each side, since those determine whether a leaf boundary is still a
pre-token boundary. Only these leaves are re-encoded, and their ancestors' sums are updated.

Trees are stored in a binary column alongside the text, so they can be persisted and updated in a
later job. Rows are processed independently, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from orderlake.llm.batches import map_batches, sanitize_text, chunk_text_batches
from orderlake.llm.encoder import RunEncoder, read_tokenizer, split_runs

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TREE_SCHEMA = """doc_id long, text string, tree binary, n_tokens long, n_tokens_before long,
    n_edits long, reencoded_chars long"""
_RUNS_PER_LEAF = 8
_MAX_GROWN_LEAF_LENGTH = 256
_WINDOW_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens in documents (``doc_id``, ``text``), then apply ``edits`` and update the counts.

    ``tree`` is the ``tree`` column of a previous result; if null or omitted, it is built by
    encoding the full text. ``edits`` has type ``EDITS_TYPE`` and is applied in order: each edit
    replaces ``length`` characters at the zero-based offset ``start`` of the current text.

    Returns ``doc_id``, the edited ``text``, its ``tree`` and ``n_tokens``, followed by
    ``n_tokens_before``, ``n_edits`` and ``reencoded_chars`` (characters re-encoded for the edits).

    Each input row produces one output row, regardless of id. Null text is treated as empty and has
    no tokens. Edits with a null start are skipped, a null length or replacement is treated as
    empty, and ranges are clamped to the text. A tree whose length differs from the text is rebuilt.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        (F.lit(None) if tree is None else tree).cast("binary").alias("tree"),
        (F.lit(None) if edits is None else edits).cast(EDITS_TYPE).alias("edits"),
    )
    return map_batches(
        rows,
        partial(_count_token_batches, definition=read_tokenizer(tokenizer_file)),
        _TREE_SCHEMA,
    )


class TokenTree:
    """Array-backed segment tree of (characters, tokens) counts.

    The root is row 1, and row ``i`` is the sum of rows ``2i`` and ``2i + 1``.
    """

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            level, width = sums[width : 2 * width], width // 2
            sums[width : 2 * width] = level[::2] + level[1::2]
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_chars(self) -> int:
        return self._sums.item(1, 0)

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, 1)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (row, start, end) of the leaf at a character position, clamped to the text."""
        position = max(min(position, self.n_chars - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self._sums):
            node *= 2
            if position >= (middle := start + self._sums.item(node, 0)):
                node, start = node + 1, middle
        return node, start, start + self._sums.item(node, 0)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace the leaves in rows ``first`` to ``last``, inclusive.

        Extra leaves are merged into the last slot if it stays within the length limit. Otherwise
        the tree is rebuilt from its leaves, which also requires no re-encoding.
        """
        n_slots = last - first + 1
        head = leaves[: n_slots - 1]
        merged_tail = leaves[n_slots - 1 :].sum(axis=0)
        if len(leaves) > n_slots and merged_tail[0] > _MAX_GROWN_LEAF_LENGTH:
            before = self._sums[len(self._sums) // 2 : first]
            after = self._sums[last + 1 :]
            leaves = np.concatenate([before, leaves, after])
            self._sums = self.over(leaves[leaves[:, 0] > 0])._sums
            return
        self._sums[first:last] = 0
        self._sums[first : first + len(head)] = head
        self._sums[last] = merged_tail
        while first > 1:
            first, last = first // 2, last // 2
            children = self._sums[2 * first : 2 * last + 2]
            self._sums[first : last + 1] = children[::2] + children[1::2]


@dataclass
class _EditState:
    """Mutable state of a document while its edits are applied."""

    text: str
    tree: TokenTree | None
    edits: list[dict]
    reencoded_chars: int = 0

    def apply(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit and return the first and last stale leaf rows and the range's new text."""
        start = min(max(edit["start"], 0), len(self.text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(self.text))
        first, left, _ = self.tree.leaf_at(start - 1)
        last, _, right = self.tree.leaf_at(end)
        region = (
            self.text[left:start] + (edit["replacement"] or "") + self.text[end:right]
        )
        self.text = self.text[:left] + region + self.text[right:]
        self.reencoded_chars += len(region)
        return first, last, region


def _count_token_batches(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in chunk_text_batches(batches, _WINDOW_BYTES):
        encoder = encoder or RunEncoder(definition)
        states = _init_edit_states(chunk, encoder)
        tokens_before = [state.tree.n_tokens for state in states]
        _apply_edits(states, encoder)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": [state.text for state in states],
                "tree": [state.tree.to_bytes() for state in states],
                "n_tokens": [state.tree.n_tokens for state in states],
                "n_tokens_before": tokens_before,
                "n_edits": [len(state.edits) for state in states],
                "reencoded_chars": [state.reencoded_chars for state in states],
            }
        )


def _init_edit_states(chunk: pa.RecordBatch, encoder: RunEncoder) -> list[_EditState]:
    states = [
        _EditState(
            row["text"],
            TokenTree.from_bytes(row["tree"]) if row["tree"] else None,
            [edit for edit in row["edits"] or () if edit and edit["start"] is not None],
        )
        for row in chunk.to_pylist()
    ]
    to_build = [
        state
        for state in states
        if not state.tree or state.tree.n_chars != len(state.text)
    ]
    for state, leaves in zip(
        to_build, _build_leaves([state.text for state in to_build], encoder)
    ):
        state.tree = TokenTree.over(leaves)
    return states


def _apply_edits(states: list[_EditState], encoder: RunEncoder) -> None:
    """Apply edits in rounds of one per document, so each round's regions are encoded as a batch."""
    edit_index = 0
    while states := [state for state in states if len(state.edits) > edit_index]:
        stale_ranges = [state.apply(state.edits[edit_index]) for state in states]
        new_leaves = _build_leaves([region for _, _, region in stale_ranges], encoder)
        for state, (first, last, _), leaves in zip(states, stale_ranges, new_leaves):
            state.tree.replace(first, last, leaves)
        edit_index += 1


def _build_leaves(texts: list[str], encoder: RunEncoder) -> list[np.ndarray]:
    """Return the per-leaf (characters, tokens) counts for each text."""
    runs, offsets = split_runs(pa.array(texts, pa.string()))
    run_sizes = np.column_stack(
        [pc.utf8_length(runs), encoder.encode(runs).value_lengths()]
    )
    n_leaves = -(-np.diff(offsets) // _RUNS_PER_LEAF)
    leaf_starts = np.repeat(offsets[:-1], n_leaves) + _RUNS_PER_LEAF * concat_ranges(
        0 * n_leaves, n_leaves
    )
    leaves = run_sums(run_sizes, np.append(leaf_starts, len(runs)))
    return [
        leaves[start:end]
        for start, end in pairwise(lengths_to_offsets(n_leaves).tolist())
    ]
