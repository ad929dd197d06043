"""Byte-level BPE encoding that encodes each distinct pre-token run only once.

The tokenizer first splits text into pre-tokens, which never span the boundary between a visible
character and the whitespace after it. Text can therefore be split at these boundaries into *runs*
(typically a space and a word), whose concatenated tokens exactly match those of the whole text.
"""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.arrays import lengths_to_offsets
from orderlake.llm.batches import binary_array, flat_bytes, list_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_RUNS = 400_000
_RUNS_PER_CALL = 64

# The last two UTF-8 bytes of each non-ASCII whitespace character. All are below U+3001.
_MULTIBYTE_SPACE_SUFFIXES = np.array(
    [
        int.from_bytes(c.encode()[-2:])
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON definition, by default from ``$TOKENIZER_DIR``.

    The definition is shipped with the job, so only the calling machine needs the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(
            f"{file} is not a byte-level tokenizer that leaves its input unchanged."
        )
    return definition


def split_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of runs, and return it with each text's offset into it."""
    data, text_offsets = flat_bytes(texts)
    is_boundary = _run_boundary_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class RunEncoder:
    """Per-task encoder with a bounded cache of encoded runs."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._runs = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, runs: pa.Array) -> pa.ListArray:
        """Return the token ids of each run."""
        if len(self._runs) > _CACHED_RUNS:
            self._runs, self._ids = (
                self._runs[: _CACHED_RUNS // 2],
                self._ids[: _CACHED_RUNS // 2],
            )
        n_cached = len(self._runs)
        dict_encoded = pa.concat_arrays([self._runs, runs]).dictionary_encode()
        self._runs = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._runs[n_cached:])]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _encode_new(self, runs: pa.Array) -> pa.ListArray:
        """Encode uncached runs, concatenated where safe, then split the tokens by byte length."""
        data, offsets = flat_bytes(runs)
        is_chunk_boundary = ~_run_boundary_mask(data)[offsets]
        is_chunk_boundary[::_RUNS_PER_CALL] = True
        chunks = [
            data[a:b].tobytes().decode()
            for a, b in pairwise(offsets[is_chunk_boundary].tolist())
        ]
        ids: list[int] = []
        for text in chunks:
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        tokens = np.array(ids, np.uint32)
        return list_array(
            tokens,
            np.searchsorted(lengths_to_offsets(self._token_bytes[tokens]), offsets),
        )


def _run_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag ASCII whitespace bytes that follow a visible character, with an extra entry for the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    return is_boundary
