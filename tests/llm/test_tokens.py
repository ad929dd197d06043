"""Tests for encoding, incremental token counting and packing against full-text tokenization."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.encoder import RunEncoder, read_tokenizer, split_runs
from orderlake.llm.packing import (
    PackingOptions,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from orderlake.llm.token_counts import EDITS_TYPE, count_tokens
from tests.helpers import make_df, collect_sorted, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    with_clashing_columns,
)

# Synthetic fragments that exercise error-prone pre-tokenization boundaries.
FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b",
    *["'s", "'", "ll", "word", " the", "É", "à", "語", "12", ".", "\U0001f600"],
    *["<|endoftext|>", "<|"],
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def random_fragment_text(random, max_fragments):
    return "".join(random.choices(FRAGMENTS, k=random.randint(0, max_fragments)))


def apply_edits(text, edits):
    text = text or ""
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_run_encoder_matches_full_text_encoding(encode, monkeypatch):
    monkeypatch.setattr("orderlake.llm.encoder._CACHED_RUNS", 500)
    random = Random(0)
    encoder = RunEncoder(read_tokenizer())
    for texts in (
        [],
        [""],
        *([random_fragment_text(random, 30) for _ in range(800)] for _ in range(3)),
    ):
        runs, offsets = split_runs(pa.array(texts, pa.string()))
        ids = encoder.encode(runs).to_pylist()
        assert [sum(ids[a:b], []) for a, b in zip(offsets, offsets[1:])] == list(
            map(encode, texts)
        )


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_incremental_counts_are_exact_with_persisted_tree(spark, tmp_path, encode):
    random = Random(1)

    def generate_edits():
        sizes = random.choices([0, 1, 3, 40, 400], k=random.randint(0, 8))
        return [
            (
                random.randint(0, 400),
                n,
                random_fragment_text(random, random.choice(sizes)),
            )
            for n in sizes
        ]

    rows = [
        (n, random_fragment_text(random, 200), generate_edits(), generate_edits())
        for n in range(300)
    ]
    schema = f"doc_id long, text string, first {EDITS_TYPE}, second {EDITS_TYPE}"
    docs = make_df(spark, rows, schema).coalesce(2)
    count_tokens(docs, F.col("first")).write.parquet(str(tmp_path / "trees"))
    reloaded_df = spark.read.parquet(str(tmp_path / "trees")).join(
        docs.drop("text"), "doc_id"
    )
    counts_df = count_tokens(reloaded_df, F.col("second"), F.col("tree"))
    expected = []
    for doc_id, text, first_edits, second_edits in rows:
        before = apply_edits(text, first_edits)
        after = apply_edits(text, first_edits + second_edits)
        expected.append((doc_id, after, len(encode(before)), len(encode(after))))
    assert (
        collect_sorted(counts_df, "doc_id", "text", "n_tokens_before", "n_tokens")
        == expected
    )


def test_edit_to_long_text_reencodes_only_nearby_characters(spark, encode):
    rows = [(1, make_long_text(), [(100_000, 2, "new words")])]
    docs = make_df(spark, rows, f"doc_id long, text string, edits {EDITS_TYPE}")
    ((n_tokens, reencoded_chars),) = collect_tuples(
        count_tokens(docs, F.col("edits")), "n_tokens", "reencoded_chars"
    )
    assert (
        n_tokens == len(encode(apply_edits(*rows[0][1:]))) and 9 < reencoded_chars < 120
    )


def test_count_tokens_handles_malformed_edits_and_stale_tree(spark, encode):
    edits = [None, (None, 1, "x"), (-2, 3, None), (99, None, " end"), (1, -5, "-")]
    docs = make_df(
        spark, [(1, "abc def", edits)], f"doc_id long, text string, edits {EDITS_TYPE}"
    )
    stale_tree = F.lit(np.array([0, 0, 3, 9], "<i4").tobytes())
    counts_df = count_tokens(docs, F.col("edits"), stale_tree)
    assert collect_tuples(counts_df, "text", "n_edits", "n_tokens") == [
        ("b-c def end", 3, 5)
    ]


def test_edge_case_rows_are_counted_independently(spark, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    counts_df = count_tokens(with_clashing_columns(make_documents_df(spark, rows)))
    expected = Counter((doc_id, len(encode(text))) for doc_id, text in rows)
    assert Counter(collect_tuples(counts_df, "doc_id", "n_tokens")) == expected


def assert_gapless(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity; return the padding ratio."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sum(sequences[sequence_id]) and 0 < length <= capacity - offset
        sequences[sequence_id].append(length)
    return 1 - sum(map(sum, sequences.values())) / (capacity * len(sequences))


def test_sample_documents_are_packed_losslessly_with_little_padding(
    spark, data_dir, encode
):
    texts = dict(
        collect_tuples(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    pieces = collect_sorted(queries.packed_sequences(spark, data_dir))
    ids = {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert assert_gapless([(row[5], row[6], row[2]) for row in pieces], 2048) < 0.005


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encode):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text()]),
        (None, "no id"),
        (3, "one"),
    ]
    options = PackingOptions(capacity=64, end_id=50256, window_bytes=1000)
    pieces = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)), options=options
    )
    sequences = dict(collect_tuples(assemble_sequences(pieces), "sequence_id", "ids"))
    placements = collect_tuples(pieces, "sequence_id", "offset", "length")
    restored_ids = []
    for sequence_id, offset, length in placements:
        restored_ids += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert restored_ids == [
        token for _, text in rows for token in [*encode(text), 50256]
    ]
    assert_gapless(placements, 64)


def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity():
    options = PackingOptions(capacity=12, attention_weight=1, least_gap=1)
    # The first sequence (7 tokens) costs 56; the second (4 + 4) has more tokens but costs only 40.
    assert place_pieces([4, 7, 2, 4, 1], options)[:, 3].tolist() == [1, 0, 1, 1, 1]


def test_packing_balances_costs_better_than_first_fit_decreasing():
    options = PackingOptions()
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.7, 0.8, 3000)
        .astype(int)
        .clip(1, 2000)
        .tolist()
    )
    used_capacity, costs = np.zeros((2, len(lengths)))
    for length in sorted(lengths, reverse=True):
        sequence_id = np.argmax(used_capacity + length <= options.capacity)
        used_capacity[sequence_id] += length
        costs[sequence_id] += options.cost(length)
    _, _, length, sequence_id, _ = place_pieces(lengths, options).T
    assert (
        np.bincount(sequence_id, options.cost(length)).std()
        < 0.9 * costs[used_capacity > 0][:-1].std()
    )


@pytest.mark.parametrize("operator", [count_tokens, pack_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_tuples(operator(make_documents_df(spark, []))) == []
