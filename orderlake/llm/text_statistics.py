"""Per-row text statistics for quality filtering, computed with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.columns import let, lines_of, trim_line, split_words

SYMBOLS = "#*$%&|<>"

# A word counts as repeated if it is part of an n-gram of this size that occurs more than once.
_WINDOW_WORDS = 3
_POSITION_BITS = 32


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null or empty text.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` is their total length.
    ``n_symbols`` counts characters in ``SYMBOLS``, ``n_dup_lines`` non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` words in any occurrence of a repeated trigram. The other
    fields are ``n_distinct_words``, ``n_lines`` (non-blank), ``n_capitals`` and ``n_non_letters``
    (excluding whitespace).
    """

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        other_chars = parsed["unusual"]
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(other_chars, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(other_chars, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(other_chars, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    text = F.coalesce(text, F.lit(""))
    # Strip lowercase ASCII letters and spaces once, so the three regex counts scan less text.
    parsed = F.struct(
        split_words(text).alias("words"),
        F.filter(lines_of(text), lambda line: trim_line(line) != "").alias("lines"),
        F.concat_ws("", F.regexp_extract_all(text, F.lit("[^a-z ]+"), 0)).alias(
            "unusual"
        ),
    )
    return let(parsed, compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash and comparing text only on hash matches."""

    def encode_key(ngram: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(ngram), _POSITION_BITS).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    n_ngrams = F.size(words) - _WINDOW_WORDS + 1
    shifted = (F.slice(words, offset + 1, n_ngrams) for offset in range(_WINDOW_WORDS))
    keys = F.transform(F.arrays_zip(*shifted), encode_key)
    candidates = _filter_duplicate_keys(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, decode_key), lambda ngram: ngram["words"]
    )
    count = let(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. ``key_fn`` must return the leading sort key."""

    def matches_neighbour(row: Column) -> Column:
        prev_key, key, next_key = (
            key_fn(row[name]) for name in ("earlier", "item", "later")
        )
        return (key == prev_key) | (key == next_key)

    def filter_sorted(sorted_items: Column) -> Column:
        prev_items = F.concat(F.array(F.lit(None)), sorted_items).alias("earlier")
        next_items = F.slice(sorted_items, 2, F.size(sorted_items)).alias("later")
        return F.filter(
            F.arrays_zip(prev_items, sorted_items.alias("item"), next_items),
            matches_neighbour,
        )["item"]

    return let(F.sort_array(items), filter_sorted)
