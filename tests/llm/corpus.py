"""Small test corpora. All text, including the toxic examples, is synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own output and intermediate columns.
CLASHING_COLUMNS = (
    "id key row line lines site size score spans label toxic part block page position positions "
    "removed tree edits copies count kept taken n_words n_tokens n_removed_lines component_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "1234 !?",
    "\x00 nul\x00",
    "É İ ß Ǆ \u00a0 \u3000 \u0301 \U0001f600",
    "x" * 50_000,
]


def random_text(rng, length, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def make_long_text():
    return random_text(Random(0), 60_000)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text), (id, text, lang) or (id, text, lang, source) rows."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return make_df(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})
