"""Helpers for building and inspecting small test corpora."""

import random

from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.tables import load_table
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "naïve ÉCOLE Straße İstanbul ΟΔΟΣ é     \x1c\x85 日本語 🙂",
    "nul \x00 inside﻿ and a mark",
]


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from (id, text) pairs, or from texts with ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def load_texts(spark, tables):
    """Return the (doc_id, text) pairs from a dataset's documents table."""
    return collect_rows(
        load_table(spark, tables.path, "documents").select("doc_id", "text")
    )


def collect_by_id(df, *columns):
    """Collect a dict mapping ``doc_id`` to a column value, or to a tuple for multiple columns."""
    rows = collect_rows(df.select("doc_id", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def random_prose(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
