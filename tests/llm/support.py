"""Builders for small test corpora. All texts, including credentials and insults, are synthetic."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "row",
    "count",
    "score",
    "position",
    "runs",
    "label",
    "size",
    "a.b",
]
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe zo é ñu".split()


def generate_text(seed, n_words, line_words=None):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = []
    for word_number in range(1, n_words + 1):
        parts.append("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))))
        ends_line = line_words and word_number % line_words == 0
        parts.append(".\n" if ends_line else ". " if rng.random() < 0.1 else " ")
    return "".join(parts).rstrip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark, texts):
    """Build a documents DataFrame from texts (IDs start at 0) or (id, text, lang, source) tuples."""
    records = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    full_records = [
        (*row, "en", "web")[:4] if len(row) == 2 else row for row in records
    ]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, row[1] and len(row[1]) or 0) for row in full_records],
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    duplicate_row = (7, generate_text("twice", 90, 30), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t\n", "en", None),
        (4, "😀 solo", "en", "web"),
        (5, generate_text("long", 40_000, 100), "fr", "books"),
        (6, generate_text("first", 80, 20), "en", "web"),
        (6, generate_text("second", 80, 20), "en", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 70, 35), "en", "web"),
        (None, None, None, None),
    ]


def make_edge_case_corpus(spark, records=None):
    """Build a corpus from `records` (default: the edge-case rows) and add CONFLICTING_COLUMNS."""
    docs = corpus(spark, make_edge_case_rows() if records is None else records)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(records):
    """Sort tuples with nulls first, matching the order of `tests.support.rows`."""
    return sorted(records, key=lambda row: [(x is not None, x) for x in row])
