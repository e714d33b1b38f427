"""Small test corpora covering edge cases. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import create_small_dataframe

Rows = Sequence[tuple[int | None, str | None]]

# Internal and output column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "doc version document own_doc own_version spans runs lines result found fingerprint cluster turn block label "
    "digest weight score threshold strength paragraph grams n_words n_removed row number item a.b"
).split()

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate synthetic text with about eight words per line and skewed word frequencies."""
    rng = random.Random(seed)
    syllables = ["ka", "Lo", "mi", "né", "tu", "ßa", "ri", "o"]
    word_ids = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    words = [
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    ]
    return "".join(
        word + (".\n" if rng.random() < 1 / 8 else " ") for word in words
    ).strip()


def edge_case_rows() -> list[tuple[int, str | None]]:
    """Return rows with unique IDs: null, empty, long and periodic texts, exact and near duplicates, shared passages."""
    base = generate_text(1, 300)
    passage = generate_text(2, 70)
    texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "One  two\tthree",
            "a b \x00 \x1c İ É \U0001f600",
            "x" * 5000,
        ],
        *[
            base,
            base,
            base.upper(),
            base.replace(" ", "  ").replace("\n", "\r\n"),
            base + " more",
            base[200:],
        ],
        *[
            f"{generate_text(10 + n, 40)}\n{passage}\n{generate_text(30 + n, 5 * n)}"
            for n in range(8)
        ],
        *[
            "la " * 19,
            "la " * 20,
            "la " * 70,
            "ho hum " * 40,
            "a b c d e f g\n" * 12,
            "\n\n".join(base.split("\n")),
        ],
        *[generate_text(50 + n, 150, vocabulary=3) for n in range(4)],
        generate_text(3, 30_000) + " " + passage,
        *[generate_text(100 + n, 20 + 7 * n) for n in range(20)],
    ]
    doc_ids = random.Random(0).sample(range(-20, 10**6), len(texts) - 1) + [2**62]
    return list(zip(doc_ids, texts))


def make_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns that test for name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])
