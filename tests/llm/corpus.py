"""Small synthetic corpora, including edge cases that every operator must handle."""

import os
import random
import re
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.functions.frames import create_literal_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "spans",
        "length",
        "start",
        "end",
        "version",
        "row_key",
        "_row_key",
        "rank",
        "score",
        "id",
    ),
    *(
        "fingerprint",
        "n_words",
        "n_tokens",
        "kept",
        "verdict",
        "reference",
        "words",
        "training",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Ünïcode   ÉTÉ   naïve 漢字 🙂🙂 é İß\x00 end\n",
    "  two  spaces\r\nand a\ttab \n\n",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / (rank + 1) for rank in range(vocab_size)]
    return " ".join(
        random.Random(seed).choices(_build_vocabulary(vocab_size), weights, k=num_words)
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs from 1 and add edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], 1))
    return [*rows, rows[0], (2, texts[-1] + " tail"), (None, texts[0])]


def documents(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_literal_df(spark, rows, schema).coalesce(3).select("*", *extra_columns)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if ``lower`` is set."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    """Return the token IDs from encoding each full text with the ``tokenizers`` library."""
    return [
        _tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def _build_vocabulary(size: int) -> list[str]:
    rng = random.Random(size)
    return [
        "".join(rng.choices("etaoinshrdlu", k=2 + rank % 7)) for rank in range(size)
    ]
