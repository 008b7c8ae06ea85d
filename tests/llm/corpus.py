"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.llm.queries import TABLE_SCHEMAS
from riskloom.sources.tables import create_local_df

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_key",
        "_part",
        "_verdict",
        "_identity",
        "doc",
        "row",
        "rest",
        "node",
        "key",
        "place",
        "origin",
        "block",
    ),
    *("size", "weight", "label", "start", "part", "digest", "tree", "draw", "a.b"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï 😀 no break  a\x00b \x1c\x85",
    "x" * 5000,
    "a b c",
    "a b b c",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random pronounceable words that rarely repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(num_words)
    ]


def apply_random_edits(words: list[str], seed: int, changes: int) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(changes):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, sources=None, langs=None) -> DataFrame:
    """Create a DataFrame of documents. Each text may be a string or a list of words."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    nulls = [None] * len(texts)
    columns = (
        ids or range(len(texts)),
        texts,
        langs or nulls,
        sources or nulls,
        [len(text or "") for text in texts],
    )
    return create_local_df(
        spark, zip(*columns, strict=True), TABLE_SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ],
    )


def are_conflicting_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
