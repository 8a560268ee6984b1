"""Synthetic test documents, including edge cases."""

import random
import re
from collections import Counter

# Column names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "score",
    "n_words",
    "spans",
    "fingerprint",
    "count",
    "high",
    "_salt",
    "overlap",
    "start",
)


def random_text(n_words: int, seed: int) -> str:
    """Generate random text that is unlikely to contain repeated word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Two  WORDS"),
    (9006, "12 345 ... !!!"),
    (
        9007,
        "ÉCOLE İstanbul ΟΔΟΣ é a   b 漢字かな。 😀\x00\x1c <|endoftext|>  <|endoftext|>it's",
    ),
    (9008, random_text(9000, 1)),
    (9009, "x" * 40_000),
    (9010, "la " * 3000),
    (9011, "A row that is there twice\nwith two lines of text"),
    (9011, "A row that is there twice\nwith two lines of text"),
    (9012, "One id, a first text"),
    (9012, "One id, but quite another text"),
    (-5, "A negative id"),
    (None, "A row without an id"),
]


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        partitions
    )
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def row_multiset(df, *columns) -> Counter:
    """Collect the selected columns as a multiset of rows, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
