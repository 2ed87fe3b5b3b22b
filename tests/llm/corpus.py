"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = (
    "ba",
    "ker",
    "lo",
    "min",
    "tré",
    "sul",
    "ga",
    "non",
    "zü",
    "pe",
    "thi",
    "ro",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "salt",
    "score",
    "kind",
    "spans",
    "rank",
    "position",
    "cell",
    "label",
    "length",
    "part",
    "size",
    "repeat",
    "edits",
    "quality",
    "vertex",
    "item",
    "kept",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long texts, ties, duplicates and one ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, random_text(4, 60)),
        (4, random_text(4, 60)),
        (5, random_text(4, 60)),
        (6, random_text(6, 30_000)),
        (7, random_text(7, 20)),
        (7, random_text(8, 20)),
        (-8, "naïve 😀 \x00 текст 漢字 é"),
        (2**62, "x" * 5000),
        (None, random_text(9, 40)),
        (None, random_text(4, 60)),
        (None, None),
    ]


def table(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra, partly null columns to expose column name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )
    return docs.withColumns(
        {name: F.when(F.col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMNS}
    )


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*columns or rows.columns).collect()))
