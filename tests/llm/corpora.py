"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column and lambda variable names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key size root fingerprint spans body score label statistics kept words host vector".split()


def make_sentence(seed: int, num_words: int) -> str:
    """Generate a deterministic sentence of random words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents from a single source, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'unrelated' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n", "web"),
    (None, make_sentence(1, 60), "books"),
    (None, None, None),
    (4, make_sentence(2, 60), "web"),
    (4, make_sentence(2, 60), "web"),
    (5, make_sentence(2, 60), None),
    (6, "Zwölf 😀 ÉCOLE 漢字 \x00 <|endoftext|>", "books"),
    (7, make_sentence(3, 30_000), "books"),
]
