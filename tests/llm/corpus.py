"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "fingerprint",
        "component_id",
        "digest",
        "_digest",
        "__digest",
        "found",
        "_found",
        "row",
        "_row",
        "_rank",
    ),
    *(
        "_dropped",
        "_parts",
        "lines",
        "label",
        "score",
        "spans",
        "weight",
        "bucket",
        "ahead",
        "a.b",
        "two words",
    ),
)
_SYLLABLES = "ka lo mi ne su ta vo ri pe du ba zé gü".split()
_STOP_WORDS = "the of and to in".split()


def word(rng: Random) -> str:
    """Generate a word from random syllables."""
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def make_words(rng: Random, count: int) -> list[str]:
    """Generate random words, about 30% of which are stop words."""
    return [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word(rng)
        for _ in range(count)
    ]


def make_sentence(rng: Random) -> str:
    """Generate a capitalized sentence ending in a period."""
    return (
        " ".join([word(rng), *make_words(rng, rng.randint(6, 14))]).capitalize() + "."
    )


def prose(rng: Random, num_lines: int = 4) -> str:
    """Generate text with three sentences per line."""
    return "\n".join(
        " ".join(make_sentence(rng) for _ in range(3)) for _ in range(num_lines)
    )


LONG_TEXT = prose(Random(0), 2500)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇODE 霧 𝒬\x00\r\n\r\nİ ΣΑΣ é",
    "x" * 50_000,
    LONG_TEXT,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, alternating between null and non-null columns."""
    return df.withColumns(
        {
            name: lit(name if n % 2 else None).cast("string")
            for n, name in enumerate(CONFLICTING_COLUMNS)
        }
    )


def collect_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``, with nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def to_multiset(df: DataFrame) -> list[str]:
    """Collect rows as sorted strings for order-independent comparison, preserving duplicates."""
    return sorted(map(repr, df.collect()))
