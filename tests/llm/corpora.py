"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that could collide with operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "_digest",
        "__digest",
        "size",
        "_size",
        "start",
        "count",
        "group",
        "block",
    ),
    *("node", "bucket", "_found", "_verdict", "_scan", "_part", "value", "host", "a.b"),
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return table(spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add literal columns with conflicting names, plus a map column Spark cannot hash or sort."""
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_names)
    }
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged in every row and column names are unique."""
    assert rows
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert len(rows[0].__fields__) == len(set(rows[0].__fields__))
