"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a numeric sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text, as defined by ``words``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, " ")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def row_hash() -> Column:
    """Hash all columns of a row, regardless of their names and types."""
    return F.xxhash64(F.struct("*").cast("string"))


def is_first_row(keys: Sequence[str], order_by: str) -> Column:
    """Flag exactly one row per ``keys`` group: the first when sorted by ``order_by``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1


def temp_column_names(df: DataFrame, *labels: str) -> list[str]:
    """Generate temporary column names that do not collide with any column of ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + label for label in labels]


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, overwriting any with the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )
