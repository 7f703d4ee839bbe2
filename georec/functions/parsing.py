"""Strict parsing of raw input text.

Spark's CSV and JSON readers accept input that a loader must flag as malformed, such as ``NaN``, a
date without a time, extra fields or trailing text after a JSON object. These functions return null
instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Contents of a quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'

_INTEGER = r"[+-]?[0-9]++"
STRICT_FORMAT_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of fields, with null for empty fields.

    An unterminated quoted field extends to the end of the line.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.transform(
        F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ",")), _unquote
    )


def _unquote(field: Column) -> Column:
    simple_value = F.substring_index(F.substr(field, F.lit(2)), '"', 1)
    quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    trailing_text = F.substr(field, F.length(quoted_text) + 3)
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(F.locate('"', field, 2) == F.length(field), simple_value)
        .otherwise(
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
        )
    )


def matches_strict_format(text: Column, data_type: str) -> Column:
    """Return whether ``text`` matches the strict ``data_type`` format, ignoring space padding."""
    return text.rlike(rf"\A *+{STRICT_FORMAT_PATTERNS[data_type]} *+\z")


def parse_strict(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null if it fails the strict format or is out of range."""
    value = F.when(matches_strict_format(text, data_type), text).try_cast(data_type)
    return (
        F.when(F.abs(value) < float("inf"), value) if data_type == "double" else value
    )


def parse_json_object(line: Column, schema: StructType) -> Column:
    """Parse ``line`` into a ``schema`` struct; null unless it is exactly one JSON object.

    The line is wrapped in a two-element array. The second element is a sentinel holding the line's
    MD5 digest, which the parser only reaches if there is no trailing text after the object.
    """
    digest = F.md5(line)
    wrapped = F.concat(F.lit("["), line, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    element_schema = StructType([*schema.fields, StructField("_seal", StringType())])
    parsed = F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.get(pair, 1)["_seal"] == digest), F.get(pair, 0)
        )

    # Bind the parsed value to a lambda variable so it is evaluated once rather than three times.
    return F.transform(F.array(parsed), extract_if_valid)[0]
