"""Read and parse delivered files as rows of ``line_id, file_name, line_no, raw_line``.

The parsers preserve these four columns and add the typed columns and an ``is_malformed`` flag.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from georec.functions import parsing
from georec.plans.joins import lookup_join
from georec.plans.lineage import materialize, materialize_with_metrics
from georec.sources import schemas

LINE_COLUMNS = schemas.DELIVERED_LINES.names
LINE_IDS_PER_SECOND = 2**31

# Sentinel that the source feeds use for a missing value.
NULL_TOKEN = "NULL"
_NULL_VALUE_PATTERN = rf"\A *+(?:{NULL_TOKEN})? *+\z"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def read_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read text files as numbered raw lines. Large files are read and numbered block by block.

    ``file_name`` is the full path, so same-named files in different directories do not collide.
    Files whose ``file_name`` is in ``skip`` are not opened. The high bits of ``line_id`` hold the
    file's modification time in seconds, so IDs increase in arrival order even across calls.
    """
    text_df = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    if skip is not None:
        all_files = (
            spark.read.format("binaryFile")
            .load(path)
            .select(file_path.alias("file_name"))
        )
        # Safe to collect: no larger than the file listing Spark already holds for any read.
        new_files = all_files.join(skip, "file_name", "left_anti").collect()
        text_df = text_df.filter(file_path.isin([row.file_name for row in new_files]))

    block_keys = ["file_modification_time", "file_path", "file_block_start"]
    raw_lines = materialize(
        text_df.select(
            *[f"_metadata.{name}" for name in block_keys],
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )

    def count_preceding_lines(partition_col: Column | str) -> Column:
        return F.sum("lines").over(
            Window.partitionBy(partition_col).orderBy(*block_keys)
        ) - F.col("lines")

    mtime = F.unix_seconds("file_modification_time")
    block_offsets = (
        raw_lines.groupBy(*block_keys)
        .agg((1 - F.min("serial")).alias("shift"), F.count("*").alias("lines"))
        .select(
            *block_keys,
            (F.col("shift") + count_preceding_lines("file_path")).alias("to_line_no"),
            (
                F.col("shift")
                + count_preceding_lines(mtime)
                + mtime * LINE_IDS_PER_SECOND
            ).alias("to_id"),
        )
    )
    return lookup_join(raw_lines, block_offsets, block_keys).select(
        (F.col("serial") + F.col("to_id")).alias("line_id"),
        F.col("file_path").alias("file_name"),
        (F.col("serial") + F.col("to_line_no")).cast("int").alias("line_no"),
        "raw_line",
    )


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    header: bool,
    null_word_in_text: bool = False,
) -> DataFrame:
    """Parse non-blank CSV lines into ``schema`` by position and add ``field_count``.

    A line with the wrong field count or an unparseable field is flagged as malformed, but its
    other fields are retained. Empty fields become null. So does the ``NULL`` token, although in
    string columns only when ``null_word_in_text`` is set.
    """
    records = _drop_blank_lines(lines.filter(F.col("line_no") > 1) if header else lines)
    tokenized = records.withColumn("fields", parsing.csv_fields(F.col("raw_line")))

    parsed_cols = {}
    is_malformed = F.size("fields") != len(schema)
    for position, field in enumerate(schema):
        text = F.get("fields", position)
        data_type = field.dataType.simpleString()
        if data_type == "string":
            parsed_cols[field.name] = (
                F.when(text != NULL_TOKEN, text) if null_word_in_text else text
            )
        else:
            parsed_cols[field.name] = parsing.parse_strict(text, data_type)
            is_malformed |= F.col(field.name).isNull() & ~text.rlike(
                _NULL_VALUE_PATTERN
            )
    return tokenized.withColumns(parsed_cols).select(
        *LINE_COLUMNS,
        *schema.names,
        F.size("fields").alias("field_count"),
        F.coalesce(is_malformed, F.lit(False)).alias("is_malformed"),
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines as products. Lines that are not JSON objects yield all-null fields."""
    record = parsing.parse_json_object(F.col("raw_line"), schemas.PRODUCT_JSON)
    name_pairs = zip(
        schemas.PRODUCT_JSON.names, schemas.PRODUCT_META.names, strict=True
    )
    fields = [F.col("record")[json_name].alias(name) for json_name, name in name_pairs]
    records = _drop_blank_lines(lines).withColumn("record", record)
    return records.select(
        *LINE_COLUMNS, *fields, F.col("record").isNull().alias("is_malformed")
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the narrowest ``inferred_type`` and ``num_values`` per CSV file and header column."""
    column_keys = ["file_name", "column_pos"]

    def explode_fields(df: DataFrame) -> DataFrame:
        exploded = F.posexplode(parsing.csv_fields(F.col("raw_line"))).alias(
            "position", "text"
        )
        return df.select("file_name", exploded).withColumn(
            "column_pos", F.col("position") + 1
        )

    first_line = F.min_by("raw_line", "line_id").alias("raw_line")
    headers = explode_fields(lines.groupBy("file_name").agg(first_line))
    column_stats = (
        explode_fields(lines.filter(F.col("line_no") > 1))
        .groupBy(*column_keys)
        .agg(
            F.max(_narrowest_type_index(F.col("text"))).alias("width"),
            F.count("text").alias("num_values"),
        )
    )
    type_name = F.get(F.lit(list(INFERRED_TYPES)), "width")
    return headers.join(column_stats, column_keys, "left").select(
        *column_keys,
        F.coalesce("text", F.lit("")).alias("column_name"),
        F.coalesce(type_name, F.lit("string")).alias("inferred_type"),
        F.zeroifnull("num_values").alias("num_values"),
    )


def split_into_batches(lines: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` batches of whole files, in arrival order."""
    arrivals, id_bounds = materialize_with_metrics(
        lines.groupBy("file_name").agg(F.min("line_id").alias("arrival")),
        first=F.zeroifnull(F.min("arrival")),
        last=F.zeroifnull(F.max("arrival")),
    )
    relative_pos = (F.col("arrival") - id_bounds["first"]) / max(
        id_bounds["last"] - id_bounds["first"], 1
    )
    batch_index = F.least(F.floor(relative_pos * num_batches), F.lit(num_batches - 1))
    return [
        lookup_join(lines, arrivals.filter(batch_index == i), "file_name", "left_semi")
        for i in range(num_batches)
    ]


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.trim("raw_line") != "")


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first matching type in ``INFERRED_TYPES``, or null for null input."""
    return (
        F.when(parsing.parse_strict(text, "int").isNotNull(), 0)
        .when(parsing.parse_strict(text, "bigint").isNotNull(), 1)
        .when(parsing.matches_strict_format(text, "double"), 2)
        .when(text.isNotNull(), 3)
    )
