"""Read and restore directories of CSV files with header rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    from_csv,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from starmart.operators.constraints import first_violated_rule
from starmart.operators.joins import lookup
from starmart.operators.relational import union_all
from starmart.session import checkpoint, work_folder, write_and_reread

LINES_PER_FILE = 250_000

# Matches a quoted field, or an unquoted one up to the next comma. Possessive quantifiers prevent backtracking, so a
# line of any length is validated in a single pass.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all CSV files under ``folder``, applying ``schema`` by position and skipping headers and empty lines.

    Empty fields become null and whitespace is preserved. A record with the wrong field count or an invalid value for
    its type gets a rejection ``reason``, its raw ``line_text`` and its ``source_file``. The field count is validated
    before parsing, so no line can exceed the parser's column limit.
    """
    has_all_fields = col("value").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = from_csv(
        "value",
        StructType([*schema, StructField("unparsed", StringType())]).simpleString(),
        _CSV_OPTIONS,
    )
    # Inlining a single-element array makes Spark parse each line once, rather than once per field.
    parsed_cols = inline(array(when(has_all_fields, fields)))
    records_df = _read_data_lines(spark, folder).select(
        "*", has_all_fields.alias("has_all_fields"), parsed_cols
    )
    rules = {"field_count": "has_all_fields", "malformed": "unparsed IS NULL"}
    for name in (
        column.name for column in schema if isinstance(column.dataType, DateType)
    ):
        rules[f"{name}_out_of_range"] = (
            f"{name} IS NULL OR year({name}) BETWEEN 1 AND 9999"
        )
    return records_df.withColumn("reason", first_violated_rule(rules)).selectExpr(
        *schema.names,
        "reason",
        "IF(reason IS NULL, NULL, value) AS line_text",
        "IF(reason IS NULL, NULL, file_path) AS source_file",
    )


def read_archived_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Restore and read CSV files that were archived line by line. Rejected records keep their original file name.

    A line that contains a line break cannot be restored as a single record and is rejected.
    """
    headers_df = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    records_df = lines.join(headers_df, ["file_name", "line_no"], "left_anti")
    has_line_break = col("line_text").rlike(r"[\r\n]")
    folder = work_folder(lines.sparkSession)
    restore_csv_folder(
        records_df.filter(~has_line_break), ",".join(schema.names), folder
    )
    parsed_df = read_csv_folder(lines.sparkSession, folder, schema)

    file_names_df = (
        lines.select("file_name").distinct().withColumn("digest", md5("file_name"))
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").withColumn(
        "digest", regexp_extract("source_file", r"piece=(\w+)-", 1)
    )
    multiline_df = records_df.filter(has_line_break).withColumn(
        "reason", lit("line_break")
    )
    rejected_df = union_all(
        [lookup(invalid_df, file_names_df, ["digest"]), multiline_df]
    )
    return union_all(
        [
            parsed_df.filter("reason IS NULL"),
            rejected_df.selectExpr("reason", "line_text", "file_name source_file"),
        ]
    )


def restore_csv_folder(
    records_df: DataFrame,
    header: str,
    folder: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write archived records (``file_name``, ``line_no``, ``line_text``) to a new directory of CSV files.

    Large files are split into chunks, so that no task writes more than ``lines_per_file`` lines of one file. Every
    chunk starts with ``header``.
    """
    chunk_expr = f"concat(md5(file_name), '-', line_no DIV {lines_per_file}) AS piece"
    chunks_df = records_df.selectExpr(chunk_expr, "line_no", "line_text")
    headers_df = (
        chunks_df.select("piece").distinct().withColumn("line_text", lit(header))
    )
    (
        chunks_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("piece")
        .sortWithinPartitions("piece", asc_nulls_first("line_no"))
        .select("piece", "line_text")
        .write.partitionBy("piece")
        .text(folder)
    )


def _read_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty, non-header lines of all files, with ``file_path``. A checkpoint keeps line IDs stable."""
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    line_id = monotonically_increasing_id().alias("place")
    lines_df = checkpoint(
        text_df.select(
            "value", "_metadata.file_path", "_metadata.file_block_start", line_id
        )
    )
    first_lines_df = (
        lines_df.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min("place").alias("place"))
    )
    # Materialize the header IDs so Spark knows their size and, if small, broadcasts them instead of shuffling the lines.
    headers_df = write_and_reread(first_lines_df.select("place"))
    return (
        lines_df.join(headers_df, "place", "left_anti")
        .filter("value <> ''")
        .select("value", "file_path")
    )
