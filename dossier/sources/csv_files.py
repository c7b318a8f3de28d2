"""Read and write the wide table as RFC 4180 CSV. Nulls are unquoted empty fields; empty strings are quoted.

Output of ``write_csv`` is read with Spark's built-in reader. External files go through ``parse_csv_files``
instead, because the built-in reader silently repairs malformed quoting that an import must reject.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from dossier.functions.documents import DOCUMENT_COLUMN, with_document
from dossier.schema import KEY, TIMESTAMP_COLUMNS, WIDE_SCHEMA, WIDE_COLUMNS
from dossier.sources.large_files import records_before

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so limit their size.
RECORDS_PER_FILE = 100_000

# A record ends at the next unquoted line feed. Possessive quantifiers keep matching linear.
_RECORD_PATTERN = r'(?!\z)(?:[^"\n]++|"[^"]*+"?)*+\n?'
_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def write_csv(df: DataFrame, path: str) -> None:
    """Write wide rows to a new directory as CSV files, each with a header."""
    writer = df.select(*WIDE_COLUMNS).write
    writer.options(
        **_CSV_OPTIONS,
        nullValue="",
        emptyValue='""',
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by ``write_csv``.

    Spark reads any text equal to ``nullValue`` as null, so it is set to a random sentinel that won't occur in the data.
    ``charToEscapeQuoteEscaping`` must be set, or the parser defaults to NUL and strips it from quoted fields.
    """
    reader = spark.read.schema(WIDE_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, nullValue=uuid.uuid4().hex, charToEscapeQuoteEscaping='"')


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per record, with ``position`` (0 is the header), wide columns and ``problem``.

    No shuffle is needed: the scan packs small files into balanced splits, and large files are already chunked.
    """
    records_df = _split_records(files).withColumn(
        "fields", _split_fields(col("record"))
    )

    def get_cell(name: str) -> Column:
        return get("cells", array_position("header", name).cast("int") - 1)

    # The matched fields must cover the entire record.
    matched_text = array_join("fields", ",")
    unmatched_text = substr("record", length(matched_text) + 1)
    record_error = (
        when(~unmatched_text.isin("", "\n", "\r\n"), "broken_quoting")
        .when(size("fields") != size("header"), "wrong_field_count")
        .when(
            (col("position") > 0) & isnotnull("full_json") & isnull(DOCUMENT_COLUMN),
            "malformed_json",
        )
    )
    parsed_df = records_df.withColumn(
        "cells", _parse_field_values(col("fields"))
    ).withColumns(
        {
            name: (
                get_cell(name).try_cast("timestamp_ntz")
                if name in TIMESTAMP_COLUMNS
                else get_cell(name)
            )
            for name in WIDE_COLUMNS
        }
    )
    return with_document(parsed_df, "full_json").select(
        "file_name",
        "position",
        *WIDE_COLUMNS,
        coalesce("header_problem", record_error).alias("problem"),
    )


def find_rejected_files(records_df: DataFrame) -> DataFrame:
    """Return the files that fail validation, each with the ``reason`` and ``position`` of an invalid record."""

    def build_error(position: Column, reason: Column) -> Column:
        return struct(position.alias("position"), reason.alias("reason"))

    position = col("position")
    key = when(position > 0, col(KEY))
    record_error = F.min(
        when(isnotnull("problem"), build_error(position, col("problem")))
    )
    duplicate_key_error = when(
        count(key) > 1, build_error(F.max(position), lit("repeated_key"))
    )
    key_errors_df = records_df.groupBy("file_name", key).agg(
        least(record_error, duplicate_key_error).alias("fault")
    )
    file_errors_df = (
        key_errors_df.where(isnotnull("fault"))
        .groupBy("file_name")
        .agg(F.min("fault").alias("fault"))
    )
    return file_errors_df.select("file_name", "fault.*")


def _split_records(files: DataFrame) -> DataFrame:
    """Return each raw ``record`` with its file's ``header``. A file with a ``header_problem`` yields one empty record."""
    header = col("header")
    header_error = (
        when(isnull("records"), "unreadable_file")
        .when(header.isNull(), "empty_file")
        .when(size(array_except(header, lit(list(WIDE_COLUMNS)))) > 0, "unknown_column")
        .when(size(array_distinct(header)) < size(header), "repeated_column")
    )
    records_to_explode = when(isnull("header_problem"), col("records")).otherwise(
        array(lit(""))
    )
    skipped_count = greatest(records_before(files) - 1, lit(0)).alias("skipped")
    position = (
        when(col("offset") > 0, col("offset") + col("skipped"))
        .otherwise(0)
        .alias("position")
    )
    return (
        files.select(
            "file_name",
            skipped_count,
            regexp_extract_all("content", lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", _parse_field_values(_split_fields(get("records", 0))))
        .withColumn("header_problem", header_error)
        .select(
            "file_name",
            "header",
            "header_problem",
            "skipped",
            posexplode(records_to_explode).alias("offset", "record"),
        )
        .select("file_name", "header", "header_problem", position, "record")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping at the first malformed one."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN))


def _parse_field_values(fields: Column) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).when(field != "", field)

    return transform(fields, parse_field)
