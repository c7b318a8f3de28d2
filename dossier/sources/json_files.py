"""Read and write the wide table as compressed JSON Lines, with each row's document embedded as a JSON value.

The document is written as raw text in the last field of each line and read back as raw text. This preserves
numeric precision and avoids reserialization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    isnull,
    lit,
    octet_length,
    overlay,
    replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from dossier.functions.documents import DOCUMENT_COLUMN, with_document
from dossier.schema import WIDE_SCHEMA, WIDE_COLUMNS

# Compressed files are not splittable, so limit their size.
RECORDS_PER_FILE = 250_000

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NON_JSON_COLUMNS = [name for name in WIDE_COLUMNS if name != "full_json"]
_FULL_JSON_FIELD_PREFIX = ',"full_json":'


def write_json(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write wide rows to a new directory, one JSON object per line.

    Line breaks in valid JSON are insignificant and are replaced with spaces. Invalid JSON is embedded as a string.
    """
    single_line_json = replace(
        replace("full_json", lit("\r"), lit(" ")), lit("\n"), lit(" ")
    )
    json_suffix = concat(lit(_FULL_JSON_FIELD_PREFIX), single_line_json, lit("}"))
    string_suffix = overlay(to_json(struct("full_json"), _JSON_OPTIONS), lit(","), 1)
    line_prefix = rtrim(to_json(struct(*_NON_JSON_COLUMNS), _JSON_OPTIONS), lit("}"))
    line = concat(
        line_prefix, when(isnull(DOCUMENT_COLUMN), string_suffix).otherwise(json_suffix)
    )
    writer = with_document(df, "full_json").select(line).write
    writer = writer.option("maxRecordsPerFile", RECORDS_PER_FILE).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression=compression)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``write_json``. ``full_json`` holds the embedded value's raw JSON, or null for JSON null.

    Quotes inside strings are escaped, so the ``full_json`` field prefix can't appear earlier in a line.
    """
    line_prefix = substring_index("value", _FULL_JSON_FIELD_PREFIX, 1)
    start = octet_length(line_prefix) + len(_FULL_JSON_FIELD_PREFIX) + 1
    document = substr(
        col("value").cast("binary"), start, octet_length("value") - start
    ).cast("string")
    parsed_df = spark.read.text(path, lineSep="\n").select(
        from_json(concat(line_prefix, lit("}")), WIDE_SCHEMA, _JSON_OPTIONS).alias(
            "plain"
        ),
        document.alias("document"),
    )
    full_json = when(btrim("document", lit(" \t")) != "null", col("document"))
    return (
        parsed_df.select("plain.*", "document")
        .withColumn("full_json", full_json)
        .drop("document")
    )
