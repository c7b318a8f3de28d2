"""Read input tables from Parquet or from a catalog, always with an explicit schema."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dossier import schema

SCHEMAS = {
    "profiles": schema.SOURCE_SCHEMA,
    "profiles_flat": schema.WIDE_SCHEMA,
    "profile_changes": schema.CHANGES_SCHEMA,
    "profile_edits": schema.EDITS_SCHEMA,
    "profile_dumps": schema.DUMP_FILES_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "profile_backups": schema.BACKUP_ROWS_SCHEMA,
    "backup_catalog": schema.BACKUP_CATALOG_SCHEMA,
    "vector_jobs": schema.JOBS_SCHEMA,
    "vector_logs": schema.JOB_LOG_SCHEMA,
    "search_requests": schema.SEARCH_REQUESTS_SCHEMA,
    "stop_words": schema.STOP_WORDS_SCHEMA,
}

MAX_STOP_WORDS = 100_000

# Words in Spark's English stop word list, other than contractions, that the classic full-text search list omits.
_SEARCHABLE_WORDS = frozenset({"cannot", "could", "ought", "would"})


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def parse_catalog_name(location: str) -> str | None:
    """Return the catalog table name from a ``table:NAME`` location, or None for a file path."""
    scheme, _, table_name = str(location).partition(":")
    return table_name if scheme == "table" else None


def read_input(spark: SparkSession, location: str, schema_ddl: str) -> DataFrame:
    """Read Parquet files or a catalog table, resolving the schema's columns by name. Missing columns are null."""
    if table_name := parse_catalog_name(location):
        return spark.table(table_name).to(StructType.fromDDL(schema_ddl))
    return spark.read.schema(schema_ddl).parquet(str(location))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_input(spark, table_location(data_dir, table_name), SCHEMAS[table_name])


def empty_dataframe(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<struct<{schema_ddl}>>)) LIMIT 0"
    )


def read_stop_words(spark: SparkSession, location: str) -> frozenset[str]:
    """Load a stop word list. It is serialized with every task, so tables over ``MAX_STOP_WORDS`` rows are rejected."""
    rows = read_input(spark, location, schema.STOP_WORDS_SCHEMA).take(
        MAX_STOP_WORDS + 1
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"{location} holds more than {MAX_STOP_WORDS} words, too many for a stop list."
        )
    return frozenset(row.word for row in rows)


def english_stop_words() -> frozenset[str]:
    """Return the classic 127 English stop words, derived from Spark's longer default list."""
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return frozenset(filter(str.isalpha, default_words)) - _SEARCHABLE_WORDS


def load_dataset_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Load the stop word list from a data directory."""
    return read_stop_words(spark, table_location(data_dir, "stop_words"))
