"""Input readers and scratch locations for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dossier.plans.maintenance import adopt
from dossier.session import new_scratch_path
from dossier.sources.inputs import read_table, table_location
from dossier.sources.landing import LandingZone
from dossier.sources.profiles import read_changes, read_source

# Export timestamp of the input tables. The queries use it as the current time.
EXPORTED_AT = datetime(2025, 3, 1)


def source_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table from ``data_dir``."""
    return read_source(spark, table_location(data_dir, "profiles"))


def changes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed from ``data_dir``, for queries that need its documents."""
    return read_changes(spark, table_location(data_dir, "profile_changes"))


def rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table from ``data_dir``."""
    return read_table(spark, data_dir, "profiles_flat")


def create_working_table(spark: SparkSession, data_dir: str) -> str:
    """Create a wide table from ``profiles_flat`` and return its path. The original files aren't moved or modified."""
    table_path = new_scratch_path(spark, "wide")
    adopt(spark, table_location(data_dir, "profiles_flat"), table_path)
    return table_path


def create_landing_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write the files stored in ``table_name`` to a new landing folder and return its path."""
    landing_path = new_scratch_path(spark, "landing")
    LandingZone(spark, landing_path).deliver(read_table(spark, data_dir, table_name))
    return landing_path
