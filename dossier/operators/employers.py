"""Per-company metrics computed from full work histories, since the wide row keeps only one current job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bool_or, col, count, count_if, inline

from dossier.operators.flatten import with_jobs
from dossier.operators.merge import deduplicate_by_key
from dossier.operators.screening import usable_rows
from dossier.schema import KEY


def company_headcounts(source: DataFrame) -> DataFrame:
    """Count jobs, current employees and former employees (those with no current job there) per company.

    The per-person aggregation reuses the partitioning by key, and company totals are partially aggregated map-side.
    """
    roles = arrays_zip(
        col("jobs.company").alias("company"), col("jobs.is_current").alias("is_current")
    )
    deduped = deduplicate_by_key(
        with_jobs(usable_rows(source)).withColumn("stints", roles),
        "profile",
        carry=["stints"],
    )
    jobs = deduped.select(KEY, inline("stints")).where(col("company") != "")
    per_person = jobs.groupBy(KEY, "company").agg(
        count("*").alias("jobs"), bool_or("is_current").alias("is_staff")
    )
    return per_person.groupBy("company").agg(
        F.sum("jobs").alias("job_count"),
        count_if("is_staff").alias("current_profiles"),
        count_if(~col("is_staff")).alias("former_profiles"),
    )
