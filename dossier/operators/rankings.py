"""The most common companies, locations and skills of a set of wide rows. Ties go to the smaller value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    split,
    struct,
    trim,
    when,
)

from dossier.operators.skew import top_n_per_group

COMPANY_LIMIT = 20
LOCATION_LIMIT = 15
SKILL_LIMIT = 20


def value_counts(rows: DataFrame, column: str, count: str) -> DataFrame:
    """How many rows hold each value of a column, leaving out null and empty ones."""
    return rows.where(col(column) != "").groupBy(column).agg(F.count("*").alias(count))


def top_n_by_count(counts: DataFrame, column: str, count: str, limit: int) -> DataFrame:
    """The values with the highest counts. Each task keeps its own best few, so nothing is sorted whole."""
    return counts.orderBy(desc(count), column).limit(limit)


def top_companies(rows: DataFrame, limit: int = COMPANY_LIMIT) -> DataFrame:
    """The commonest current companies; names compare exactly."""
    return _rank_by_frequency(rows, "current_company", "employee_count", limit)


def top_locations(rows: DataFrame, limit: int = LOCATION_LIMIT) -> DataFrame:
    """The commonest locations; the whole text compares exactly."""
    return _rank_by_frequency(rows, "location", "profile_count", limit)


def top_skills(rows: DataFrame, limit: int = SKILL_LIMIT) -> DataFrame:
    """The commonest skills: the pieces between commas, without surrounding blanks. Each mention counts."""
    pieces = rows.select(explode(split("skills", ",")).alias("piece"))
    return _rank_by_frequency(
        pieces.select(trim("piece").alias("skill")), "skill", "frequency", limit
    )


def _rank_by_frequency(
    rows: DataFrame, column: str, count: str, limit: int
) -> DataFrame:
    return top_n_by_count(value_counts(rows, column, count), column, count, limit)


def compute_facets(hits: DataFrame) -> DataFrame:
    """All three rankings and the number of hits from one pass, so that a costly search runs only once.

    The total travels as a facet of its own. It is copied across at the end, when at most 61 rows are left.
    """

    def mentions(name: str, pieces: Column) -> Column:
        return struct(lit(name).alias("facet"), pieces.alias("pieces"))

    lists = array(
        mentions("company", array("current_company")),
        mentions("location", array("location")),
        mentions("skill", split("skills", ",")),
        mentions("total", array(lit("hit"))),
    )
    facet, piece = col("facet"), col("piece")
    counts = (
        hits.select(inline(lists))
        .select(facet, explode("pieces").alias("piece"))
        .select(
            facet, when(facet == "skill", trim(piece)).otherwise(piece).alias("value")
        )
        .where(col("value") != "")
        .groupBy("facet", "value")
        .agg(F.count("*").alias("frequency"))
    )
    limits = {
        "company": COMPANY_LIMIT,
        "location": LOCATION_LIMIT,
        "skill": SKILL_LIMIT,
    }
    own_limit = coalesce(
        *(when(facet == name, limit) for name, limit in limits.items())
    )
    total_hits = F.max(when(facet == "total", col("frequency"))).over(
        Window.partitionBy()
    )
    return (
        top_n_per_group(
            counts, "facet", [desc("frequency"), "value"], max(limits.values())
        )
        .select(
            "facet", "position", "value", "frequency", total_hits.alias("total_hits")
        )
        .where(col("position") <= own_limit)
    )
