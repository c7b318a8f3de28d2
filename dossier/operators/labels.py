"""Predict a profile's batch label from labelled profiles that share its features.

Each feature (the exact job title, a title word, a skill, a past job title) votes for its most frequent training label,
weighted by how reliably the feature predicts that label. The model is a table with one row per feature, so training
is an aggregation and scoring is a join, regardless of the number of labels.

When labels depend only on the job title, the other features just add noise. Training detects this case and keeps
only the title features.
"""

from collections.abc import Sequence
from functools import cache
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    right,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from dossier.operators.skew import Measured, lookup_join, materialize, top_n_per_group
from dossier.schema import KEY

# Smoothing pseudo-count added to the reliability denominator, so that rare features are not overweighted.
PRIOR_ROWS = 2

# Weights are scaled to integers by this factor, so their sums don't depend on summation order.
WEIGHT_UNIT = 10_000

# All features are kept if they outperform the title-only baseline by this many standard errors.
MIN_LEAD = 2

# ANY_ROW is a low-weight feature on every row, the fallback when no other is known. TITLE prefixes exact titles.
ANY_ROW, TITLE = "any", "title "


def train_label_model(labelled: DataFrame) -> Measured:
    """Train the model: each feature's row count (``rows``), top label (``vote``) and top label count (``agreeing``).

    The second most frequent label (``rival``) and its count (``dissenting``) are kept for validation.
    """
    counts = _explode_features(labelled, ["label"]).groupBy("trait", "label").count()
    top_labels = top_n_per_group(counts, "trait", [desc("count"), "label"], 2)

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("position") == rank, col(column)))

    ranked = top_labels.groupBy("trait").agg(
        value_at_rank(1, "label").alias("vote"),
        value_at_rank(1, "count").alias("agreeing"),
        value_at_rank(2, "label").alias("rival"),
        value_at_rank(2, "count").alias("dissenting"),
    )
    model = materialize(
        ranked.join(counts.groupBy("trait").agg(F.sum("count").alias("rows")), "trait")
    )
    return (
        model
        if _outperforms_title_baseline(labelled, model)
        else model.where(_is_title_feature())
    )


def suggest_labels(
    rows: DataFrame, model: Measured, carry: Sequence[str] = ()
) -> DataFrame:
    """Predict each key's ``suggested_label``, with its reliability-weighted vote share as ``confidence``."""
    votes = lookup_join(
        _explode_features(rows, carry), model, ["trait"], "left", spread_by=[KEY]
    )
    return _tally_votes(votes, carry).drop("by_title")


def suggest_with_holdout(rows: DataFrame, held_out_endings: str = "012") -> DataFrame:
    """Predict labels for unlabelled rows, and for a labelled holdout set so that accuracy can be measured."""
    is_labelled = coalesce(col("label") != "", lit(False))
    has_holdout_suffix = right(KEY, lit(1)).isin(*held_out_endings)
    split = rows.where(isnotnull(KEY)).withColumn(
        "held_out", is_labelled & has_holdout_suffix
    )
    is_training = is_labelled & ~col("held_out")
    return suggest_labels(
        split.where(~is_training),
        train_label_model(split.where(is_training)),
        carry=["held_out"],
    )


def _outperforms_title_baseline(labelled: DataFrame, model: Measured) -> bool:
    """Return whether the full model outperforms the title-only baseline in leave-one-out cross-validation."""
    runner_up = col("rival")
    runner_up_count = zeroifnull("dissenting")
    top_count = col("agreeing") - (col("vote") == col("label")).cast("int")
    is_outranked = (
        (top_count == 0)
        | (top_count < runner_up_count)
        | ((top_count == runner_up_count) & (runner_up < col("vote")))
    )
    leave_one_out_columns = {
        "vote": when(is_outranked, runner_up).otherwise(col("vote")),
        "agreeing": greatest(top_count, runner_up_count),
        "rows": col("rows") - 1,
    }
    votes = lookup_join(
        _explode_features(labelled, ["label"]),
        model,
        ["trait"],
        "inner",
        spread_by=[KEY],
    )
    scored = _tally_votes(votes.withColumns(leave_one_out_columns), ["label"])
    model_correct, baseline_correct = (
        col(name).eqNullSafe(col("label")) for name in ("suggested_label", "by_title")
    )
    wins, losses = scored.agg(
        count_if(model_correct & ~baseline_correct),
        count_if(baseline_correct & ~model_correct),
    ).first()
    return wins - losses > MIN_LEAD * sqrt(wins + losses)


def _tally_votes(votes: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Aggregate each key's weighted votes, both over all features and over title features only (``by_title``).

    An exact title with reliability above 0.5 votes once per agreeing row, so a frequent title outweighs weaker features.
    """
    feature = col("trait")
    reliability = col("agreeing") / (col("rows") + PRIOR_ROWS)
    multiplier = when(
        feature.startswith(TITLE) & (reliability > 0.5), col("agreeing")
    ).otherwise(1)
    weight = when(feature == ANY_ROW, 1).otherwise(
        1 + ceil(WEIGHT_UNIT * reliability * reliability) * multiplier
    )
    label_weights = votes.groupBy(KEY, *carry, "vote").agg(
        F.sum(weight).alias("weight"),
        F.sum(floor(weight * reliability)).alias("backing"),
        F.sum(when(_is_title_feature(), weight)).alias("title_weight"),
    )

    def top_vote_by(weight_column: str) -> Column:
        return F.min(
            when(
                isnotnull("vote") & isnotnull(weight_column),
                struct(-col(weight_column), "vote", "backing"),
            )
        )

    return label_weights.groupBy(KEY, *carry).agg(
        top_vote_by("weight")["vote"].alias("suggested_label"),
        (top_vote_by("weight")["backing"] / F.sum("weight")).alias("confidence"),
        top_vote_by("title_weight")["vote"].alias("by_title"),
    )


def _is_title_feature() -> Column:
    return (col("trait") == ANY_ROW) | col("trait").startswith(TITLE)


def _explode_features(rows: DataFrame, carry: Sequence[str]) -> DataFrame:
    return rows.select(KEY, *carry, explode(_extract_features()).alias("trait"))


@cache
def _extract_features() -> Column:
    def add_prefix(prefix: str, values: Column) -> Column:
        prefixed = transform(
            values,
            lambda value: when(trim(value) != "", concat(lit(prefix), trim(value))),
        )
        return coalesce(prefixed, array())

    titles = lower(concat_ws(" ", "current_title_from_workexp", "current_title"))
    past_jobs = F.split(lower("past_experience"), ";")
    features = concat(
        array(lit(ANY_ROW), concat(lit(TITLE), "current_title_from_workexp")),
        add_prefix("word ", regexp_extract_all(titles, lit(r"[\p{L}\p{Nd}]+"), 0)),
        add_prefix("skill ", F.split(lower("skills"), ",")),
        add_prefix(
            "past ", transform(past_jobs, lambda job: substring_index(job, " at ", 1))
        ),
    )
    return array_distinct(array_compact(features))
