"""Reports on arrival latency and revisions, for deciding how long a job should wait for late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import HOUR, SECOND, add_minutes, micros_between
from gridtide.functions.literals import string
from gridtide.operators.frames import extend, fan_out, project, union_by_name, summarize
from gridtide.operators.groups import GroupSpec, with_lookback_windows
from gridtide.operators.lookup import attach
from gridtide.plans.history import VERSION_ORDER, union_versions
from gridtide.recipe import (
    AREA_KEY,
    LABEL,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import GRID_FEEDS, MAIN, REVISIONS, FeedSpec
from gridtide.sources.inputs import read_feed

_AGE_LIMIT_HOURS = {"within an hour": 1, "within a day": 24, "within a week": 7 * 24}


def feed_punctuality(
    spark: SparkSession,
    source: str,
    waits: Sequence[int] = (1, 5, 60, 300, 1200, 3600, 86400),
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the share of rows that arrived within each of ``waits``, given in seconds, per feed and area.

    Delay is measured from the earliest time a row can exist: a reading's event time, or the end of a quarter-hour.
    """

    def compute_delays(feed: FeedSpec) -> DataFrame:
        earliest_arrival = add_minutes("ts", recipe.slot_minutes if feed is MAIN else 0)
        delay_expr = micros_between(earliest_arrival, "received_at")
        return project(
            read_feed(spark, source, feed),
            AREA_KEY,
            table_name=string(feed.name),
            delay=delay_expr,
        )

    keys = ["table_name", *AREA_KEY]
    count_exprs = {
        f"within_{index}": f"count_if(delay <= {wait * SECOND}L)"
        for index, wait in enumerate(waits)
    }
    counts_df = summarize(
        union_by_name(*map(compute_delays, GRID_FEEDS)),
        keys,
        n_rows="count(*)",
        **count_exprs,
    )
    variants = [
        {"wait_seconds": wait, "arrived_share": f"within_{index} / n_rows"}
        for index, wait in enumerate(waits)
    ]
    return fan_out(counts_df, [*keys, "n_rows"], variants)


def revision_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much revisions change labels, per area and label ``age`` at revision time.

    Each revision is compared with the version it replaces. The result shows when labels are safe to train on.
    """
    revisions_df = read_feed(spark, source, REVISIONS)
    originals_df = attach(
        read_feed(spark, source, MAIN),
        revisions_df.select(*SLOT_KEY).distinct(),
        SLOT_KEY,
        "left_semi",
    )
    versions_df = (
        union_versions(originals_df, revisions_df)
        .select(*SLOT_KEY, *VERSION_ORDER, "withdrawn", LABEL)
        .distinct()
    )
    lagged_df = with_lookback_windows(
        versions_df,
        GroupSpec.measure(revisions_df, SLOT_KEY),
        VERSION_ORDER,
        {"replaced": f"lag({LABEL})"},
        1,
    )
    age_expr = micros_between("ts", "valid_from")
    when_clauses = " ".join(
        f"WHEN {age_expr} <= {hours * HOUR}L THEN {string(name)}"
        for name, hours in _AGE_LIMIT_HOURS.items()
    )
    return summarize(
        extend(
            lagged_df.filter("is_revision"), age=f"CASE {when_clauses} ELSE 'later' END"
        ),
        [*AREA_KEY, "age"],
        n_revisions="count(*)",
        n_withdrawn="count_if(withdrawn)",
        n_sign_flips=f"count_if({LABEL} * replaced < 0)",
        mean_abs_change=f"avg(abs({LABEL} - replaced))",
        max_abs_change=f"max(abs({LABEL} - replaced))",
    )
