"""Update stored tables when quarter-hour records are revised or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.frames import extend, project
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import attach
from gridtide.plans.history import (
    union_versions,
    get_current_versions,
    original_versions,
    revised_versions,
    version_history,
)
from gridtide.plans.quarter_hours import (
    combine_wind,
    lag_real_time_columns,
    build_lag_table,
    with_affected_flag,
)
from gridtide.recipe import SERIES_KEY, SLOT_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import MAIN, MEASURES, REVISIONS
from gridtide.sources.inputs import deduplicate_slots, read_feed
from gridtide.sources.store import TOMBSTONE_COLUMN, TableStore, TableSpec
from gridtide.workspace import materialize

# Current version of each slot. Withdrawals are kept as soft deletes so an older revision cannot restore the slot.
CURRENT_MAIN = TableSpec("main", key=SLOT_KEY, clock="ts")
HISTORY = TableSpec("version_history", folders=("split",))
LAGS = TableSpec("lags", key=SLOT_KEY, clock="ts")


def insert_original_rows(main_df: DataFrame, store: TableStore) -> None:
    """Insert the unrevised rows for slots that are not yet in the stored quarter-hour table."""
    originals_df = original_versions(deduplicate_slots(main_df))
    if store.holds(CURRENT_MAIN):
        originals_df = materialize(
            originals_df.join(store.read(CURRENT_MAIN), list(SLOT_KEY), "left_anti")
        )
        if originals_df.isEmpty():
            return
    store.append(CURRENT_MAIN, originals_df)


def merge_revisions(revisions_df: DataFrame, store: TableStore) -> None:
    """Upsert a batch of revisions, writing only its slots. Batches may be replayed or arrive out of order."""
    updates_df = materialize(get_current_versions(revised_versions(revisions_df)))
    existing_df = store.matching(CURRENT_MAIN, updates_df, SLOT_KEY)
    store.append(
        CURRENT_MAIN, get_current_versions(updates_df.unionByName(existing_df))
    )


def read_revised_main(store: TableStore) -> DataFrame:
    """Read the stored, non-withdrawn records with their ``revision_id``, which is null for originals."""
    return (
        store.read(CURRENT_MAIN)
        .filter("NOT withdrawn")
        .select(*SLOT_KEY, *MEASURES, "revision_id")
    )


def merge_main_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge updated, new and withdrawn records into the stored quarter-hour table and return it."""
    store = TableStore(spark, output)
    insert_original_rows(read_feed(spark, source, MAIN), store)
    merge_revisions(read_feed(spark, source, REVISIONS), store)
    return read_revised_main(store)


def main_version_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store every version of each label with its validity interval, so past training sets can be reproduced."""
    store = TableStore(spark, output)
    store.replace(
        HISTORY,
        version_history(
            read_feed(spark, source, MAIN), read_feed(spark, source, REVISIONS)
        ),
    )
    return store.read(HISTORY)


def _diff_slots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the slots that differ between two tables, with ``change_kind``, ``n_changed`` and the ``new`` values."""
    value_columns = [name for name in new_df.columns if name not in SLOT_KEY]
    struct_expr = f"struct({', '.join(value_columns)})"
    joined_df = project(old_df, SLOT_KEY, old=struct_expr).join(
        project(new_df, SLOT_KEY, new=struct_expr), list(SLOT_KEY), "full"
    )
    n_changed = " + ".join(
        f"CAST(NOT old.{name} <=> new.{name} AS INT)" for name in value_columns
    )
    return project(
        joined_df,
        [*SLOT_KEY, "new"],
        change_kind="CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END",
        n_changed=f"IF(old IS NULL OR new IS NULL, NULL, {n_changed})",
    ).filter("NOT n_changed <=> 0")


def lag_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Incrementally refresh the stored lag table from new rows and revisions, and report the changed rows.

    The first run stores the unrevised lags. A slot is considered changed if it has a revision or is missing from the
    stored table. Only series with a changed slot are recomputed, only rows within the lag window of a changed slot
    are compared, and only rows that differ are written.
    """
    store = TableStore(spark, output)
    main_df = read_feed(spark, source, MAIN)
    revisions_df = read_feed(spark, source, REVISIONS)
    versions_df = union_versions(main_df, revisions_df)
    series_groups = GroupSpec.measure(versions_df, SERIES_KEY)
    changed_keys_df = revisions_df.select(*SLOT_KEY)
    if store.holds(LAGS):
        changed_keys_df = changed_keys_df.union(
            main_df.select(*SLOT_KEY)
            .distinct()
            .join(store.read(LAGS), list(SLOT_KEY), "left_anti")
        )
    else:
        store.append(
            LAGS, build_lag_table(deduplicate_slots(main_df), series_groups, recipe)
        )
    changed_keys_df = materialize(extend(changed_keys_df.distinct(), changed="true"))

    slots_df = get_current_versions(
        attach(
            versions_df,
            changed_keys_df.select(*SERIES_KEY).distinct(),
            SERIES_KEY,
            "left_semi",
        )
    )
    joined_df = slots_df.join(changed_keys_df, list(SLOT_KEY), "left")
    flagged_df = materialize(
        with_affected_flag(joined_df, series_groups, "changed IS NOT NULL", recipe)
    )
    active_df = combine_wind(
        flagged_df.filter("NOT withdrawn").select(*SLOT_KEY, *MEASURES, "affected")
    )
    refreshed_df = (
        lag_real_time_columns(active_df, series_groups, recipe)
        .filter("affected")
        .drop("affected")
    )
    diff_df = materialize(
        _diff_slots(
            store.matching(LAGS, flagged_df.filter("affected"), SLOT_KEY), refreshed_df
        )
    )
    if not diff_df.isEmpty():
        store.append(
            LAGS,
            diff_df.selectExpr(
                *SLOT_KEY, "new.*", f"new IS NULL AS {TOMBSTONE_COLUMN}"
            ),
        )
    return diff_df.drop("new")
