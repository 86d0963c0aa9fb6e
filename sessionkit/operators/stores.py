"""Checks, summaries and maintenance of the stored session table and roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import payload
from ..functions.time import is_aligned, plus_seconds, utc_date
from ..schemas import ROLLUP_COLUMNS, SESSION_COLUMNS
from .sessions import session_id


def _count():
    return F.count(F.lit(1))


def _rules(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Array of the names of the checks that hold, for exploding into rows."""
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda r: r.isNotNull()
    )


def session_store_validation(store: DataFrame, minutes: int = config.SESSION_MINUTES) -> DataFrame:
    """One row per stored session row and each of its own rules it breaks."""
    seconds = int(minutes) * 60
    start, end = F.col("session_start"), F.col("session_end")
    checks = [
        ("bad_window", ~((end == plus_seconds(start, seconds)) & is_aligned(start, seconds))),
        ("bad_id", F.col("session_id").isNull() | ~F.col("session_id").eqNullSafe(session_id("user_id", start))),
        ("bad_label", ~F.col("session_duration").eqNullSafe(F.lit(config.duration_label(minutes)))),
        (
            "null_value",
            F.col("did_login").isNull() | F.col("did_purchase").isNull() | F.col("total_actions").isNull(),
        ),
        ("bad_count", F.coalesce(F.col("total_actions") < 1, F.lit(False))),
    ]
    return store.select(
        "user_id", "device", "session_start", "session_end", F.explode(_rules(checks)).alias("rule")
    )


def _device_counts(json_text: F.Column) -> F.Column:
    """The roll-up JSON as map<string, variant>; null unless it is a JSON object."""
    v = payload.parsed(json_text)
    return F.when(payload.is_object(json_text, v), F.try_variant_get(v, "$", "map<string,variant>"))


def rollup_store_validation(rollup: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """Stored roll-up rows that break its rules, counted per user, window and rule.

    ``repeated`` counts each extra copy of a row that equals another in all
    seven columns; it needs a group-by over whole rows, the other rules are
    one projection.
    """
    seconds = int(minutes) * 60
    text = F.col("action_made_from_each_device")
    counts = F.col("_m")
    values = F.map_values(counts)
    all_counts = F.forall(
        values,
        lambda x: (F.schema_of_variant(x) == "BIGINT")
        & (F.try_variant_get(x, "$", "bigint") >= 0),
    )
    valid = counts.isNotNull() & F.coalesce(all_counts, F.lit(False))
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + F.try_variant_get(x, "$", "bigint"))
    keys = F.json_object_keys(text)
    flags_ok = F.col("any_purchase").isin("Yes", "No") & F.col("any_login").isin("Yes", "No")
    start, end = F.col("window_start"), F.col("window_end")
    checks = [
        ("bad_window", ~F.coalesce((end == plus_seconds(start, seconds)) & is_aligned(start, seconds), F.lit(False))),
        ("bad_json", ~valid),
        ("bad_total", valid & ~F.col("actions").eqNullSafe(total)),
        ("unsorted_keys", valid & ~(keys == F.array_sort(keys))),
        ("bad_flag", ~F.coalesce(flags_ok, F.lit(False))),
    ]
    per_row = (
        rollup.withColumn("_m", _device_counts(text))
        .select("user_id", "window_start", F.explode(_rules(checks)).alias("rule"))
        .groupBy("user_id", "window_start", "rule")
        .agg(_count().alias("rows"))
    )
    repeated = (
        rollup.groupBy(*ROLLUP_COLUMNS)
        .agg(_count().alias("_copies"))
        .where(F.col("_copies") >= 2)
        .groupBy("user_id", "window_start")
        .agg(F.sum(F.col("_copies") - 1).alias("rows"))
        .select("user_id", "window_start", F.lit("repeated").alias("rule"), "rows")
    )
    return per_row.unionByName(repeated)


def session_id_collisions(store: DataFrame) -> DataFrame:
    """Session ids held by two or more stored rows, with their device texts in byte order."""
    return (
        store.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(_count().alias("sessions"), F.array_sort(F.collect_set("device")).alias("devices"))
        .where(F.col("sessions") >= 2)
    )


def store_reconciliation(store: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys present in both tables whose flags or counts differ (null equal to null)."""
    key = list(config.SESSION_KEY)
    stored = store.select(
        *key,
        F.col("did_login").alias("stored_login"),
        F.col("did_purchase").alias("stored_purchase"),
        F.col("total_actions").alias("stored_actions"),
    )
    fresh = computed.select(
        *key,
        F.col("did_login").alias("computed_login"),
        F.col("did_purchase").alias("computed_purchase"),
        F.col("total_actions").alias("computed_actions"),
    )
    same = (
        F.col("stored_login").eqNullSafe(F.col("computed_login"))
        & F.col("stored_purchase").eqNullSafe(F.col("computed_purchase"))
        & F.col("stored_actions").eqNullSafe(F.col("computed_actions"))
    )
    return stored.join(fresh, key).where(~same)


def session_store_daily_summary(store: DataFrame) -> DataFrame:
    """Per UTC day of session start and exact device text: sessions, flagged sessions, actions."""
    return store.groupBy(utc_date("session_start").alias("day"), "device").agg(
        _count().alias("sessions"),
        F.count_if(F.col("did_login")).alias("login_sessions"),
        F.count_if(F.col("did_purchase")).alias("purchase_sessions"),
        F.coalesce(F.sum("total_actions"), F.lit(0)).cast("long").alias("actions"),
    )


def distinct_rollup_rows(rollup: DataFrame) -> DataFrame:
    """One row per distinct roll-up row; nulls compare equal, text compares exactly."""
    return rollup.select(*ROLLUP_COLUMNS).dropDuplicates()


def merge_sessions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Keyed merge: every update row, plus every stored row whose key no update has.

    A stored row with an update's key is replaced in all columns; values are
    never added together, so merging the same updates twice changes nothing.
    Updates must hold one row per key, as sessions do. The anti join shuffles
    both sides on the four-column key once; nothing is collected.
    """
    key = list(config.SESSION_KEY)
    kept = stored.select(*SESSION_COLUMNS).join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*SESSION_COLUMNS))


def merge_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """What merging ``updates`` would do to the table, key by key, before doing it.

    One row per update key that is new (``inserted``) or whose stored values
    differ in any non-key column, nulls compared as values (``updated``);
    unchanged keys give no row. Old values are null for inserted keys. One
    shuffle join on the four-column key.
    """
    key = list(config.SESSION_KEY)
    values = [c for c in SESSION_COLUMNS if c not in key]
    old = stored.select(*key, *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("_stored"))
    new = updates.select(*key, *[F.col(c).alias(f"new_{c}") for c in values])
    same = None
    for c in values:
        test = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = test if same is None else same & test
    joined = new.join(old, key, "left")
    change = F.when(F.col("_stored").isNull(), F.lit("inserted")).when(~same, F.lit("updated"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            *key, "change",
            "old_session_id", "new_session_id",
            "old_did_login", "new_did_login",
            "old_did_purchase", "new_did_purchase",
            "old_total_actions", "new_total_actions",
        )
    )
