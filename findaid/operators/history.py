"""Change detection and version history for daily listing snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findaid.operators.ordering import top_k
from findaid.operators.relational import last_per_key
from findaid.session import run_concurrently
from findaid.sources.snapshots import filter_by_snapshot_date, list_snapshot_dates
from findaid.sources.store import Store, Table
from findaid.sources.workspace import checkpoint


def get_daily_states(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the last-written row per key and snapshot date, with `columns` packed into a `state` struct."""
    states = snapshots.filter(f"{key} IS NOT NULL").selectExpr(
        "snapshot_date", key, "row_id", f"struct({', '.join(columns)}) AS state"
    )
    return last_per_key(states, ["snapshot_date", key], ["row_id"]).drop("row_id")


def detect_daily_changes(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the items added, removed or edited in each snapshot relative to the previous snapshot."""
    dates = list_snapshot_dates(snapshots)
    calendar = snapshots.sparkSession.range(1, numPartitions=1).select(
        F.lit(dates).cast("array<date>").alias("dates")
    )
    calendar = calendar.selectExpr(
        "dates", "posexplode(dates) AS (i, snapshot_date)"
    ).selectExpr(
        "snapshot_date",
        "get(dates, i - 1) AS previous_date",
        "get(dates, i + 1) AS next_date",
    )
    # Each item has one state per date, so the number of dates bounds both its window partition and the broadcast.
    item_window = Window.partitionBy(key).orderBy("snapshot_date")
    states = get_daily_states(snapshots, key, columns).join(
        F.broadcast(calendar), "snapshot_date"
    )
    in_previous = F.lag("snapshot_date").over(item_window) == F.col("previous_date")
    is_retained = (
        F.lead("snapshot_date").over(item_window).eqNullSafe(F.col("next_date"))
    )
    compared = states.withColumns(
        {
            "before": F.when(in_previous, F.lag("state").over(item_window)),
            "stays": is_retained,
        }
    )
    changed_fields_expr = ", ".join(
        f"IF(before.{column} <=> state.{column}, NULL, '{column}')"
        for column in columns
    )
    events_expr = f"""stack(3,
        before IS NULL AND previous_date IS NOT NULL, snapshot_date, previous_date, 'added', string(NULL),
        before != state, snapshot_date, previous_date, 'edited', concat_ws(',', {changed_fields_expr}),
        NOT stays, next_date, snapshot_date, 'removed', string(NULL)
    ) AS (happened, snapshot_date, previous_date, change, changed_fields)"""
    changes = compared.selectExpr(key, events_expr).filter("happened")
    return changes.select(
        "snapshot_date", key, "previous_date", "change", "changed_fields"
    )


def rank_fastest_growing(observations: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` URLs per provider by average daily `count` growth between their first and last observation."""
    growth = (
        observations.dropna(subset=["url", "count"])
        .groupBy("provider", "url")
        .agg(
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("max(snapshot_date) AS last_date"),
            F.expr(
                "max_by(count, struct(snapshot_date, row_id)) - min_by(count, struct(snapshot_date, ~row_id)) AS gain"
            ),
        )
    )
    growth_rates = growth.filter("gain > 0").selectExpr(
        "*", "try_divide(gain, datediff(last_date, first_date)) AS daily_gain"
    )
    return top_k(growth_rates, [F.desc("daily_gain"), "url"], k, per=["provider"])


class VersionHistory:
    """A persisted SCD Type 2 history with one row per item version and its validity period.

    Closed versions are append-only, so the cost of a merge depends on the snapshot size, not the history length.
    """

    OPEN = Table("open_versions")
    CLOSED = Table("closed_versions")

    def __init__(self, store: Store, key: str, columns: Sequence[str]):
        self.store = store
        self.key = key
        self.columns = list(columns)

    def catch_up(self, snapshots: DataFrame) -> DataFrame:
        """Merge snapshots newer than the last committed date, in date order, and return the full history."""
        for day in list_snapshot_dates(snapshots):
            if day.isoformat() > self.store.notes.get("last_day", ""):
                self._merge_day(filter_by_snapshot_date(snapshots, day), day)
        schema_df = self._new_versions(snapshots)
        history = self.store.read(self.CLOSED, like=schema_df).unionByName(
            self.store.read(self.OPEN, like=schema_df)
        )
        return history.select(
            self.key, "valid_from", "valid_to", "snapshots", "state.*"
        )

    def _new_versions(self, snapshot: DataFrame) -> DataFrame:
        states = snapshot.filter(f"{self.key} IS NOT NULL").selectExpr(
            self.key,
            "row_id",
            f"struct({', '.join(self.columns)}) AS state",
            "snapshot_date AS valid_from",
        )
        latest = last_per_key(states, [self.key], ["row_id"])
        return latest.selectExpr(
            "* EXCEPT (row_id)", "date(NULL) AS valid_to", "1 AS snapshots"
        )

    def _merge_day(self, snapshot: DataFrame, day: date) -> None:
        incoming = self._new_versions(snapshot)
        version_expr = "struct(state, valid_from, valid_to, snapshots)"
        stored = self.store.read(self.OPEN, like=incoming).selectExpr(
            self.key, f"{version_expr} AS old"
        )
        merge_expr = f"""IF(
            old.state <=> new.state,
            array(struct(old.state, old.valid_from, old.valid_to, old.snapshots + 1 AS snapshots)),
            array(struct(old.state, old.valid_from, DATE'{day}' AS valid_to, old.snapshots), new))"""
        joined = stored.join(
            incoming.selectExpr(self.key, f"{version_expr} AS new"), self.key, "full"
        )
        versions = checkpoint(
            joined.selectExpr(self.key, f"inline({merge_expr})").filter(
                "valid_from IS NOT NULL"
            )
        )
        with self.store.change(last_day=day.isoformat()) as transaction:
            run_concurrently(
                self.store.spark,
                lambda: transaction.replace(
                    self.OPEN, versions.filter("valid_to IS NULL")
                ),
                lambda: transaction.merge(
                    self.CLOSED, versions.filter("valid_to IS NOT NULL")
                ),
            )
