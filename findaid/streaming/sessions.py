"""Incremental sessionization of requests, with support for arbitrarily late data.

Spark's session windows require a watermark, which drops late rows, and hold all rows of a key in one task. This
module instead splits time into fixed slots as long as the inactivity gap, so a slot never spans two sessions.
Attempts are pre-aggregated per slot, and only the slots, whose count is bounded by the time range, are sorted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.times import MICROSECOND
from findaid.operators.relational import (
    ROW_BYTES,
    broadcast_below_limit,
    broadcast_if_small,
    lookup,
)
from findaid.sources.store import Change, Store, Table
from findaid.sources.workspace import checkpoint_with_metrics


class SessionTracker:
    """Incrementally maintains a store's `sessions` table. Timestamps are microseconds since the Unix epoch."""

    def __init__(self, keys: Sequence[str], gap: timedelta):
        self.keys = list(keys)
        self.gap = gap // MICROSECOND
        self.visits = Table("visits", self._sum_visits)
        self.sessions = Table("sessions", self._drop_absorbed)

    def update(self, attempts: DataFrame, change: Change) -> None:
        """Merge new attempts `(keys..., seq, request_key, fetched_at, ok)` and recompute the affected sessions."""
        timestamped = attempts.selectExpr("*", "unix_micros(fetched_at) AS at")
        visits = timestamped.selectExpr(
            *self.keys,
            f"at - pmod(at, {self.gap}) AS slot",
            "IF(ok, request_key, NULL) AS page",
            "at AS started",
            "struct(at, seq, ok) AS final",
            "1L AS attempts",
        )
        visits = change.merge(self.visits, visits)
        if self.visits in change.store:
            visits = visits.unionByName(self._reopened_visits(change.store, visits))
        change.append(self.sessions, self._sessions_of(visits))

    def _sum_visits(self, visits: DataFrame) -> DataFrame:
        return visits.groupBy(*self.keys, "slot", "page").agg(
            F.expr("min(started) AS started"),
            F.expr("max(final) AS final"),
            F.expr("sum(attempts) AS attempts"),
        )

    def _reopened_visits(self, store: Store, new_visits: DataFrame) -> DataFrame:
        """Return each key's stored visits, starting from the earliest session that `new_visits` could extend."""
        earliest_visits = broadcast_if_small(
            new_visits.groupBy(*self.keys).agg(F.expr("min(started) AS earliest"))
        )

        def filter_affected_sessions(sessions: DataFrame) -> DataFrame:
            return (
                sessions.join(earliest_visits, self.keys)
                .filter(f"ended > earliest - {self.gap}")
                .drop("earliest")
            )

        session_starts = (
            store.read(self.sessions, filter_affected_sessions)
            .groupBy(*self.keys)
            .agg(F.expr("min(started) AS since"))
        )
        session_starts, metrics = checkpoint_with_metrics(
            session_starts, since="min(since)", bytes=ROW_BYTES
        )

        def filter_affected_visits(visits: DataFrame) -> DataFrame:
            recent = visits.filter(F.col("started") >= F.lit(metrics["since"]))
            matched = recent.join(
                broadcast_below_limit(session_starts, metrics["bytes"]), self.keys
            )
            return matched.filter("started >= since").drop("since")

        return store.read(self.visits, filter_affected_visits)

    def _sessions_of(self, visits: DataFrame) -> DataFrame:
        slot_window = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY slot)"
        slots = (
            visits.groupBy(*self.keys, "slot")
            .agg(F.expr("min(started) AS started"), F.expr("max(final.at) AS ended"))
            .selectExpr(
                "*",
                f"coalesce(started - lag(ended) {slot_window} >= {self.gap}, true) AS opens",
            )
            .selectExpr(*self.keys, "slot", f"count_if(opens) {slot_window} AS session")
        )
        sessions = (
            lookup(visits, slots, [*self.keys, "slot"])
            .groupBy(*self.keys, "session")
            .agg(
                F.expr("min(started) AS started"),
                F.expr("max(final.at) AS ended"),
                F.expr("sum(attempts) AS attempts"),
                F.expr("count(DISTINCT page) AS pages"),
                F.expr("max(final).ok AS ended_well"),
            )
        )
        return sessions.drop("session")

    def _drop_absorbed(self, sessions: DataFrame) -> DataFrame:
        """Drop superseded sessions. Sessions only grow and merge, so a stale one always lies within its replacement."""
        max_previous_end = f"""max(ended) OVER (
            PARTITION BY {", ".join(self.keys)} ORDER BY started, attempts DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        flagged = sessions.selectExpr("*", f"started <= {max_previous_end} AS absorbed")
        return flagged.filter("absorbed IS NOT TRUE").drop("absorbed")
