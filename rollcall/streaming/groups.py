"""Streaming jobs that maintain per-group state from reports that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import HOUR_SECONDS, time_slot, utc_day
from rollcall.functions.measures import sum_columns
from rollcall.operators.handshakes import explode_entries_outer
from rollcall.session import cached
from rollcall.sources.table import BatchId
from rollcall.streaming.job import StreamJob

_SESSIONS_SCHEMA = """
    gid STRING, session_start TIMESTAMP, session_end TIMESTAMP, n_reports BIGINT,
    connections BIGINT, end_day DATE
"""


class GroupSessions(StreamJob):
    """Sessionizes each group's reports. Inactivity longer than ``gap_hours`` ends a session.

    Reports in the same gap-sized time slot always share a session, so they are pre-aggregated per
    slot. This leaves only a few rows per group and day to sort, regardless of report volume.
    """

    reads = "rt TIMESTAMP, gid STRING, entries ARRAY<STRUCT<count: BIGINT>>"

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 6):
        super().__init__(spark, folder)
        self.gap_hours = gap_hours
        self.sessions = self.table("sessions", _SESSIONS_SCHEMA, "end_day")
        # A lower bound on the session start dates in each partition, used for pruning.
        self.extents = self.table("extents", "end_day DATE, first_day DATE")

    @property
    def _gap(self) -> str:
        return f"INTERVAL {self.gap_hours} HOURS"

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        slots_df = (
            explode_entries_outer(df.dropna(subset=["gid", "rt"]), "count")
            .selectExpr(
                "gid", "rt", "int(is_report) AS n_reports", "count AS connections"
            )
            .groupBy(
                "gid", time_slot("rt", self.gap_hours * HOUR_SECONDS).alias("slot")
            )
            .agg(
                F.min("rt").alias("session_start"),
                F.max("rt").alias("session_end"),
                *sum_columns("n_reports", "connections"),
            )
            .withColumn("end_day", utc_day("session_end"))
            .drop("slot")
        )
        with cached(slots_df):
            days = self._days_in_reach(slots_df)
            with cached(
                self._merge(self.sessions.read(days).unionByName(slots_df))
            ) as merged_df:
                # Widen the extents first: overly wide bounds after a failure are harmless.
                extents_df = merged_df.select(
                    "end_day", utc_day("session_start").alias("first_day")
                )
                self.extents.upsert(extents_df, _earliest_starts, batch)
                self.sessions.replace(merged_df, days, batch)

    def _days_in_reach(self, slots_df: DataFrame) -> list[str]:
        """Find partitions that may have a session within a gap of a slot, without scanning them."""
        bounds = utc_day(f"session_start - {self._gap}"), utc_day(
            f"session_end + {self._gap}"
        )
        days_df = slots_df.select(F.explode(F.sequence(*bounds)).alias("end_day"))
        affected_days = F.lit(self.sessions.partitions_of(days_df)).cast("array<date>")
        overlaps = F.exists(
            affected_days, lambda day: day.between(F.col("first_day"), F.col("end_day"))
        )
        return self.sessions.partitions_of(self.extents.read().filter(overlaps))

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each group's sessions that overlap or are separated by no more than the gap."""
        window = Window.partitionBy("gid").orderBy("session_start")
        latest_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "opens", F.col("session_start") > latest_end + F.expr(self._gap)
            )
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy("gid", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sum_columns("n_reports", "connections"),
            )
            .withColumn("end_day", utc_day("session_end"))
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_day")


def _earliest_starts(extents: DataFrame) -> DataFrame:
    return extents.groupBy("end_day").agg(F.min("first_day").alias("first_day"))


class ServerVersions(StreamJob):
    """Tracks the last-seen time per group and server version. The latest seen version is current.

    Each batch appends rows only for its own groups. Newer rows supersede older ones on read.
    """

    reads = "rt TIMESTAMP, gid STRING, mv STRING"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.table("versions", "gid STRING, mv STRING, rt TIMESTAMP")

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        self.versions.accumulate(
            _last_seen_by_version(df.dropna()), batch, _last_seen_by_version
        )

    def result(self) -> DataFrame:
        recency_window = Window.partitionBy("gid").orderBy(F.desc("rt"), F.desc("mv"))
        return (
            _last_seen_by_version(self.versions.read())
            .withColumn("place", F.row_number().over(recency_window))
            .groupBy("gid")
            .agg(
                F.expr("max(mv) FILTER (WHERE place = 1) AS current_sv"),
                F.expr("max(rt) FILTER (WHERE place = 1) AS last_seen"),
                F.expr("max(mv) FILTER (WHERE place = 2) AS previous_sv"),
                F.expr("max(rt) FILTER (WHERE place = 2) AS previous_seen"),
                F.max("place").alias("n_versions"),
            )
        )


def _last_seen_by_version(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("gid", "mv").agg(F.max("rt").alias("rt"))
