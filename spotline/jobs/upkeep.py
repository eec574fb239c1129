"""Lasting upkeep of the fact, the unkeyed log and the daily totals, over many sessions.

A :class:`Store` keeps five targets and a journal in a folder that the caller
names.  Each session opens it, completes what an earlier one left unfinished,
and applies only what is new:

* ``catch_up`` applies the deliveries that the journal doesn't list yet.  All
  of them go into one plan: for each date the last new delivery holding it
  wins, so a target is written once a session, however many deliveries came.
* ``withdraw`` takes one delivery back out and restores, on the dates it owned,
  what the delivery before it said.

A session first writes what it is going to change to the journal, then changes
the targets, then marks itself finished.  Every write replaces whole dates, or
the rows that a delivery brought, so it can be repeated: after a stop the next
session writes all targets again and keeps the journal's figures, which were
taken before the first write.

The staged rows may be many, the dates that each delivery holds are few.  These
are listed once a session; what a delivery replaces is decided on that list,
and only rows that end up in a target are kept at hand to write the targets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..operators.current import date_owners, delivered_dates, owned_or_undated, rows_in_use
from ..operators.sizing import release_sides, sized_broadcast
from ..plans import facts, totals
from ..schemas import PARTNER, STAGING_COLUMNS, STAGING_SCHEMA
from ..session import shared_root
from ..sinks.keyed import DateReplacedTable, KeyedLog

APPLY, WITHDRAW = "apply", "withdraw"
LOG = "unkeyed_log"
JOURNAL_SCHEMA = T.StructType([
    T.StructField("session", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("rows_deleted", T.LongType()), T.StructField("rows_inserted", T.LongType()),
    T.StructField("imps_change", T.LongType())])
FINISHED_SCHEMA = T.StructType([T.StructField("session", T.LongType())])

#: Order in which deliveries are applied: by session, within one by load time, then by name.
ORDER = ("session", "insertion_datetime", "file_name")


@dataclass
class Target:
    """A stored target that deliveries replace by date."""

    name: str
    table: DateReplacedTable
    measure: str
    rows: Callable[[DataFrame], DataFrame]  # from staged rows to the target's rows, with the file they come from
    scope: dict | None = None
    keyed_dates_only: bool = False  # a delivery then replaces only the dates for which it has rows with a line item ID
    as_staged: bool = False  # the target's rows are the staged rows

    @property
    def date_col(self) -> str:
        return self.table.date_col

    def replacing(self, staged: DataFrame) -> DataFrame:
        """The staged rows, or the delivered dates, that decide which dates a delivery replaces."""
        staged = staged.where("date is not null")
        return staged.where("edi_order_number is not null") if self.keyed_dates_only else staged

    def sizes(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Rows (n) and impressions (imps) of the target's rows by the given keys."""
        return rows.groupBy(*keys).agg(F.count("*").alias("n"),
                                       F.coalesce(F.sum(self.measure), F.lit(0)).cast("bigint").alias("imps"))

    def brought(self, staged: DataFrame, days: DataFrame) -> DataFrame:
        """Rows and impressions that each file brings for each date, from its rows and its delivered dates."""
        if self.as_staged:
            return days.groupBy("file_name", self.date_col).agg(F.sum("n").alias("n"), F.sum("imps").alias("imps"))
        return self.sizes(self.rows(staged), "file_name", self.date_col)


class Store:
    """The targets and the journal below ``location``; a folder that holds them already is taken up again."""

    def __init__(self, spark: SparkSession, location: str, market_codes: DataFrame, network_map: DataFrame,
                 partner: str = PARTNER):
        self.spark = spark
        at = location.rstrip("/")

        def totals_table(name: str, schema: T.StructType) -> DateReplacedTable:
            return DateReplacedTable(spark, name, schema, "event_date", ("partner",), f"{at}/{name}")

        scope = {"partner": partner}
        self.targets = [
            Target("fact", DateReplacedTable(spark, "fact", STAGING_SCHEMA, "date", location=f"{at}/fact"),
                   "impressions", lambda staged: staged.select(*STAGING_COLUMNS), as_staged=True),
            Target("line_item_daily", totals_table("line_item_daily", totals.LINE_ITEM_DAILY_SCHEMA), "imps",
                   lambda staged: totals.line_item_daily_by_file(staged, partner), scope),
            Target("dma_daily", totals_table("dma_daily", totals.DMA_DAILY_SCHEMA), "imps",
                   lambda staged: totals.dma_daily_by_file(staged, market_codes, partner), scope),
            Target("network_daily", totals_table("network_daily", totals.NETWORK_DAILY_SCHEMA), "imps",
                   lambda staged: totals.network_daily_by_file(staged, network_map, partner), scope, True),
        ]
        self.log = KeyedLog(spark, LOG, facts.UNKEYED_LOG_SCHEMA, f"{at}/{LOG}")
        self._journal = KeyedLog(spark, "journal", JOURNAL_SCHEMA, f"{at}/journal")
        self._finished = KeyedLog(spark, "finished", FINISHED_SCHEMA, f"{at}/finished")

    # -- reading -------------------------------------------------------------
    def read(self, target: str) -> DataFrame:
        """The stored rows of a target by its name."""
        return self.log.read() if target == LOG else next(t for t in self.targets if t.name == target).table.read()

    def journal(self) -> DataFrame:
        """What every delivery changed, applied or withdrawn, one row per target."""
        return self._journal.read()

    def deliveries(self, and_also: str | None = None) -> DataFrame:
        """(session, file_name) of the deliveries that are applied and not withdrawn, and of ``and_also``."""
        actions = self.journal().select("session", "action", "file_name").distinct()
        withdrawn = actions.where((F.col("action") == WITHDRAW) & ~F.col("file_name").eqNullSafe(and_also))
        return (actions.where(F.col("action") == APPLY).join(withdrawn, "file_name", "left_anti")
                .select("session", "file_name"))

    # -- sessions ------------------------------------------------------------
    def catch_up(self, staged: DataFrame) -> None:
        """Apply the deliveries (files) of ``staged`` that were never applied, in load order."""
        days = self._days(staged)
        self._complete(staged, days)
        seen = sized_broadcast(self.journal().select("file_name").distinct())
        # Stored, because the journal that it is compared with changes next.
        new = days.join(seen, "file_name", "left_anti").checkpoint()
        if not new.isEmpty():
            self._run(APPLY, self._plan_apply(_of_files(staged, new), new), staged, days)
        release_sides()

    def withdraw(self, staged: DataFrame, file_name: str | None = None) -> None:
        """Take a delivery, by default the one applied last, back out of the fact and the totals.

        ``staged`` holds the rows of the other deliveries, from which its dates
        are restored.  A delivery that isn't applied changes nothing.  The
        unkeyed log stays: it records what came.  A withdrawn file isn't
        applied again; send the right rows under another name.
        """
        days = self._days(staged)
        self._complete(staged, days)
        applied = self._applied(days).select(*ORDER).distinct()
        if file_name is not None:
            applied = applied.where(F.col("file_name") == file_name)
        last = applied.orderBy(*(F.desc(c) for c in ORDER)).first()
        if last:
            self._run(WITHDRAW, self._plan_withdrawal(last["file_name"], staged, days), staged, days)
        release_sides()

    def _days(self, staged: DataFrame) -> DataFrame:
        """The dates that each staged delivery holds, stored so that the staged rows are read once for them."""
        shared_root(self.spark)
        return delivered_dates(staged).checkpoint()

    def _applied(self, days: DataFrame, and_also: str | None = None) -> DataFrame:
        """Delivered dates of the applied deliveries, with the session that applied them."""
        return days.join(sized_broadcast(self.deliveries(and_also)), "file_name")

    def _last_session(self, log: KeyedLog) -> int:
        return log.read().agg(F.max("session")).first()[0] or 0

    def _run(self, action: str, plan: DataFrame, staged: DataFrame, days: DataFrame) -> None:
        """Enter the planned changes in the journal, then make them."""
        session = self._last_session(self._journal) + 1
        entries = plan.select(F.lit(session).cast("bigint").alias("session"), F.lit(action).alias("action"), "file_name",
                              "target", "rows_deleted", "rows_inserted", "imps_change")
        self._journal.put(entries.coalesce(1), session)
        self._complete(staged, days)

    def _complete(self, staged: DataFrame, days: DataFrame) -> None:
        """Write the targets for the journal's last session, unless it is finished."""
        session = self._last_session(self._journal)
        if session == self._last_session(self._finished):
            return
        planned = self.journal().where(F.col("session") == session).select("action", "file_name").distinct()
        missing = planned.join(days, "file_name", "left_anti").first()
        if missing:
            raise ValueError(f"a session stopped while it changed {missing['file_name']}, which is no longer staged")
        first = planned.first()
        if first["action"] == APPLY:
            self._apply_all(staged, _of_files(days, planned))
        else:
            for target in self.targets:
                self._restore(target, first["file_name"], staged, days)
        self._finished.put(self.spark.range(1).select(F.lit(session).cast("bigint").alias("session")), session)

    # -- new deliveries --------------------------------------------------------
    def _apply_all(self, staged: DataFrame, days: DataFrame) -> None:
        """Write what the deliveries of ``days`` leave in each target."""
        new = _of_files(staged, days)
        owners = [date_owners(target.replacing(days)) for target in self.targets]
        kept = rows_in_use(new, owners).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for target, owned in zip(self.targets, owners):
                current = owned_or_undated(kept, sized_broadcast(owned))
                # Each date gets staged rows, so none is emptied in a target that holds these.
                dates = None if target.as_staged else target.replacing(days).select(F.col("date").alias(target.date_col))
                target.table.apply(target.rows(current), dates, F.col("file_name"), target.scope)
        finally:
            kept.unpersist()
        self.log.put(facts.unkeyed_log_scan_time(new), F.col("file_name"))

    def _plan_apply(self, new: DataFrame, days: DataFrame) -> DataFrame:
        """Rows and impressions that each new delivery removes and adds, had they been applied one by one.

        On a date a delivery removes what the new delivery before it brought,
        or, if it is the first, what is stored.
        """
        files = days.select("file_name").distinct()
        out = []
        for target in self.targets:
            day = target.date_col
            covered = (target.replacing(days).unionByName(days.where("date is null"))
                       .groupBy("file_name", F.col("date").alias(day)).agg(F.max("insertion_datetime").alias("loaded")))
            brought = target.brought(new, days).withColumnsRenamed({"file_name": "_file", day: "_day"})
            same = (F.col("file_name") == F.col("_file")) & F.col(day).eqNullSafe(F.col("_day"))
            held = covered.join(brought, same, "left").na.fill(0, ["n", "imps"])
            stored = target.table.dated.read()
            for column, value in (target.scope or {}).items():
                stored = stored.where(F.col(column) == value)
            stored = target.sizes(stored.join(sized_broadcast(covered.select(day).distinct()), day, "left_semi"), day)
            before = Window.partitionBy(day).orderBy("loaded", "file_name")
            # Rows without a date are never removed.
            changes = (held.join(stored.withColumnsRenamed({"n": "stored_n", "imps": "stored_imps"}), day, "left")
                       .select("file_name", "n", "imps",
                               *(F.when(F.col(day).isNotNull(), F.coalesce(F.lag(c).over(before), f"stored_{c}"))
                                 .alias(f"old_{c}") for c in ("n", "imps"))).na.fill(0))
            out.append(self._entries(files, changes, target.name))
        zero = F.lit(0).cast("bigint")
        logged = facts.unkeyed_log_scan_time(new).select("file_name", F.lit(1).alias("n"), zero.alias("imps"),
                                                         zero.alias("old_n"), zero.alias("old_imps"))
        out.append(self._entries(files, logged, LOG).withColumn("imps_change", F.lit(None).cast("bigint")))
        plan = out[0]
        for entries in out[1:]:
            plan = plan.unionByName(entries)
        return plan

    @staticmethod
    def _entries(files: DataFrame, changes: DataFrame, name: str) -> DataFrame:
        """One journal row per file, also for those that change nothing."""
        sums = changes.groupBy("file_name").agg(*(F.sum(c).alias(c) for c in ("n", "imps", "old_n", "old_imps")))
        filled = files.join(sums, "file_name", "left").na.fill(0)
        return filled.select("file_name", F.lit(name).alias("target"), F.col("old_n").alias("rows_deleted"),
                             F.col("n").alias("rows_inserted"), (F.col("imps") - F.col("old_imps")).alias("imps_change"))

    # -- withdrawal --------------------------------------------------------------
    def _restored(self, target: Target, name: str, staged: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The dates that the delivery ``name`` owns, and the target's rows for them from the delivery before it."""
        applied = self._applied(days, name)
        owned = sized_broadcast(date_owners(target.replacing(applied), ORDER).where(F.col("file_name") == name)
                                .select("date"))
        others = applied.where(F.col("file_name") != name).join(owned, "date", "left_semi")
        before = sized_broadcast(date_owners(target.replacing(others), ORDER))
        return owned, target.rows(staged.select(*STAGING_COLUMNS).join(before, ["date", "file_name"], "left_semi"))

    def _restore(self, target: Target, name: str, staged: DataFrame, days: DataFrame) -> None:
        owned, rows = self._restored(target, name, staged, days)
        target.table.apply(rows, owned.select(F.col("date").alias(target.date_col)), name, target.scope)
        target.table.undated.remove(name)

    def _plan_withdrawal(self, name: str, staged: DataFrame, days: DataFrame) -> DataFrame:
        """Rows and impressions that leave each target with the delivery ``name``, and that return to it."""
        wrong = staged.where(F.col("file_name") == name)
        files = days.where(F.col("file_name") == name).select("file_name").distinct()
        zero, plan = F.lit(0).cast("bigint"), None
        for target in self.targets:
            owned, rows = self._restored(target, name, staged, days)
            leaving = wrong.where("date is null").unionByName(wrong.join(owned, "date", "left_semi"), True)
            added = target.sizes(rows).select("n", "imps", zero.alias("old_n"), zero.alias("old_imps"))
            gone = target.sizes(target.rows(leaving)).select(zero, zero, "n", "imps")
            entries = self._entries(files, added.union(gone).withColumn("file_name", F.lit(name)), target.name)
            plan = entries if plan is None else plan.unionByName(entries)
        return plan


def _of_files(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of the files that ``listed`` names."""
    return rows.join(sized_broadcast(listed.select("file_name").distinct()), "file_name", "left_semi")
