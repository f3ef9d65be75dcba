"""Incremental models whose shuffles and writes scale with the change set, not the table size."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.models import gold
from tierhouse.models.quality import CheckResults, count_failures
from tierhouse.models.silver import DeduplicationRule
from tierhouse.operators.frames import sum_by_key, union_all
from tierhouse.operators.joins import (
    bloom_filter_matches,
    filter_possible_duplicates,
    filter_definitely_unique,
)
from tierhouse.plans.models import Backlog, Model
from tierhouse.sources.keyed import PREVIOUS_COLUMN, UPSERT_NUMBER_COLUMN, is_correction
from tierhouse.sources.tables import (
    NO_MONTH,
    Table,
    prune_folders_by_month,
    month_of_folder,
)
from tierhouse.sources.versions import Marks, Version
from tierhouse.sources.warehouse import Warehouse

# Set on a mart while some of its months may be ahead of its recorded source version.
_BACKFILLED = "backfilled"
_FUNNEL_KEYS = ["event_date", "event_name"]


@dataclass(frozen=True)
class KeyedModel(Model):
    """A silver table deduplicated to one row per key by ``rule``."""

    rule: DeduplicationRule

    def apply(self, warehouse: Warehouse, backlog: Backlog) -> None:
        self.merge(warehouse, warehouse[self.source].read(backlog.added), backlog.marks)

    def merge(
        self, warehouse: Warehouse, landed_df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Upsert landed rows, producing the same result as a full rebuild.

        Only stored rows whose keys appear in ``landed_df`` are shuffled, and only changed rows
        are written, so merging the same input again writes no rows.
        """
        table, rule = warehouse[self.table], self.rule
        base_version = table.version()
        incoming_df = rule.landed_versions(landed_df)
        row = F.struct(*self.table.stored_columns)
        stored_row = F.col("_stored.row")
        stored_df = table.written_rows_of(incoming_df, base_version.folders)
        existing_df = rule.stored_versions(
            stored_df.withColumn(
                "_stored", F.struct(UPSERT_NUMBER_COLUMN, row.alias("row"))
            )
        )
        changed_df = (
            rule.resolve(
                union_all(
                    [existing_df.select(*incoming_df.columns, "_stored"), incoming_df]
                )
            )
            .filter(stored_row.isNull() | (row != stored_row))
            .withColumn(
                PREVIOUS_COLUMN, stored_row.dropFields(*self.table.merge_columns)
            )
        )
        table.upsert(changed_df, base_version, marks)

    def test(self, warehouse: Warehouse) -> CheckResults:
        """Run the checks, limiting key checks to the keys written since they last passed."""
        table = warehouse[self.table]
        key_checks = [check for check in self.checks if check.column == self.rule.key]
        version = table.version()
        passed_mark = f"passed {' '.join(map(str, key_checks))}"
        added_folders = table.added_since(version.marks.get(passed_mark), version)
        full_df = untested_df = table.read(version.folders)
        if added_folders is not None:
            untested_df = table.read_matching(
                table.written_rows(added_folders), version.folders
            )
        violations = {
            c: c.offenders(untested_df if c in key_checks else full_df)
            for c in self.checks
        }
        results = count_failures(table.first_versions(version.folders), violations)
        if added_folders != [] and set(results.failed).isdisjoint(key_checks):
            table.mark({passed_mark: version.number})
        return results


class EventsModel(KeyedModel):
    """The events fact table, which has wide rows and few duplicate keys."""

    def _publish_build(
        self, warehouse: Warehouse, source_df: DataFrame, marks: Marks
    ) -> None:
        """Deduplicate only possible duplicates and write all other rows without a shuffle."""
        table, key = warehouse[self.table], self.rule.key
        deduplicated_df = table.regrouped(
            self.build(filter_possible_duplicates(source_df, key))
        )
        current_df = self.rule.unrivalled(
            filter_definitely_unique(source_df, key)
        ).unionByName(deduplicated_df)
        table.publish_whole(table.write(current_df), marks)


@dataclass(frozen=True)
class DailyModel(Model):
    """A mart that aggregates facts by the UTC day of their ``fact_time`` column."""

    fact_time: str

    def apply(self, warehouse: Warehouse, backlog: Backlog) -> None:
        """Recompute the days affected by the old and new versions of changed facts."""
        fact_table = warehouse[self.source]
        deltas_df = _to_signed_deltas(
            fact_table.written_rows(backlog.added), self.fact_time
        )
        days = _collect_distinct_days(deltas_df, self.fact_time)
        facts_df = fact_table.read_months(_to_month_keys(days), backlog.source.folders)
        marks = {**backlog.marks, _BACKFILLED: False}
        self._replace_days(warehouse[self.table], backlog.target, days, facts_df, marks)

    def backfill_month(
        self,
        warehouse: Warehouse,
        year: int,
        month: int,
        facts_df: DataFrame | None = None,
    ) -> None:
        """Recompute one month from silver or from ``facts_df``, leaving other months unchanged."""
        days = [date(year, month, day + 1) for day in range(monthrange(year, month)[1])]
        base_version = warehouse[self.table].version()
        source = warehouse[self.source]
        if facts_df is None:
            facts_df = source.read_months(
                _to_month_keys(days), source.version().folders
            )
        self._replace_days(
            warehouse[self.table], base_version, days, facts_df, {_BACKFILLED: True}
        )

    def _replace_days(
        self,
        mart: Table,
        base_version: Version,
        days: Collection[date | None],
        facts_df: DataFrame,
        marks: Marks,
    ) -> None:
        """Recompute the given days from the facts, rewriting only their month partitions.

        Adding NaN or a very large value to a sum cannot be reversed by subtraction, so these days
        are aggregated from scratch. Groups that have become empty are dropped.
        """
        affected_folders = _get_folders_for_days(days, base_version)
        unchanged_df = mart.read(affected_folders).filter(
            ~utc.is_in_days(self.table.month_of, days)
        )
        recomputed_df = self.build(facts_df.filter(utc.on_days(self.fact_time, days)))
        new_folders = mart.write(
            recomputed_df.unionByName(unchanged_df).hint("rebalance")
        )
        mart.exchange(
            affected_folders, new_folders, marks=marks, unchanged_since=base_version
        )


class FunnelModel(DailyModel):
    """The funnel mart, whose exact distinct counts are maintained incrementally."""

    def apply(self, warehouse: Warehouse, backlog: Backlog) -> None:
        """Apply signed deltas to the mart's counts.

        A group's distinct count increases when a user's or session's event count in that group goes
        from zero to positive, and decreases in the reverse case. Only the events of affected users
        and sessions need counting, so the rest of an affected day is never shuffled. Earlier
        corrections are also read as signed deltas, which avoids joining all facts on event id.
        """
        if backlog.target.marks.get(_BACKFILLED):
            super().apply(warehouse, backlog)
            return
        fact_table = warehouse[self.source]
        mart = warehouse[self.table]
        base_version = backlog.target
        columns = "event_ts", "event_name", "session_id", "user_id"
        deltas_df = _to_signed_deltas(fact_table.written_rows(backlog.added), *columns)
        days = _collect_distinct_days(deltas_df, "event_ts")
        keys = [*_FUNNEL_KEYS, "measure", "member"]
        folders = prune_folders_by_month(backlog.source.folders, _to_month_keys(days))
        inserts_df = fact_table.first_versions(folders).select(
            *columns, F.lit(1).alias("sign")
        )
        corrections_df = fact_table.written_rows(list(filter(is_correction, folders)))
        history_df = inserts_df.unionByName(_to_signed_deltas(corrections_df, *columns))
        members_df = _unpivot_sessions_and_users(
            history_df.filter(utc.on_days("event_ts", days)), F.col("sign").alias("now")
        )
        member_deltas_df = _unpivot_sessions_and_users(deltas_df, "sign")
        new_count = F.col("now")
        old_count = F.col("now") - F.col("sign")
        distinct_deltas_df = (
            sum_by_key(
                keys,
                [
                    bloom_filter_matches(members_df, member_deltas_df, keys),
                    member_deltas_df,
                ],
            )
            .fillna(0)
            .withColumn(
                "change",
                (new_count > 0).cast("bigint") - (old_count > 0).cast("bigint"),
            )
            .select(*_FUNNEL_KEYS, *map(_measure_delta, ("sessions", "users")))
        )
        event_deltas_df = deltas_df.select(
            _event_date(), "event_name", F.col("sign").alias("event_count")
        )
        affected_folders = _get_folders_for_days(days, base_version)
        updated_df = sum_by_key(
            _FUNNEL_KEYS,
            [mart.read(affected_folders), distinct_deltas_df, event_deltas_df],
        ).fillna(0)
        new_folders = mart.write(updated_df.filter(F.col("event_count") > 0))
        mart.exchange(
            affected_folders,
            new_folders,
            marks=backlog.marks,
            unchanged_since=base_version,
        )


class PopularityModel(Model):
    """The product mart, whose additive counts can be updated without rescanning the facts."""

    def apply(self, warehouse: Warehouse, backlog: Backlog) -> None:
        """Add the counts of new row versions and subtract those of the versions they replace."""
        mart = warehouse[self.table]
        base_version = backlog.target
        changes_df = warehouse[self.source].written_rows(backlog.added)
        deltas_df = gold.product_popularity(
            _to_signed_deltas(changes_df, "product_id", "event_name"), F.col("sign")
        )
        updated_df = sum_by_key(
            "product_id", [mart.read_stored(base_version.folders), deltas_df]
        )
        new_folders = mart.write(updated_df.filter(F.col("_events") > 0))
        mart.exchange(
            base_version.folders,
            new_folders,
            marks=backlog.marks,
            unchanged_since=base_version,
        )


def _to_signed_deltas(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return each written row with ``sign`` 1 and each replaced row with ``sign`` -1."""
    previous = F.col(PREVIOUS_COLUMN)
    new_row = F.struct(*columns, F.lit(1).alias("sign"))
    old_row = F.struct(
        *(previous[name].alias(name) for name in columns), F.lit(-1).alias("sign")
    )
    deltas = F.when(previous.isNull(), F.array(new_row)).otherwise(
        F.array(new_row, old_row)
    )
    return changes_df.select(F.inline(deltas))


def _collect_distinct_days(df: DataFrame, timestamp_column: str) -> list[date | None]:
    """Collect the distinct UTC days to the driver. The result is bounded by the date range."""
    return [day for (day,) in df.select(utc.day(timestamp_column)).distinct().collect()]


def _to_month_keys(days: Iterable[date | None]) -> set[int]:
    return {day.year * 100 + day.month if day else NO_MONTH for day in days}


def _get_folders_for_days(days: Iterable[date | None], version: Version) -> list[str]:
    months = _to_month_keys(days)
    return [folder for folder in version.folders if month_of_folder(folder) in months]


def _event_date() -> Column:
    return utc.day("event_ts").alias("event_date")


def _unpivot_sessions_and_users(
    events_df: DataFrame, weight: Column | str
) -> DataFrame:
    """Unpivot each event's non-null session and user ids into ``(measure, member)`` rows."""
    unpivoted = F.expr(
        "stack(2, 'sessions', session_id, 'users', user_id) AS (measure, member)"
    )
    return events_df.select(_event_date(), "event_name", unpivoted, weight).filter(
        "member IS NOT NULL"
    )


def _measure_delta(measure: str) -> Column:
    return F.when(F.col("measure") == measure, F.col("change")).alias(measure)
