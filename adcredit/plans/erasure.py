"""Erasing users from the stored events and impressions, and what that does to the reports.

Both tables are stored side by side in one folder for each version, and a small
commit file names the version that holds. An erasure writes both tables anew and
then commits them together, so a run that stops leaves both as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.plans.reports import report_cells
from adcredit.sources import storage
from adcredit.streaming.commit_log import CommitLog

TABLES = ("ad_events", "ad_impressions")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def is_listed(user_ids: list[str]) -> Column:
    """Whether user_id equals one of ``user_ids``, ignoring the case of A-Z; a null one never does."""
    lower = str.maketrans(UPPER, LOWER)
    return F.coalesce(F.translate("user_id", UPPER, LOWER).isin([user.translate(lower) for user in user_ids]), F.lit(False))


class UserTables:
    """The events and impressions stored under ``folder``, which are only ever replaced together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.log = spark, CommitLog(spark, folder)
        self.written: list[str] = []

    def read(self) -> tuple[DataFrame, ...]:
        _, version = self.log.committed()[-1]
        return tuple(self.spark.read.parquet(f"{version}/{name}") for name in TABLES)

    def replace(self, events: DataFrame, impressions: DataFrame) -> None:
        """Store both tables as the new version; if that fails, the one before still holds."""
        committed = self.log.committed()
        number = committed[-1][0] + 1 if committed else 1
        version = self.log.new_folder(number)
        try:
            for name, table in zip(TABLES, (events, impressions), strict=True):
                table.write.parquet(f"{version}/{name}")
            self.log.commit(number, version)
        except BaseException:
            storage.delete_own(self.spark, version)
            raise
        self.written.append(version)

    def erase(self, user_ids: list[str]) -> list[str]:
        """Remove all rows of ``user_ids`` from both tables, clean or not; other rows stay as they are.

        Versions that this object wrote are deleted with the rows they still
        hold. Those of earlier runs are returned: their owner has to delete them
        to complete the erasure.
        """
        listed, tables = is_listed(user_ids), self.read()
        if all(table.where(listed).isEmpty() for table in tables):
            return []
        self.replace(*(table.where(~listed) for table in tables))
        *before, (_, current) = self.log.committed()
        for version in (v for v in self.written if v != current):
            storage.delete_own(self.spark, version)
        left = [version for _, version in before if version not in self.written and storage.exists(self.spark, version)]
        self.written = [current]
        return left


def erase_and_restate(tables: UserTables, user_ids: list[str]) -> DataFrame:
    """Erase ``user_ids`` from ``tables``; returns the events and users of each report cell before and after.

    No event is credited to another user's ad, so what is left is what the other
    users have in the reports. One attribution over all rows, before any go,
    counts the erased users apart and so gives both sides.
    """
    cells = report_cells(*tables.read(), erased=is_listed(user_ids))
    count = lambda name, when: F.sum(name if when == "before" else F.when(F.col("erased"), 0).otherwise(F.col(name))).cast("int").alias(f"{name}_{when}")
    counts = storage.materialize(cells.groupBy("advertiser_id", "event_type").agg(*(count(name, when) for name in ("events", "users") for when in ("before", "after"))))
    tables.erase(user_ids)
    return counts
