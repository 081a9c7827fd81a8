"""Exactly-once table sinks for ``foreachBatch``, built on a tiny commit log.

A micro-batch may run again after a failure (same batch id, same input). The
sinks here make that harmless without deleting anything:

* every write goes to a fresh folder ``<table>/data/<batch_id>-<token>``;
* the batch is committed by creating ``<table>/_commits/<batch_id>`` (atomic
  create-and-rename), whose content names the folder;
* a batch whose commit already exists is skipped;
* readers see only committed folders.

``AppendSink`` keeps every committed batch (an append-only table).
``UpsertSink`` keeps a full snapshot per committed batch: the previous
snapshot with the batch's keys replaced. Snapshots suit the small report
tables it is used for (bounded by advertisers x types x time buckets).
``LatestPerKeySink`` appends each batch's rows tagged with the batch id and
resolves, when read, every key to the rows of the latest batch that wrote
it: a batch writes only what it touched, for large tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.sources import storage

COMMITS = "_commits"
DATA = "data"


def _commit_name(batch_id: int) -> str:
    return f"{batch_id:020d}"


class CommitLog:
    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        out = []
        for name in storage.list_names(self.spark, f"{self.table_dir}/{COMMITS}"):
            if name.startswith(".") or not name.isdigit():
                continue
            folder = storage.read_text(self.spark, f"{self.table_dir}/{COMMITS}/{name}").strip()
            out.append((int(name), folder))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self.table_dir}/{COMMITS}/{_commit_name(batch_id)}")

    def new_folder(self, batch_id: int) -> str:
        return f"{self.table_dir}/{DATA}/{batch_id:020d}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: int, folder: str) -> None:
        storage.write_text(self.spark, f"{self.table_dir}/{COMMITS}/{_commit_name(batch_id)}", folder + "\n")


class AppendSink:
    """foreachBatch sink appending each committed batch once; ``write(df, folder)`` does the writing."""

    def __init__(self, spark: SparkSession, table_dir: str, schema=None, write=None):
        self.log = CommitLog(spark, table_dir)
        self.schema = schema
        self._write = write or (lambda df, folder: df.write.mode("errorifexists").parquet(folder))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        folder = self.log.new_folder(batch_id)
        self._write(batch, folder)
        self.log.commit(batch_id, folder)

    def read(self) -> DataFrame:
        spark = self.log.spark
        folders = [f for _, f in self.log.committed()]
        if not folders:
            return spark.createDataFrame([], self.schema)
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*folders)


class UpsertSink:
    """foreachBatch sink keeping the latest row per key: each batch's rows replace those keys."""

    def __init__(self, spark: SparkSession, table_dir: str, keys: list[str], schema):
        self.log = CommitLog(spark, table_dir)
        self.keys = list(keys)
        self.schema = schema

    def current(self) -> DataFrame:
        spark = self.log.spark
        committed = self.log.committed()
        if not committed:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(committed[-1][1])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        cols = [f.name for f in self.schema.fields]
        rows = batch.select(*cols)
        kept = self.current().join(rows.select(*self.keys), on=self.keys, how="left_anti")
        folder = self.log.new_folder(batch_id)
        kept.unionByName(rows).write.mode("errorifexists").parquet(folder)
        self.log.commit(batch_id, folder)

    def read(self) -> DataFrame:
        return self.current()


class LatestPerKeySink:
    """foreachBatch sink where each batch's rows for a key replace all earlier rows of that key (merge on read).

    ``compact()`` writes the resolved rows (with their batch ids) as a
    snapshot, committed through its own log; readers then combine the latest
    snapshot with the batches after it, so reads stay proportional to the
    table rather than to its history. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, table_dir: str, keys: list[str], schema):
        self.keys = list(keys)
        self.schema = schema
        self._append = AppendSink(spark, table_dir, write=self._write)
        self._snapshots = CommitLog(spark, f"{table_dir.rstrip('/')}/_snapshots")
        self._batch_id = None

    def _write(self, df: DataFrame, folder: str) -> None:
        df.withColumn("_batch", F.lit(self._batch_id).cast("long")).write.mode("errorifexists").parquet(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._batch_id = batch_id
        cols = [f.name for f in self.schema.fields]
        self._append(batch.select(*cols), batch_id)

    def _tagged_rows(self, of: DataFrame | None = None) -> DataFrame | None:
        spark = self._append.log.spark
        snapshots = self._snapshots.committed()
        upto = snapshots[-1][0] if snapshots else -1
        folders = [f for b, f in self._append.log.committed() if b > upto]
        if snapshots:
            folders.append(snapshots[-1][1])
        if not folders:
            return None
        rows = spark.read.parquet(*folders)
        if of is not None:
            rows = rows.join(of, of.columns, "left_semi")
        latest = F.max("_batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_latest", latest).where(F.col("_batch") == F.col("_latest")).drop("_latest")

    def read(self, of: DataFrame | None = None) -> DataFrame:
        """The resolved table, or only its rows that match one of ``of``, which has some of the key columns."""
        rows = self._tagged_rows(of)
        if rows is None:
            return self._append.log.spark.createDataFrame([], self.schema)
        return rows.select(*[f.name for f in self.schema.fields])

    def compact(self) -> int | None:
        """Snapshot the resolved table up to the last committed batch; returns that batch id."""
        committed = self._append.log.committed()
        if not committed:
            return None
        upto = committed[-1][0]
        snapshots = self._snapshots.committed()
        if snapshots and snapshots[-1][0] >= upto:
            return upto
        rows = self._tagged_rows()
        folder = self._snapshots.new_folder(upto)
        rows.write.mode("errorifexists").parquet(folder)
        self._snapshots.commit(upto, folder)
        return upto
