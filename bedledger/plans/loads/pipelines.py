"""Loads that write: the warehouse folder, its ledger, rejects and counts.

A warehouse folder holds the stored tables and a ledger:

``{root}/tables/{table}.parquet``
    the current tables; ``hospital_beds`` is partitioned by week;
``{root}/staging/{attempt}/{table}.parquet``
    what one attempt at a batch of files produces: the next ``hospitals`` and
    ``hospital_quality`` and, of ``hospital_beds``, only the weeks the batch
    touches; every attempt has its own folder and id;
``{root}/_ledger/``
    a JSON table with one row per file and step (``staged``, ``published``);
``{root}/rejects/`` and ``{root}/rejects_table/``
    lines set aside (CSV with a header, partitioned by file, table and action;
    and the same with reasons as an array);
``{root}/load_counts/``
    inserted, updated, unchanged, superseded and rejected per file and table.

Rows of the appended outputs carry their attempt id and are read only for
attempts the ledger records, so output of an attempt that stopped part way is
never counted, even when the batch is retried under the same tag. The CSV
files in ``rejects`` are written when a batch is published.

A batch is applied in two steps. It is first computed from the current tables
and written to its staging folder, and the ledger records it as staged. It is
then published: the small tables are replaced from staging and the touched
week partitions of ``hospital_beds`` are replaced with a dynamic partition
overwrite, so a load never rewrites weeks it does not touch. The ledger then
records it as published. Publishing only copies staged files, so it can be
repeated: a run that stops after staging, or half way through publishing, is
completed on restart by publishing again; a run that stops before its staged
entry leaves nothing that is ever read, and the batch is computed again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bedledger.operators.relational import materialize
from bedledger.plans.feeds.checks import week_gate
from bedledger.plans.loads.replay import ReplayResult, capacity_load_summary, rating_load_summary, replay
from bedledger.sources.tables import Warehouse, empty_table, read_table, table_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("attempt", T.StringType()),
    ]
)
TABLES = ("hospitals", "hospital_beds", "hospital_quality")
STAGED = "staged"
PUBLISHED = "published"


class MultiWeekFileError(ValueError):
    """A capacity file carries other than exactly one week."""


class LostLedgerError(RuntimeError):
    """A warehouse folder holds tables without the ledger that describes them."""


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only if none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


@dataclass
class WarehouseStore:
    """A warehouse folder with its tables, staged batches and a ledger."""

    spark: SparkSession
    root: str

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def ledger_path(self) -> str:
        return self._path("_ledger")

    @property
    def tables_root(self) -> str:
        return self._path("tables")

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).json(self.ledger_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def _published(self) -> DataFrame:
        return self.ledger().where(F.col("step") == PUBLISHED)

    def current(self) -> tuple[int, str | None]:
        """Number of the newest published version and the tables folder
        (0, None before anything is published)."""
        row = self._published().agg(F.max("version").alias("v")).first()
        if row is None or row["v"] is None:
            return 0, None
        return int(row["v"]), self.tables_root

    def applied_files(self) -> DataFrame:
        """Files whose batch is published, with their outcome and version."""
        return self._published().select("source_file", "feed", "outcome", "version")

    def tables(self) -> Warehouse:
        """The current tables, or empty ones if nothing was published yet."""
        if self.current()[1] is None:
            return Warehouse(*[empty_table(self.spark, t) for t in TABLES])
        return Warehouse.read(self.spark, self.tables_root)

    def create_tables(self, seed: Warehouse | None = None) -> None:
        """Publish ``seed`` (or empty tables) as version 1 unless a version exists.

        The ledger first notes the start, so a creation that stopped half way
        is done again, while tables whose ledger was lost are left alone."""
        if self.current()[1] is not None:
            return
        if self.ledger().isEmpty():
            if self._holds_tables():
                raise LostLedgerError(f"{self.tables_root} holds tables but {self.ledger_path} is missing; restore it or use another folder")
            self._append_ledger(0, self.tables_root, [], "created", "creating", "created")
        seed = seed or Warehouse(*[empty_table(self.spark, t) for t in TABLES])
        seed.hospitals.write.mode("overwrite").parquet(table_path(self.tables_root, "hospitals"))
        _write_beds(seed.beds, table_path(self.tables_root, "hospital_beds"), "overwrite")
        seed.quality.write.mode("overwrite").parquet(table_path(self.tables_root, "hospital_quality"))
        self._append_ledger(1, self.tables_root, [], "created", PUBLISHED, "created")

    def _holds_tables(self) -> bool:
        for name in TABLES:
            try:
                self.spark.read.schema("hospital_pk string").parquet(table_path(self.tables_root, name))
                return True
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
        return False

    def _append_ledger(
        self, version: int, folder: str, files: list[tuple], batch_tag: str, step: str, attempt: str
    ) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(version, folder, f, feed, ts, outcome, now, batch_tag, step, attempt) for f, feed, ts, outcome in files]
        if not rows:
            rows = [(version, folder, None, None, None, "empty", now, batch_tag, step, attempt)]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").json(self.ledger_path)

    def stage(self, result: ReplayResult, files: list[tuple], batch_tag: str) -> tuple[int, str, str]:
        """Write a batch's outputs to a new staging folder and record it as
        staged; returns the version, the folder and the attempt id."""
        version = self.current()[0] + 1
        attempt = f"{batch_tag}-{uuid.uuid4().hex[:12]}"
        folder = self._path("staging", attempt)
        result.hospitals.write.mode("errorifexists").parquet(table_path(folder, "hospitals"))
        result.quality.write.mode("errorifexists").parquet(table_path(folder, "hospital_quality"))
        _write_beds(result.beds_touched, table_path(folder, "hospital_beds"), "errorifexists")
        self._write_outcome(result, attempt)
        self._append_ledger(version, folder, files, batch_tag, STAGED, attempt)
        return version, folder, attempt

    def _write_outcome(self, result: ReplayResult, attempt: str) -> None:
        """Append a load's rejects and counts under its attempt id."""
        result.rejects.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._path("rejects_table"))
        # The counts read the lines set aside back instead of finding them again.
        written = self.spark.read.schema(T.StructType([*result.rejects.schema, T.StructField("attempt", T.StringType())])).parquet(self._path("rejects_table"))
        result = replace(result, rejects=written.where(F.col("attempt") == attempt).drop("attempt"))
        counts = capacity_load_summary(result).unionByName(rating_load_summary(result))
        counts.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._path("load_counts"))
        inserted = result.bed_changes.where(F.col("action") == "insert").groupBy("collection_week").agg(
            F.count(F.lit(1)).alias("inserted")
        )
        inserted.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._path("bed_inserts_by_week"))

    def _publish_rejects(self, attempt: str) -> None:
        """Write an attempt's rejects as files for people; safe to repeat."""
        rejects = self.spark.read.parquet(self._path("rejects_table")).where(F.col("attempt") == attempt)
        write_reject_files(rejects.drop("attempt"), self._path("rejects"))

    def create_loaded(self, result: ReplayResult, files: list[tuple]) -> None:
        """Create the tables as a load of ``files`` onto other tables leaves them,
        with its rejects and counts. Meant for a new folder: every row is
        written once instead of copying the old tables first."""
        self.create_tables(Warehouse(result.hospitals, result.beds, result.quality))
        attempt = f"created-{uuid.uuid4().hex[:12]}"
        self._write_outcome(result, attempt)
        self._publish_rejects(attempt)
        self._append_ledger(self.current()[0], self.tables_root, files, attempt, PUBLISHED, attempt)

    def publish(self, version: int, folder: str, files: list[tuple], batch_tag: str, attempt: str) -> None:
        """Copy a staged batch into the tables; safe to repeat."""
        hospitals = read_table(self.spark, folder, "hospitals")
        quality = read_table(self.spark, folder, "hospital_quality")
        beds = read_table(self.spark, folder, "hospital_beds")
        hospitals.write.mode("overwrite").parquet(table_path(self.tables_root, "hospitals"))
        quality.write.mode("overwrite").parquet(table_path(self.tables_root, "hospital_quality"))
        _write_beds(beds, table_path(self.tables_root, "hospital_beds"), "overwrite", dynamic=True)
        self._publish_rejects(attempt)
        self._append_ledger(version, folder, files, batch_tag, PUBLISHED, attempt)

    def commit(self, result: ReplayResult, files: list[tuple], batch_tag: str) -> int:
        """Stage and publish one batch."""
        version, folder, attempt = self.stage(result, files, batch_tag)
        self.publish(version, folder, files, batch_tag, attempt)
        return version

    def recover(self) -> None:
        """Publish batches that were staged but not published, oldest first.

        The pending rows are one per file of an unpublished batch, so what is
        collected is bounded by the number of files."""
        published = self._published().select("batch").distinct()
        pending = (
            self.ledger()
            .where(F.col("step") == STAGED)
            .join(published, "batch", "left_anti")
            .orderBy("version", "received_at", "source_file")
            .collect()
        )
        batches: dict[str, list] = {}
        for r in pending:
            rows = batches.setdefault(r["batch"], [])
            if not rows or rows[0]["attempt"] == r["attempt"]:
                rows.append(r)
        for tag, rows in batches.items():
            files = [(r["source_file"], r["feed"], r["received_at"], r["outcome"]) for r in rows if r["source_file"]]
            self.publish(rows[0]["version"], rows[0]["folder"], files, tag, rows[0]["attempt"])

    def record_files(self, files: list[tuple], batch_tag: str) -> None:
        """Note files as settled in the current version without loading them."""
        version, _ = self.current()
        self._append_ledger(version, self.tables_root, files, batch_tag, PUBLISHED, batch_tag)

    def without_withdrawn(self, lines: DataFrame) -> DataFrame:
        """``lines`` less those of files that were taken back."""
        withdrawn = self.applied_files().where("outcome = 'withdrawn'").select("source_file").distinct()
        return lines.join(withdrawn, "source_file", "left_anti").select(*lines.columns)

    def has_batch(self, batch_tag: str) -> bool:
        """Whether a batch with this tag is published."""
        return self._published().where(F.col("batch") == batch_tag).limit(1).count() > 0

    def _committed_attempts(self) -> DataFrame:
        """Attempts that were staged or published; output of an attempt that
        stopped earlier is ignored."""
        return self.ledger().where(F.col("step").isin(STAGED, PUBLISHED)).select("attempt").distinct()

    def rejects(self) -> DataFrame:
        """Every line set aside so far, with its reasons as an array."""
        df = self.spark.read.parquet(self._path("rejects_table"))
        return df.join(self._committed_attempts(), "attempt", "left_semi").drop("attempt")

    def bed_inserts_by_week(self) -> DataFrame:
        """Bed keys inserted per week, summed over all committed batches."""
        try:
            df = self.spark.read.parquet(self._path("bed_inserts_by_week"))
        except AnalysisException:
            return self.spark.createDataFrame([], "collection_week date, inserted bigint")
        joined = df.join(self._committed_attempts(), "attempt", "left_semi")
        return joined.groupBy("collection_week").agg(F.sum("inserted").alias("inserted"))

    def load_counts(self) -> DataFrame:
        """Per file and table counts of every committed batch."""
        df = self.spark.read.parquet(self._path("load_counts"))
        return df.join(self._committed_attempts(), "attempt", "left_semi").drop("attempt")


def write_reject_files(rejects: DataFrame, folder: str) -> None:
    """Lines set aside as CSV files with a header, one folder per file, table and
    action, reasons joined into one text. Folders written before for the same
    file, table and action are replaced."""
    (
        rejects.withColumn("reasons", F.array_join("reasons", "; "))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file", "table_name", "action")
        .option("header", True)
        .csv(folder)
    )


def _write_beds(beds: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    """Write bed rows partitioned by week. Range-partitioning on (week,
    hospital) first gives each task a contiguous slice, so a week folder holds
    few files at any scale. With ``dynamic``, an overwrite replaces only the
    week partitions present in ``beds``."""
    writer = beds.repartitionByRange("collection_week", "hospital_pk").write.mode(mode).partitionBy("collection_week")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def file_list(cap: DataFrame, rat: DataFrame) -> list[tuple]:
    """Files of both feeds in arrival order, with their gate outcome.

    The list has one entry per landed file, so it is bounded by the number of
    files, not lines."""
    gate = week_gate(cap).select(
        "source_file",
        F.lit("capacity").alias("feed"),
        "received_at",
        F.when(F.col("passes_gate"), "applied").otherwise("refused_mixed_weeks").alias("outcome"),
    )
    ratings = rat.groupBy("source_file").agg(F.min("received_at").alias("received_at")).select(
        "source_file", F.lit("rating").alias("feed"), "received_at", F.lit("applied").alias("outcome")
    )
    rows = gate.unionByName(ratings).orderBy("received_at", "source_file").collect()
    return [(r["source_file"], r["feed"], r["received_at"], r["outcome"]) for r in rows]


def load_files(
    store: WarehouseStore,
    typed_capacity: DataFrame,
    typed_rating: DataFrame,
    today=None,
    strict: bool = False,
    batch_tag: str | None = None,
) -> int:
    """Apply the given typed lines (any number of files of both feeds) to the
    current tables as one batch, then stage and publish it.

    With ``strict``, a capacity file that carries other than one week raises
    :class:`MultiWeekFileError` before anything is written; otherwise it is
    refused whole and its lines are recorded as rejects. Files that were taken
    back from this warehouse are left out."""
    typed_capacity, typed_rating = store.without_withdrawn(typed_capacity), store.without_withdrawn(typed_rating)
    files = file_list(typed_capacity, typed_rating)
    if strict:
        refused = [f for f, feed, _, outcome in files if outcome != "applied"]
        if refused:
            raise MultiWeekFileError(f"files carry other than one week: {', '.join(refused)}")
    store.create_tables()
    store.recover()
    if batch_tag is not None and store.has_batch(batch_tag):
        # A retry of a batch that an earlier attempt published.
        return store.current()[0]
    result = replay(store.tables(), typed_capacity, typed_rating, today, persist=True)
    try:
        return store.commit(result, files, batch_tag=batch_tag or uuid.uuid4().hex[:12])
    finally:
        result.release()


def backfill(
    store: WarehouseStore,
    typed_capacity: DataFrame,
    typed_rating: DataFrame,
    seed: Warehouse,
    today=None,
    files_per_batch: int = 32,
    stop_after_batches: int | None = None,
) -> Warehouse:
    """Replay every landed file in arrival order onto ``seed``, restartably.

    Files go in consecutive batches; each batch is applied to the current
    tables, staged and published with the files it applied. A rerun first
    publishes a batch that was staged but not published, skips files the
    ledger holds and computes again a batch that was not staged, so however
    often it is stopped and restarted the result equals one uninterrupted run.
    ``stop_after_batches`` ends the run early, as a stop would."""
    store.create_tables(seed)
    store.recover()
    ensure_checkpoint_dir(store.spark, f"{store.root.rstrip('/')}/_checkpoints")
    # Every batch reads only its own files and columns of the typed lines.
    typed_capacity, typed_rating = materialize(typed_capacity), materialize(typed_rating)
    done = {r["source_file"] for r in store.applied_files().where(F.col("source_file").isNotNull()).collect()}
    # The file list is one row per landed file, bounded by the number of files.
    pending = [f for f in file_list(typed_capacity, typed_rating) if f[0] not in done]
    batches = [pending[i : i + files_per_batch] for i in range(0, len(pending), files_per_batch)]
    for n, batch in enumerate(batches):
        if stop_after_batches is not None and n >= stop_after_batches:
            break
        names = [f for f, _, _, _ in batch]
        cap = typed_capacity.where(F.col("source_file").isin(names))
        rat = typed_rating.where(F.col("source_file").isin(names))
        result = replay(store.tables(), cap, rat, today, persist=True)
        try:
            store.commit(result, batch, batch_tag=uuid.uuid4().hex[:12])
        finally:
            result.release()
    return store.tables()


def warehouse_run_root(spark: SparkSession, job: str, key: str) -> str:
    """A folder for a job's warehouse under the session's warehouse location,
    stable for the same job and input so that a rerun resumes."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/bedledger/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, key).hex[:16]}"

