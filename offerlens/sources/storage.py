"""Where jobs write, and how written tables are read back.

Jobs never delete or overwrite what is already stored.  Each run writes into a
folder of its own (``new_run_dir``) under the shared folder the session names
in ``spark.checkpoint.dir``; reading a written table back cuts the lineage of
the plan that made it, so a lost executor costs a re-read of parquet rather
than a recomputation from the raw log.

Tables that are merged into over time (running totals, incremental
attribution) are stored as change logs: every batch stores the new version of
the rows it touched under its batch number, once, and the current table is
the newest version of each key (``latest_by_key``).  A batch replayed after a
restart finds its rows already committed and writes nothing.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Customer and offer ids are long random texts, which zstd stores in half the room that snappy takes.
# Its buffers lie outside the heap, though, so tables of documents keep the session's own compression.
COMPRESSION = "zstd"

#: Settings of ``job_session``.
JOB_CONF = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.maxConcurrentOutputFileWriters": "16"}


def job_session(spark: SparkSession) -> SparkSession:
    """A session beside the caller's, with the same settings but for those that keep a task's memory small on a long log.

    Stored logs are compact: the rows of a file part of Spark's usual 128 MB fill more than a gigabyte when they are sorted
    or shuffled, and then spill.  Here the parts are smaller, and a task that writes a partitioned table keeps a file open
    for each partition instead of sorting its rows first.  The caller's session stays as it is.
    """
    own = spark.newSession()
    known = own.conf.getAll
    for key, value in spark.conf.getAll.items():
        if known.get(key) != value and own.conf.isModifiable(key):
            own.conf.set(key, value)
    for key, value in JOB_CONF.items():
        own.conf.set(key, value)
    return own


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; on a
    cluster the setting is required, since a machine-local folder is not
    visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    path = tempfile.mkdtemp(prefix="offerlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder name no earlier run used: ``<root>/<job>/<utc time>-<random>``."""
    base = (root or shared_dir(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, path: str) -> None:
    """Marks a run as complete, once all its tables are written."""
    spark.range(1).write.mode("errorifexists").parquet(f"{path}/complete")


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete runs under ``root``, the oldest first."""
    fs, _ = _fs(spark, root)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/complete/_SUCCESS")) or []
    return sorted(status.getPath().getParent().getParent().toString() for status in found)


def latest_run(spark: SparkSession, job: str, root: str | None = None) -> str | None:
    """The folder of the job's newest complete run, which readers should use; None before the first."""
    runs = complete_runs(spark, f"{(root or shared_dir(spark)).rstrip('/')}/{job}")
    return runs[-1] if runs else None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = COMPRESSION) -> None:
    """Write ``df`` as parquet to a folder that must not exist yet; without ``compression``, with the session's own."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and continue from the stored copy."""
    write_table(df, path, partition_by, compression)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def write_and_reload_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                         parallelism: int = 4) -> dict[str, DataFrame]:
    """Write independent tables under ``out_dir/<name>`` as concurrent Spark jobs.

    The scheduler interleaves the jobs' tasks, so one table's short final
    stages do not leave the cluster idle while it waits.  Returns each table
    read back from its stored copy.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {name: pool.submit(write_and_reload, spark, df, f"{out_dir}/{name}", compression=COMPRESSION)
                   for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished queries that nothing refers to any more.

    Spark does so when the driver's JVM collects garbage, which a long run of
    queries that need little memory there may not cause for half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch number -> folder of one committed attempt, for a batch store under ``root``.

    An attempt counts once its write job committed (Spark's ``_SUCCESS``
    marker); attempts that died half-way are ignored, never removed.
    """
    fs, _ = _fs(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    statuses = fs.globStatus(pattern)
    found: dict[int, str] = {}
    for status in statuses or []:
        folder = status.getPath().getParent().toString()
        batch = int(folder.rstrip("/").split("/")[-2].split("=", 1)[1])
        if batch not in found or folder < found[batch]:
            found[batch] = folder
    return found


def write_batch_once(spark: SparkSession, df: DataFrame, root: str, batch_id: int,
                     partition_by: list[str] | None = None) -> bool:
    """Store one batch's rows under ``root/batch_id=<n>/attempt=<random>``.

    Skipped when the batch already has a committed attempt, so a batch that is
    replayed after a restart is not stored twice.  Returns whether it wrote.
    """
    if int(batch_id) in committed_batches(spark, root):
        return False
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex[:12]}"
    write_table(df, path, partition_by)
    return True


def require_own_checkpoint(spark: SparkSession, root: str, checkpoint_dir: str) -> None:
    """Refuses to stream into a batch store that another checkpoint filled.

    A new checkpoint numbers its batches from 0 again, and numbers that the
    store already holds would be skipped as replays, which loses their rows.
    """
    fs, offsets = _fs(spark, f"{checkpoint_dir.rstrip('/')}/offsets")
    if committed_batches(spark, root) and not fs.exists(offsets):
        raise ValueError(f"{root} holds batches of another checkpoint than {checkpoint_dir}; resume that one or start a new store")


def read_batches(spark: SparkSession, root: str, schema, after: int | None = None,
                 upto: int | None = None) -> DataFrame:
    """The rows of every committed batch, with their ``batch_id``; empty when none.

    ``after`` and ``upto`` keep only batches with ``after < batch_id <= upto``;
    folders outside the range are not read.  Partition folders inside an
    attempt (such as ``_bucket=7``) come back as columns when ``schema`` names
    them, so filters on them prune folders.
    """
    paths = sorted((b, p) for b, p in committed_batches(spark, root).items()
                   if (after is None or b > after) and (upto is None or b <= upto))
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    # One scan over the chosen folders; batch and attempt come from the folder names.
    df = spark.read.schema(schema).option("basePath", root.rstrip("/")).parquet(*[p for _, p in paths])
    # Without a single file, as after partitioned batches without rows, the folder names are not read.
    batch = F.col("batch_id") if "batch_id" in df.columns else F.lit(None)
    return df.withColumn("batch_id", batch.cast("int")).drop("attempt")


def newest_versions(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of the newest batch of every key, keeping ``batch_id``.

    The newest batch that touched a key holds its full current rows (one or
    several rows per key, or a single marker row the caller filters out).
    NULL is a key value of its own.  The newest batch per key is an
    aggregate joined back, so a key with many rows is never gathered into one
    window partition.
    """
    newest = changes.groupBy(*keys).agg(F.max("batch_id").alias("_newest"))
    renamed = newest.select(*[F.col(k).alias(f"_n_{k}") for k in keys], "_newest")
    cond = None
    for k in keys:
        c = changes[k].eqNullSafe(renamed[f"_n_{k}"])
        cond = c if cond is None else cond & c
    return (
        changes.join(renamed, cond & (changes["batch_id"] == renamed["_newest"]))
        .drop("_newest", *[f"_n_{k}" for k in keys])
    )


def latest_by_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every key of a change log read by ``read_batches``."""
    return newest_versions(changes, keys).drop("batch_id")


def committed_snapshots(spark: SparkSession, root: str) -> dict[int, str]:
    """Last covered batch -> folder of one committed snapshot of a change log under ``root``."""
    fs, _ = _fs(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_snapshot/upto=*/attempt=*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent().toString()
        upto = int(folder.rstrip("/").split("/")[-2].split("=", 1)[1])
        if upto not in found or folder < found[upto]:
            found[upto] = folder
    return found


def _changes(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """The newest snapshot's rows (with their batch ids) and the batches after it."""
    snapshots = committed_snapshots(spark, root)
    base = max((u for u in snapshots if upto is None or u <= upto), default=None)
    later = read_batches(spark, root, schema, after=base, upto=upto)
    if base is None:
        return later
    snapshot_schema = later.schema
    return spark.read.schema(snapshot_schema).parquet(snapshots[base]).unionByName(later)


def read_changes(spark: SparkSession, root: str, schema, keys: list[str], upto: int | None = None) -> DataFrame:
    """The current table of a change log, or that after batch ``upto``: the newest version of every key.

    Starts from the newest compacted snapshot, so the cost of a read follows
    the number of keys plus the batches since the last compaction, not the
    whole life of the log.  A single snapshot or batch has only newest versions.
    """
    base = max((u for u in committed_snapshots(spark, root) if upto is None or u <= upto), default=None)
    later = [b for b in committed_batches(spark, root) if (base is None or b > base) and (upto is None or b <= upto)]
    if len(later) + (base is not None) == 1:
        return _changes(spark, root, schema, upto).drop("batch_id")
    return latest_by_key(_changes(spark, root, schema, upto), keys)


def compact_changes(spark: SparkSession, root: str, schema, keys: list[str]) -> int | None:
    """Store the newest version of every key, as of the newest committed batch, as a snapshot.

    Batches stay where they are; later reads start from the snapshot and the
    batches after it.  Returns the last batch the snapshot covers (None when
    nothing is committed).  Run it when no batch up to that number is still
    being written, e.g. between streaming runs.  A snapshot already committed
    for that batch is not written again.
    """
    batches = committed_batches(spark, root)
    if not batches:
        return None
    upto = max(batches)
    if upto in committed_snapshots(spark, root):
        return upto
    rows = newest_versions(_changes(spark, root, schema, upto=upto), keys)
    rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_snapshot/upto={upto}/attempt={uuid.uuid4().hex[:12]}")
    return upto


__all__ = [
    "job_session",
    "shared_dir",
    "new_run_dir",
    "finish_run",
    "complete_runs",
    "latest_run",
    "write_table",
    "write_and_reload",
    "write_and_reload_all",
    "release_shuffles",
    "committed_batches",
    "write_batch_once",
    "read_batches",
    "newest_versions",
    "latest_by_key",
    "committed_snapshots",
    "read_changes",
    "compact_changes",
]
