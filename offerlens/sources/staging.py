"""Derived tables staged once per version of their inputs.

Parsing the event log's JSON payloads is the most expensive step of every
query, and many queries need the parsed log.  A staged table is written once
under ``<shared dir>/staged/<name>/<fingerprint>`` and read back by every later
query; the fingerprint covers the input files' paths, sizes and modification
times and the library version, so a changed input or a new release stages a
new copy.  Concurrent writers each write their own attempt folder; readers
take the first committed attempt.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerlens import __version__
from offerlens.sources.storage import _fs, complete_runs, job_session, shared_dir, write_table


def fingerprint(spark: SparkSession, paths: Sequence[str], salt: str = "") -> str:
    """A digest of the files under ``paths``: their names, sizes and modification times."""
    entries = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(entries) + [salt, __version__]).encode()).hexdigest()
    return digest[:20]


def _committed_attempts(spark: SparkSession, root: str) -> list[str]:
    fs, _ = _fs(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/attempt=*/_SUCCESS")
    return sorted(st.getPath().getParent().toString() for st in (fs.globStatus(pattern) or []))


def staged_table(spark: SparkSession, name: str, input_paths: Sequence[str], build: Callable[[SparkSession], DataFrame],
                 partition_by: Sequence[str] = (), salt: str = "") -> DataFrame:
    """The table ``build(session)`` makes from ``input_paths``, written at most once per input version, in a ``job_session``."""
    root = f"{shared_dir(spark)}/staged/{name}/{fingerprint(spark, input_paths, salt)}"
    attempts = _committed_attempts(spark, root)
    if not attempts:
        write_table(build(job_session(spark)), f"{root}/attempt={uuid.uuid4().hex[:12]}", list(partition_by))
        attempts = _committed_attempts(spark, root)
    # Files of an empty table may be missing, so its columns are declared.
    return spark.read.schema(build(spark).schema).parquet(attempts[0])


def staged_run(spark: SparkSession, name: str, input_paths: Sequence[str], run: Callable[[str], object], salt: str = "") -> str:
    """The folder of tables that ``run(folder)`` makes from ``input_paths``, run at most once per input version.

    ``run`` marks its folder with ``finish_run`` once it is complete.
    """
    root = f"{shared_dir(spark)}/staged/{name}/{fingerprint(spark, input_paths, salt)}"
    complete = complete_runs(spark, root)
    if not complete:
        run(f"{root}/attempt={uuid.uuid4().hex[:12]}")
        complete = complete_runs(spark, root)
    return complete[0]


def source_digest(*modules: object) -> str:
    """A digest of the modules' code, for tables whose content depends on it."""
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()[:20]
