"""Report tables: versioned writes made visible by a commit marker.

Each write goes to a fresh folder ``<root>/<table>/_runs/<run>``. Once Spark has
committed the data, an empty marker ``<root>/_commits/<run>`` is created, and
readers only ever see marked runs, so a failed or interrupted run never replaces
the previous table. Tables written under one run id become current together,
with one marker.

Spark skips folders whose names begin with an underscore: opening a table's own
folder never mixes its runs. Readers use :meth:`TableStore.current`, or open the
folder that :meth:`TableStore.current_path` names.

Run ids sort in commit order: a nanosecond clock by default, or a caller's
sequence number (a micro-batch id), which also makes replaying that sequence
number a no-op. Nothing here deletes files; :meth:`TableStore.superseded` lists
the folders that a retention job may remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cartwheel.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where report tables go: ``spark.cartwheel.output.dir`` if set, else a
    ``cartwheel`` folder in the session's warehouse directory."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartwheel"


class _Fs:
    """The Hadoop filesystem of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def is_dir(self, path: str) -> bool:
        p = self._Path(path)
        return self.fs.exists(p) and self.fs.getFileStatus(p).isDirectory()

    def names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def touch(self, path: str) -> None:
        self.fs.create(self._Path(path), False).close()


def is_directory(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).is_dir(path)


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self._fs = _Fs(spark, self.root)

    def committed_runs(self, name: str) -> list[str]:
        """Committed run ids of ``name``, oldest first."""
        marked = set(self._fs.names(f"{self.root}/_commits"))
        return sorted(marked.intersection(self._fs.names(f"{self.root}/{name}/_runs")))

    def run_path(self, name: str, run: str) -> str:
        return f"{self.root}/{name}/_runs/{run}"

    def folders(self, name: str, run: str) -> list[str]:
        """Names of the files and partition folders of one run."""
        return self._fs.names(self.run_path(name, run))

    def current_path(self, name: str) -> str | None:
        """The folder that holds the current rows of ``name``, or None."""
        runs = self.committed_runs(name)
        return self.run_path(name, runs[-1]) if runs else None

    def superseded(self, name: str) -> list[str]:
        """Folders of committed runs that a later one has replaced.

        Queries started earlier may still read them, so a retention job should
        leave each for as long as the longest query takes.
        """
        return [self.run_path(name, r) for r in self.committed_runs(name)[:-1]]

    def has_run(self, name: str, seq: int) -> bool:
        prefix = f"{seq:020d}-"
        return any(r.startswith(prefix) for r in self.committed_runs(name))

    def new_run(self, seq: int | None = None) -> str:
        """An unused run id that sorts after those of earlier runs."""
        number = time.time_ns() if seq is None else seq
        return f"{number:020d}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        seq: int | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` as a new committed run of ``name``; return its rows.

        With ``seq`` given and a run of that sequence number already
        committed, nothing is written and the committed run is returned.
        """
        if seq is not None:
            done = [r for r in self.committed_runs(name) if r.startswith(f"{seq:020d}-")]
            if done:
                return self._read([self.run_path(name, done[-1])], df.schema, fmt)
        run = self.new_run(seq)
        self.stage(name, df, run, partition_by, fmt)
        self.commit(run)
        return self._read([self.run_path(name, run)], df.schema, fmt)

    def stage(
        self,
        name: str,
        df: DataFrame,
        run: str,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> None:
        """Write ``df`` as the rows of ``name`` in ``run``, not yet current."""
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.run_path(name, run))

    def commit(self, run: str) -> None:
        """Make every table staged under ``run`` current, all at once."""
        self._fs.touch(f"{self.root}/_commits/{run}")

    def _read(self, paths, schema, fmt):
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)

    def current(self, name: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
        """The newest committed run of ``name``, or None."""
        path = self.current_path(name)
        return None if path is None else self._read([path], schema, fmt)
