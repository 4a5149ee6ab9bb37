"""The schema of every file of a Parquet table.

Spark infers a table's schema from one file and reads columns that another file
lacks as NULL. Here each file's own footer is read, by tasks of the cluster, so
a table of many files is checked as fast as its footers can be fetched.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

#: Footers that one task reads.
FILES_PER_TASK = 256


def _schema_of(uri: str) -> str | None:
    """A file's schema as JSON; None if only Spark can open its store."""
    try:
        system, path = FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None
    with system.open_input_file(path) as f:
        # The stored types alone: what a writer noted about its own types is not what Spark reads.
        stored = pq.read_metadata(f).schema.to_arrow_schema().remove_metadata()
    return from_arrow_schema(stored, prefer_timestamp_ntz=True).json()


def _schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with ThreadPoolExecutor(16) as pool:
            found = list(pool.map(_schema_of, batch.column("file").to_pylist()))
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(found, pa.string())], names=["file", "schema"])


def file_schemas(spark: SparkSession, table: DataFrame) -> Iterator[tuple[str, T.StructType]]:
    """One file for each distinct schema among the files that ``table`` reads, with that schema.

    Only distinct schemas reach the driver. Files in a store that pyarrow can't
    open are looked up one by one through Spark's own reader.
    """
    files = table.inputFiles()
    tasks = -(-len(files) // FILES_PER_TASK)
    rows = spark.sparkContext.parallelize([(f,) for f in files], max(tasks, min(len(files), spark.sparkContext.defaultParallelism)))
    found = spark.createDataFrame(rows, "file string").mapInArrow(_schemas, "file string, schema string")
    distinct = found.groupBy("schema").agg({"file": "min"}).collect()
    for schema, file in distinct:
        if schema is not None:
            yield file, T.StructType.fromJson(json.loads(schema))
    if any(schema is None for schema, _ in distinct):
        with ThreadPoolExecutor(16) as pool:
            yield from zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True)
