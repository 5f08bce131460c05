"""Folder operations on any file system that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import run_concurrently


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables and small JSON documents. Writes never overwrite existing data."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def children(self) -> list[Folder]:
        """The entries of this folder by name, without hidden ones; none if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith((".", "_"))]

    def files(self) -> list[str]:
        """Recursively list the full paths of non-hidden files at or below this path."""
        fs, path = self.hadoop()
        file_paths = []
        for status in fs.listStatus(path):
            entry = Folder(self.spark, status.getPath().toString())
            if not entry.name.startswith((".", "_")):
                file_paths.extend(
                    entry.files() if status.isDirectory() else [entry.path]
                )
        return sorted(file_paths)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders that the caller wrote."""
        fs, path = self.hadoop()
        recursive = True
        fs.delete(path, recursive)

    def copy_to(self, target: Folder) -> None:
        """Copy a folder of bounded size, such as a saved model, to a path that does not exist yet."""
        delete_source = overwrite = False
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *self.hadoop(),
            *target.hadoop(),
            delete_source,
            overwrite,
            self.spark._jsc.hadoopConfiguration(),
        )

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        fs, path = (self / name).hadoop()
        overwrite = False
        stream = fs.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Create a JSON file."""
        self.write_text(name, json.dumps(document, indent=2, ensure_ascii=False))

    def read_json(self, name: str) -> Any:
        """Read a JSON file, raising FileNotFoundError if it is missing."""
        return read_json(self.spark, (self / name).path)

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return (self / f"{name}.parquet").path

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists."""
        return Folder(self.spark, self.table_path(name)).exists()

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. Passing a schema avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.table_path(name))

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a new table and return a DataFrame that reads it. Compression defaults to the session's codec."""
        df.write.partitionBy(*partition_by).parquet(
            self.table_path(name), compression=compression
        )
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames that read them."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON file at ``path``, raising FileNotFoundError if it is missing."""
    fs, hadoop_path = Folder(spark, path).hadoop()
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
