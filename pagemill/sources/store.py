"""Named tables that outlive a run: versions in folders of their own, and a commit that moves last.

A store is a folder. Changed tables are written to new folders below it; then one small commit file, which lists the folders
of every table, makes all changes visible together. A run that is cut off before its commit leaves the tables as
they were, and whoever still reads an older version can finish. Two writers cannot both make the same commit.

A commit also carries notes, such as the last micro-batch of a stream, so that a repeated step can be recognised.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

#: An appended table is written anew when it has so many folders.
MOST_FOLDERS = 32


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


class TableStore:
    """The tables of one folder, as of the last commit.

    ``partitioned`` names the partition columns of tables, and ``merged`` a function for tables whose appended rows are
    brought together (added up, say, or only the newest kept) when many folders are written anew as one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitioned: Mapping[str, list[str]] | None = None,
        merged: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.partitioned, self.merged = partitioned or {}, merged or {}
        self.written: set[str] = set()
        self.retired: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Look for the last complete commit; one that was cut off while it was written is passed over."""
        files, place = _file_system(self.spark, f"{self.folder}/commits")
        found = [s.getPath() for s in files.listStatus(place)] if files.exists(place) else []
        numbered = sorted(((int(m[1]), p) for p in found if (m := re.fullmatch(r"(\d+)\.json", p.getName()))), key=lambda x: -x[0])
        self.number, self.tables, self.notes = numbered[0][0] if numbered else 0, {}, {}
        for _, path in numbered:
            stream = files.open(path)
            try:
                content = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                commit = json.loads(content)
            except ValueError:
                continue
            self.tables, self.notes = commit["tables"], commit["notes"]
            return

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, schema) -> DataFrame:
        """The current rows of ``table``; none if it was never written."""
        if table not in self.tables:
            return self.spark.createDataFrame([], schema)
        return self._rows(table, self.tables[table], schema)

    def _rows(self, table: str, folders: list[str], schema) -> DataFrame:
        reader, paths = self.spark.read.schema(schema), [f"{self.folder}/{f}" for f in folders]
        if table not in self.partitioned:
            return reader.parquet(*paths)
        rows = reduce(DataFrame.union, [reader.parquet(p) for p in paths])  # each folder has its own partitions
        return rows.select(*self.spark.createDataFrame([], schema).columns)

    def commit(
        self, replace: Mapping[str, DataFrame] | None = None, append: Mapping[str, DataFrame] | None = None, **notes
    ) -> None:
        """Write tables anew or add rows to them, and make all of it current at once.

        Earlier versions written by this object are deleted one commit later; those of earlier runs stay.
        """
        tables, gone = dict(self.tables), []
        for name, rows in (replace or {}).items():
            gone += tables.get(name, [])
            tables[name] = [self._write(name, rows)]
        for name, rows in (append or {}).items():
            tables[name] = [*tables.get(name, []), self._write(name, rows)]
            if len(tables[name]) > MOST_FOLDERS:
                gone += tables[name]
                whole = self._rows(name, tables[name], rows.schema)
                tables[name] = [self._write(name, self.merged[name](whole) if name in self.merged else whole)]
        notes = self.notes | notes
        files, place = _file_system(self.spark, f"{self.folder}/commits/{self.number + 1:010d}.json")
        stream = files.create(place, False)
        try:
            stream.write(bytearray(json.dumps({"tables": tables, "notes": notes}).encode()))
        finally:
            stream.close()
        self.number, self.tables, self.notes = self.number + 1, tables, notes
        for old in self.retired:
            remove_written(self.spark, f"{self.folder}/{old}")
        self.retired = [f for f in gone if f in self.written]

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partitioned.get(name, [])).parquet(f"{self.folder}/{folder}")
        self.written.add(folder)
        return folder
