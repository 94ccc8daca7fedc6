"""A folder of tables that jobs write to and read from, version by version.

Rows go to new folders that never change afterwards. A small log says which
folders make up each table, and a job's whole set of new tables takes effect
with the one file it appends there. A job that stops halfway therefore leaves
the tables as they were, and readers always see tables that belong together.

A store can start from an existing table folder without copying it, and every
job accepts a store in place of one. One job at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version long, name string, part_column string, part string, folder string, schema string"


@dataclass(frozen=True)
class Part:
    """A table's rows with one value of its part column, or all rows of an undivided table (no column)."""

    column: str | None
    value: str | None
    folder: str
    schema: str

    @property
    def columns(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class Version:
    """What a store held at one moment."""

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, dict[str | None, Part]]

    def read(self, name: str) -> DataFrame:
        """One table; filters on its part column skip the folders of other parts."""
        if name not in self.tables:
            raise KeyError(f"{self.path} holds no table {name}")
        parts = list(self.tables[name].values())
        frames = [self.spark.read.schema(p.columns).parquet(p.folder) for p in parts if p.column is None]
        places: dict[str, list[Part]] = {}  # parts may come from another store
        for p in parts:
            if p.column is not None:
                places.setdefault(p.folder.rsplit("/", 1)[0], []).append(p)
        for place, divided in places.items():
            columns = divided[-1].columns
            frames.append(self.spark.read.schema(columns).option("basePath", place)
                          .parquet(*(f"{p.folder}/{p.column}={p.value}" for p in divided)).select(*columns.names))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class TableStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> Version | None:
        """The latest version, or None if nothing was ever stored here."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        number, tables = 0, {}
        # the log has one row for each table or part that a job stored, however many rows those hold
        for row in sorted(log.collect(), key=lambda r: (r.version, r.part_column is not None)):
            parts = tables.setdefault(row.name, {})
            if row.part_column is None:
                parts.clear()
            if row.folder is not None:
                parts[row.part] = Part(row.part_column, row.part, row.folder, row.schema)
            number = row.version
        return Version(self.spark, self.path, number, tables)

    def holds(self, name: str) -> bool:
        version = self.current()
        return version is not None and name in version.tables

    def read(self, name: str) -> DataFrame:
        version = self.current()
        if version is None:
            raise KeyError(f"nothing is stored in {self.path}")
        return version.read(name)

    def with_stored(self, name: str, new: DataFrame, key: list[str], part: str) -> DataFrame:
        """``new`` with the stored rows of the same parts that have other keys, ready to be saved by ``part``."""
        if not self.holds(name):
            return new
        same_parts = self.read(name).join(new.select(part).distinct(), part, "left_semi")
        return new.unionByName(same_parts.join(new.select(*key), key, "left_anti"), allowMissingColumns=True)

    def _switch(self, entries: list[tuple]) -> None:
        version = self.current()
        number = version.number + 1 if version else 1
        rows = pd.DataFrame([(number, *e) for e in entries], columns=["version", "name", "part_column", "part", "folder", "schema"])
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))

    def adopt(self, folders: Mapping[str, tuple[str, T.StructType]]) -> None:
        """Take over existing tables, name: (folder, schema), where they lie."""
        self._switch([(name, None, None, folder, schema.json()) for name, (folder, schema) in folders.items()])

    def branch(self, other: Version) -> None:
        """Start from the tables of another store, which keeps them as they are."""
        self._switch([(name, p.column, p.value, p.folder, p.schema) for name, parts in other.tables.items() for p in parts.values()])

    def save(self, tables: Mapping[str, DataFrame], by: Mapping[str, str] | None = None, afresh: bool = False) -> None:
        """Store all ``tables`` in one step.

        ``by`` names the part column of a table. Of such a table only the parts
        that the new rows name are replaced; others stay, and so do rows stored
        undivided before, unless it is written ``afresh``. A table without one is
        always replaced whole. Part values are not null and consist of letters,
        digits, dots, dashes and underscores.
        """
        entries = []
        for name, df in tables.items():
            folder, column = f"{self.path}/{name}/load={uuid.uuid4().hex}", (by or {}).get(name)
            if column is None:
                df.write.parquet(folder)
                entries.append((name, None, None, folder, df.schema.json()))
                continue
            df = df.withColumn(column, F.col(column).cast("string"))
            df.write.partitionBy(column).parquet(folder)
            parts = self.spark.read.schema(df.schema).parquet(folder).select(column).distinct().collect()
            entries += [(name, column, part, folder, df.schema.json()) for part, in parts]
            if not parts and (afresh or not self.holds(name)):
                entries.append((name, None, None, folder, df.schema.json()))  # an empty table
            elif afresh:
                entries.append((name, None, None, None, None))
        if entries:
            self._switch(entries)
