"""Versioned tables and append-only logs on plain Parquet.

Parquet folders cannot be updated in place, and overwriting a folder that a
job is reading destroys its input. So every change is written to a new folder
and made visible by a commit record:

    root/
      v3fa2c1d07a1e/         data of one version (with Spark's _SUCCESS marker)
      v81b0e4429c03/         data of a later version
      _commits/000001.json   {"version": 1, "folder": "v3fa2c1d07a1e", ...}

A version exists only once its commit record exists, and the record is written
after the data write has finished. A crashed or retried write leaves an
unreferenced folder that readers never see; a retry writes a fresh folder from
the previous committed version. Commit records are created without overwrite,
so two writers cannot both claim one version.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.sources import files

COMMITS = "_commits"


class VersionedTable:
    """A table whose every version is an immutable Parquet folder.

    With ``bucket_by`` and ``buckets`` every version is written hash-bucketed
    and sorted by that key, and read back through an external catalog table
    over the version's folder (registered on first read in a session). Joins
    and aggregations on the key then read the table in bucket order with no
    shuffle of the table itself; only the other side moves.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType | None = None,
        bucket_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket_by = bucket_by
        self.buckets = buckets if bucket_by else None

    # -- commit records ---------------------------------------------------
    def _versions(self) -> list[int]:
        """The numbers of all committed versions, oldest first."""
        names = files.list_names(self.spark, f"{self.root}/{COMMITS}")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _record(self, version: int) -> dict:
        return files.read_json(self.spark, f"{self.root}/{COMMITS}/{version:06d}.json")

    def commits(self) -> list[dict]:
        """All commit records, oldest first."""
        return [self._record(v) for v in self._versions()]

    def latest(self) -> dict | None:
        """The newest commit record, or None for a table with no version."""
        versions = self._versions()
        return self._record(versions[-1]) if versions else None

    def find(self, **meta) -> dict | None:
        """The latest commit whose metadata has all the given values."""
        for entry in map(self._record, reversed(self._versions())):
            if all(entry.get(k) == v for k, v in meta.items()):
                return entry
        return None

    # -- data -------------------------------------------------------------
    def path_of(self, entry: dict) -> str:
        """The folder of a committed version."""
        return f"{self.root}/{entry['folder']}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version (the latest by default).

        Raises ``FileNotFoundError`` when the table has no such version.
        """
        versions = self._versions()
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(f"no committed version of {self.root}")
        return self.read_staged(self._record(version or versions[-1])["folder"])

    def read_or_empty(self) -> DataFrame:
        """The latest version, or an empty table with the declared schema."""
        if self.latest() is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version of {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.read()

    def stage(
        self,
        df: DataFrame,
        partition_by: list[str] | None = None,
        compression: str | None = None,
    ) -> str:
        """Write ``df`` to a fresh folder that no reader sees yet; returns the folder."""
        folder = f"v{uuid.uuid4().hex[:12]}"
        if self.bucket_by:
            (
                df.write.mode("errorifexists")
                .format("parquet")
                .bucketBy(self.buckets, self.bucket_by)
                .sortBy(self.bucket_by)
                .option("path", f"{self.root}/{folder}")
                .saveAsTable(self._catalog_name(folder))
            )
            return folder
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def read_staged(self, folder: str) -> DataFrame:
        """Read a written folder, committed or not (bucketed tables through the catalog)."""
        path = f"{self.root}/{folder}"
        if self.bucket_by:
            name = self._catalog_name(folder)
            if not self.spark.catalog.tableExists(name):
                schema = self.schema or self.spark.read.parquet(path).schema
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
                self.spark.sql(
                    f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.bucket_by}`) "
                    f"SORTED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS LOCATION '{path}'"
                )
            return self.spark.table(name)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def _catalog_name(self, folder: str) -> str:
        # One external table per version folder, named after its location.
        return "dataward_" + hashlib.md5(f"{self.root}/{folder}".encode()).hexdigest()[:20]

    def publish(self, folder: str, meta: dict | None = None) -> dict:
        """Make a staged folder the next version by writing its commit record."""
        previous = self.latest()
        version = previous["version"] + 1 if previous else 1
        entry = {"version": version, "folder": folder, **(meta or {})}
        files.write_json(self.spark, f"{self.root}/{COMMITS}/{version:06d}.json", entry)
        return entry

    def commit(
        self,
        df: DataFrame,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
        compression: str | None = None,
    ) -> dict:
        """Write ``df`` as the next version and record it; returns the commit."""
        return self.publish(self.stage(df, partition_by, compression), meta)


class AppendLog(VersionedTable):
    """An append-only log: each append is one committed folder; reads union them."""

    def read(self, version: int | None = None) -> DataFrame:
        """Every committed append (up to ``version``), as one DataFrame."""
        return self.read_appends([c for c in self.commits() if version is None or c["version"] <= version])

    def read_appends(self, commits: list[dict]) -> DataFrame:
        """The rows of some appends, given by their commit records."""
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no committed append in {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[self.path_of(c) for c in commits])

    def append(self, df: DataFrame, meta: dict | None = None) -> dict:
        """Write ``df`` as the next append and record it."""
        return self.commit(df, meta)


class TableGroup:
    """Tables that change together: one commit record publishes a version of
    each, so readers never see one table's new rows beside another's old ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, root)

    def commit(self, tables: dict[str, DataFrame], meta: dict | None = None) -> dict:
        """Write the next version of all ``tables``, then record it."""
        folder = f"v{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.versions.root}/{folder}/{name}")
        return self.versions.publish(folder, {"tables": list(tables), **(meta or {})})

    def read(self, name: str) -> DataFrame:
        """The latest version of table ``name``."""
        entry = self.versions.latest()
        if entry is None or name not in entry["tables"]:
            raise FileNotFoundError(f"no committed version of {name} in {self.versions.root}")
        return self.spark.read.parquet(f"{self.versions.path_of(entry)}/{name}")


class PartedTable:
    """A keyed table in many parts, whose versions share the parts that did not change.

    A row's part follows from a hash of its key. The commit record names the
    folder of each part, so an upsert stores only the parts that hold its keys
    again, and the new version takes over all others as they are. With parts of
    about one file, a small delta to a large table writes a few files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, parts: int):
        self.spark, self.schema, self.key, self.parts = spark, schema, key, parts
        self.versions = VersionedTable(spark, root)

    def _part(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.parts))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.versions.root}/{f}" for f in folders])

    def _folders(self) -> dict[str, str]:
        return (self.versions.latest() or {"parts": {}})["parts"]

    def read(self) -> DataFrame:
        """The latest version."""
        return self._read(list(self._folders().values()))

    def holding(self, rows: DataFrame) -> DataFrame:
        """The parts of the latest version where the keys of ``rows`` belong."""
        folders = self._folders()
        return self._read([folders[p] for p in self._touched(rows) if p in folders])

    def _touched(self, rows: DataFrame) -> list[str]:
        # At most as many as the table has parts.
        return [str(r[0]) for r in rows.select(self._part()).distinct().collect()]

    def upsert(self, rows: DataFrame, meta: dict | None = None) -> dict:
        """Insert new keys and replace the rows of known ones, as the next
        version. ``rows`` has at most one row per key."""
        return self.replace(rows.select(self.key), rows, meta)

    def replace(self, keys: DataFrame, rows: DataFrame, meta: dict | None = None) -> dict:
        """Remove all ``keys`` and insert ``rows``, whose keys are among them, as
        the next version."""
        merged = self.holding(keys).join(keys.select(self.key), self.key, "left_anti").unionByName(rows)
        folder = f"v{uuid.uuid4().hex[:12]}"
        split = merged.withColumn("part", self._part()).repartition("part")
        split.write.partitionBy("part").parquet(f"{self.versions.root}/{folder}")
        touched = self._touched(keys)
        names = files.list_names(self.spark, f"{self.versions.root}/{folder}")
        # A part that has lost all its rows has no folder.
        written = {p: f"{folder}/part={p}" for p in touched if f"part={p}" in names}
        kept = {p: f for p, f in self._folders().items() if p not in touched}
        return self.versions.publish(folder, {"parts": kept | written, **(meta or {})})


def load_table(spark: SparkSession, df: DataFrame, root: str, schema: T.StructType, meta: dict | None = None) -> dict:
    """Load ``df`` as the next version of the table at ``root`` with a declared
    schema: columns are matched by name and safely up-cast to the declared
    types (a missing column or a narrowing cast fails the load); the version
    replaces earlier ones for readers."""
    return VersionedTable(spark, root, schema).commit(df.to(schema), meta)
