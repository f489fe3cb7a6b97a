"""Layered tables on plain Parquet: raw (append-only), staging and analytics.

Raw tables are append-only folders: a rerun of an ingest appends duplicates,
and nothing ever rewrites them.

Staging tables and marts are rewritten by their jobs (keyed upserts, full
rebuilds).  Parquet cannot overwrite a folder that the same job reads, so every
rewrite goes to a new, numbered version folder next to the old ones
(``v000007-<random>``).  Spark puts a ``_SUCCESS`` marker into a folder when the
whole write job has committed, so the current version is the highest number with
that marker: a failed or half-committed write (a NULL key, a lost driver) is
never read, and readers keep seeing the previous version.

Within a session the current version and its schema are remembered, so reads
neither list folders nor infer schemas; a new session lists the version
folders once per table.  The current version is also registered in the
session catalog (``<namespace><layer>.<name>``) and re-pointed with
``ALTER TABLE ... SET LOCATION`` on every commit, so SQL views defined over
catalog names always read current data.

A large table that loads change in a few places is kept by month instead (``commit_months``, see ``sources.months``):
its versions share the folders of the months that did not change.

A single writer per table is assumed.  Old versions are kept; removing them is
left to the operator's retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources import months as M
from loanbook.sources.small import empty

_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]{8}")


def ddl(schema: T.StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement for a flat schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def is_local_path(path: str) -> bool:
    """Whether a path names the file system of the machine itself."""
    return path.startswith(("/", "file:"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so every executor sees
    them and lineage can be cut by writing and reading back.  Without that
    setting the session's checkpoint folder is used, then its SQL warehouse
    folder (``spark.sql.warehouse.dir``), the other place the cluster names
    for shared table data.  That one is a folder of the local machine unless
    configured, so only a local session may fall back to it there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if is_local_path(warehouse) and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"{warehouse} is local to one machine: set spark.checkpoint.dir to a folder that all executors share")
    return warehouse


class Warehouse:
    """The raw, staging and analytics layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._current: dict[tuple[str, str], tuple[int, str]] = {}
        self._schemas: dict[tuple[str, str], T.StructType] = {}
        self._months: dict[tuple[str, str], dict[int, str]] = {}
        self._listed: dict[str, dict[int, str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, root: str | None = None) -> "Warehouse":
        """A new, empty warehouse in its own folder below ``root`` (default: the shared folder)."""
        token = uuid.uuid4().hex[:12]
        base = (root or shared_root(spark)).rstrip("/")
        return cls(spark, f"{base}/loanbook/{purpose}-{token}", namespace=f"lb_{token}_")

    # ------------------------------------------------------------------ names
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'"
        )

    def _register(self, layer: str, name: str, location: str, schema: T.StructType | None = None) -> None:
        self._ensure_database(layer)
        table = self.table_name(layer, name)
        if self.spark.catalog.tableExists(table):
            # Re-pointing the table also drops its cached file listing.
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            columns = f"({ddl(schema)}) " if schema is not None else ""
            self.spark.sql(f"CREATE TABLE {table} {columns}USING parquet LOCATION '{location}'")

    def _glob(self, pattern: str) -> list:
        """Hadoop paths that match, in the file system of the pattern."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return [file.getPath() for file in files]

    # -------------------------------------------------------------- raw layer
    def create_raw_table(self, name: str, schema: T.StructType) -> None:
        """Create the raw layer and a typed, append-only table if absent."""
        path = self.location("raw", name)
        if not self.spark.catalog.tableExists(self.table_name("raw", name)):
            empty(self.spark, schema).write.mode("append").parquet(path)
            self._register("raw", name, path, schema)

    def append_raw(self, name: str, df: DataFrame, schema: T.StructType) -> None:
        """Append rows unchanged, typed to the table; a rerun appends duplicates."""
        self.create_raw_table(name, schema)
        conform(df, schema).write.mode("append").parquet(self.location("raw", name))
        self.spark.sql(f"REFRESH TABLE {self.table_name('raw', name)}")

    def read_raw(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location("raw", name))

    # -------------------------------------------------------- versioned layers
    def current(self, layer: str, name: str) -> tuple[int, str] | None:
        """(version, folder) of the current version, or None for a table never written."""
        cached = self._current.get((layer, name))
        if cached is not None:
            return cached
        location = self.location(layer, name)
        # One marker per complete version; data files are not listed.
        folders = [marker.getParent().getName() for marker in self._glob(f"{location}/v*/_SUCCESS")]
        versions = [(int(match[1]), folder) for folder in folders if (match := _VERSION_FOLDER.fullmatch(folder))]
        if not versions:
            return None
        version, newest = max(versions)
        found = (version, f"{location}/{newest}")
        self._current[(layer, name)] = found
        schema = self.spark.read.parquet(found[1]).schema
        if own := M.listed_schema(schema):
            self._use_months(layer, name, self.folders_of(found[1]), own)
        else:
            self._schemas[(layer, name)] = schema
            self._register(layer, name, found[1], schema)
        return found

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def create_table(self, layer: str, name: str, schema: T.StructType) -> None:
        """Create the layer and an empty typed table if absent; do nothing otherwise."""
        if not self.exists(layer, name):
            self.commit(layer, name, empty(self.spark, schema), schema)

    def read_or_empty(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """The current version, or an empty frame of ``schema`` for a table never written."""
        if self.exists(layer, name):
            return self.read(layer, name)
        return empty(self.spark, schema)

    def read(self, layer: str, name: str, months: Collection[int] | None = None) -> DataFrame:
        """The current version; ``months`` picks the folders to read of a table kept by month."""
        found = self.current(layer, name)
        if found is None:
            raise LookupError(f"table {self.table_name(layer, name)} does not exist")
        schema = self._schemas.get((layer, name))
        if (folders := self._months.get((layer, name))) is not None:
            return self.read_folders([f for m, f in folders.items() if months is None or m in months], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(found[1])

    def commit(self, layer: str, name: str, df: DataFrame, schema: T.StructType | None = None) -> str:
        """Write ``df`` as the next version of a table and make it current.

        A failing write never becomes current, so the table stays unchanged.
        """
        previous = self.current(layer, name)
        version = 0 if previous is None else previous[0] + 1
        folder = f"{self.location(layer, name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        data = conform(df, schema) if schema is not None else df
        data.write.mode("errorifexists").parquet(folder)
        if self._months.pop((layer, name), None) is not None:  # kept by month until now
            self.spark.sql(f"DROP TABLE {self.table_name(layer, name)}")  # external: files stay
        self._current[(layer, name)] = (version, folder)
        self._schemas[(layer, name)] = data.schema
        self._register(layer, name, folder, data.schema)
        return folder

    # --------------------------------------------------- tables kept by month
    def commit_months(self, layer: str, name: str, df: DataFrame, schema: T.StructType, date: str,
                      months: Collection[int] | None = None) -> None:
        """Write ``df`` in place of the given months of a table (default: of the whole table).

        Rows belong to the month of the column ``date``.  Other months keep their files, and so do earlier
        versions.  The new version counts once its list of folders is written, after the folders themselves.
        """
        previous = self.current(layer, name)
        root = f"{self.location(layer, name)}/months-{uuid.uuid4().hex}"
        M.write_folders(conform(df, schema), date, root)
        written = {int(path.getName().split("=")[1]): f"{root}/{path.getName()}" for path in self._glob(f"{root}/{M.MONTH}=*")}
        kept = {} if months is None else {m: f for m, f in self._months.get((layer, name), {}).items() if m not in months}
        version = 0 if previous is None else previous[0] + 1
        folder = f"{self.location(layer, name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        M.folder_list(self.spark, kept | written, schema).write.parquet(folder)
        self._current[(layer, name)], self._listed[folder] = (version, folder), kept | written
        self._use_months(layer, name, kept | written, schema)

    def _use_months(self, layer: str, name: str, folders: dict[int, str], schema: T.StructType) -> None:
        self._ensure_database(layer)
        before = self._months.get((layer, name))
        M.point_catalog(self.spark, self.table_name(layer, name), ddl(schema), before, folders, self.location(layer, name))
        self._months[(layer, name)], self._schemas[(layer, name)] = folders, schema

    def folders_of(self, version_folder: str) -> dict[int, str]:
        """Month and folder for a version of a table kept by month; a version never changes, so its list is read once."""
        if version_folder not in self._listed:
            self._listed[version_folder] = dict(self.spark.read.parquet(version_folder).collect())
        return self._listed[version_folder]

    def read_folders(self, folders: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else empty(self.spark, schema)

    def publish_view(self, layer: str, name: str, query_sql: str) -> str:
        """Register a SQL view that is evaluated against current tables on every read."""
        self._ensure_database(layer)
        view = self.table_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query_sql}")
        return view
