"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Overwriting a directory in place deletes the old rows before the new ones exist. Instead, each
change is written to a new subdirectory and committed with a ``_version-N.json`` manifest that
lists the table's data directories. Readers use the highest version. The manifest also stores the
writer's metadata in ``notes`` (the loads or batches included), so data and progress are committed
together. Each table supports one writer at a time.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.frames import null_safe_join
from holdfast.runtime import new_scratch_location
from holdfast.sources.files import Folder, Journal

log = logging.getLogger(__name__)

# A partition with more upsert directories than this is compacted into a single directory.
MAX_PENDING_UPSERTS = 16
_CHANGE = "_change"
_REMOVED = "_removed"
_PARTITION = "_partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table version."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    keys: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def only(self, partitions: Iterable) -> "Version":
        """Return a copy pruned to the partitions with the given date or integer values."""
        names = {
            f"{self.partition_by}={_NULL_PARTITION if p is None else p}"
            for p in partitions
        }
        return replace(
            self, folders=[name for name in self.folders if basename(name) in names]
        )

    def without(self, other: "Version") -> "Version":
        return replace(self, folders=sorted(set(self.folders) - set(other.folders)))

    def piled_above(self, threshold: int) -> "Version":
        """Return a copy pruned to the partitions with more than ``threshold`` data directories."""
        partition_of = {name: name.partition("/")[2] for name in self.folders}
        dir_counts = Counter(partition_of.values())
        data_dirs = [
            name for name in self.folders if dir_counts[partition_of[name]] > threshold
        ]
        return replace(self, folders=data_dirs)


class Table:
    """A versioned Parquet table on shared storage. Every write is committed atomically.

    With a ``catalog_name``, each unpartitioned ``replace`` also points a permanent view of that
    name at the new files, so that other sessions can read the table in plain SQL.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}
    write_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog_name: str = "",
        **write_options,
    ):
        self.spark = spark
        self.catalog_name = catalog_name
        self.write_options = {**self.options, **self.write_options, **write_options}
        self.folder = Folder(spark, location)
        self._versions = Journal(self.folder, "version")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Table":
        """Return a new scratch table under the cluster's shared directory."""
        return cls(spark, new_scratch_location(spark, label))

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed."""
        return Version(**self._versions.last())

    def exists(self) -> bool:
        return self.version().number > 0

    def notes(self) -> dict:
        return self.version().notes

    def current_folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [self.folder.uri(data_dir) for data_dir in self.version().folders]

    def superseded_folders(self) -> list[str]:
        """Return data directories unreferenced by the current version, for retention cleanup."""
        referenced_dirs = {
            data_dir.split("/")[0] for data_dir in self.version().folders
        }
        data_dirs = (
            name for name in self.folder.children() if name.startswith("data-")
        )
        return [
            self.folder.uri(name) for name in data_dirs if name not in referenced_dirs
        ]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the current or given version, unaffected by later commits."""
        version = version or self.version()
        if not version.keys:
            return self._stored(version)
        uncompacted = version.piled_above(1)
        latest = _get_latest_changes(self._stored(uncompacted), version.keys)
        return _drop_tombstones(
            self._stored(version.without(uncompacted)).union(latest)
        )

    def read_matching(self, keys_df: DataFrame, partitions: Iterable) -> DataFrame:
        """Read the upserted rows in the given partitions whose keys appear in ``keys_df``.

        Other partitions are not scanned, and upserts are merged only for the matching rows.
        """
        version = self.version().only(partitions)
        matched_df = null_safe_join(
            self._stored(version), keys_df, keys_df.columns, "semi"
        )
        return _drop_tombstones(_get_latest_changes(matched_df, version.keys))

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **notes
    ) -> "Table":
        """Overwrite the table with ``df``."""
        self._publish(
            df, Version(self.version().number, partition_by=partition_by), notes
        )
        if self.catalog_name and not partition_by:
            path = self.folder.absolute(*self.version().folders).replace("`", "``")
            command = (
                "ALTER"
                if self.spark.catalog.tableExists(self.catalog_name)
                else "CREATE"
            )
            self.spark.sql(
                f"{command} VIEW {self.catalog_name} AS SELECT * FROM parquet.`{path}`"
            )
        return self

    def append(self, df: DataFrame, **notes) -> "Table":
        """Append ``df`` to the table."""
        return self._publish(df, self.version(), notes)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, values: Iterable, **notes
    ) -> "Table":
        """Overwrite the partitions identified by the date or integer ``values`` with ``df``."""
        version = replace(self.version(), partition_by=partition_by)
        return self._publish(df, version.without(version.only(values)), notes)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        deletes_df: DataFrame | None = None,
        partition: Column | None = None,
        **notes,
    ) -> "Table":
        """Upsert ``df`` by key and delete the keys in ``deletes_df``.

        Uses merge-on-read: only changes are written, and readers take the latest row per key.
        ``partition`` is an integer expression derived from the keys. Each partition is compacted
        independently.
        """
        changes = df.withColumn(_REMOVED, F.lit(False))
        version = self.version()
        if deletes_df is not None:
            changes = changes.unionByName(
                deletes_df.withColumn(_REMOVED, F.lit(True)), True
            )
        changes = changes.withColumn(_CHANGE, F.lit(version.number))
        if partition is not None:
            changes = changes.withColumn(_PARTITION, partition)
            version = replace(version, partition_by=_PARTITION)
        version = self._publish(
            changes, replace(version, keys=list(keys)), notes
        ).version()
        to_compact = version.piled_above(MAX_PENDING_UPSERTS)
        if not to_compact.folders:
            return self
        compacted_df = _get_latest_changes(self._stored(to_compact), keys).filter(
            ~F.col(_REMOVED)
        )
        return self._publish(compacted_df, version.without(to_compact), {})

    def _stored(self, version: Version) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.location}"
            )
        schema = StructType.fromJson(version.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )
        if version.partition_by and version.folders:
            reader = reader.option("basePath", self.folder.location)
        return reader.load(list(map(self.folder.uri, version.folders))).to(
            schema.toNullable()
        )

    def _publish(self, df: DataFrame, base: Version, notes: dict) -> "Table":
        """Write ``df`` to a new data directory and commit a new version on top of ``base``."""
        name = f"data-version={base.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.format(self.file_format).options(**self.write_options)
        writer.save(self.folder.uri(name), partitionBy=base.partition_by)
        new_dirs = [name]
        if base.partition_by:
            new_dirs = [
                f"{name}/{child}"
                for child in self.folder.children(name)
                if "=" in child
            ]
        version = replace(
            base,
            number=base.number + 1,
            schema=df.schema.jsonValue(),
            folders=base.folders + new_dirs,
            notes=base.notes | notes,
        )
        self._versions.add(**asdict(version))
        log.info("published version %d of %s", version.number, self.folder.location)
        return self


class CsvTable(Table):
    """A table of UTF-8 CSV files with headers. Lossless, except that empty strings become null."""

    file_format = "csv"
    options = {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    write_options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Multiline CSV files are not splittable, so cap their size.
        "maxRecordsPerFile": "2000000",
    }


@dataclass(frozen=True)
class Warehouse:
    """A directory of published tables, with one subdirectory per table.

    If ``schema`` is set, an unpartitioned overwrite also registers the table in the Spark catalog.
    """

    spark: SparkSession
    location: str
    schema: str = ""

    def __post_init__(self):
        if self.schema:
            schema_dir = (
                Folder(self.spark, self.location)
                .absolute("_schema")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{schema_dir}'"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new scratch warehouse under the cluster's shared directory."""
        return cls(spark, new_scratch_location(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{str(self.location).rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        return Table(
            self.spark, self.path(name), self.schema and f"{self.schema}.{name}"
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def register_views(self) -> None:
        """Register each published table as a temporary view of the same name."""
        for name in Folder(self.spark, self.location).children():
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(f"`{name}`")


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_change = F.lead(_CHANGE).over(Window.partitionBy(*keys).orderBy(_CHANGE))
    return (
        changes.withColumn("_next", next_change).filter("_next IS NULL").drop("_next")
    )


def _drop_tombstones(latest: DataFrame) -> DataFrame:
    return latest.filter(~F.col(_REMOVED)).drop(_REMOVED, _CHANGE, _PARTITION)
