"""The raw layer: the input tables that everything else is derived from."""

from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import schemas
from holdfast.sources.files import Folder
from holdfast.sources.schemas import Feed
from holdfast.sources.tables import Warehouse


@dataclass(frozen=True)
class Activity:
    """The four tables that features are built from."""

    users: DataFrame
    events: DataFrame
    orders: DataFrame
    campaigns: DataFrame


@dataclass(frozen=True)
class RawData:
    """A directory with one ``<table>.parquet`` file or subdirectory per input table.

    Tables are read lazily, so only those that a job uses need to exist.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table using the schema stored in its files."""
        return self.spark.read.parquet(self.path(table_name))

    def read(self, feed: Feed) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(feed.table_schema).parquet(
            self.path(feed.table_name)
        )

    def check_schemas(self, feeds: tuple[Feed, ...] = schemas.FEEDS) -> None:
        """Fail fast if a stored table does not match its declared schema."""
        for feed in feeds:
            schemas.require_schema(
                self.table(feed.table_name), feed.table_schema, feed.table_name
            )

    def fingerprint(self) -> int | None:
        """Return a hash that changes when a raw table file is added, removed or rewritten."""
        paths = [self.path(feed.table_name) for feed in schemas.FEEDS]
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def campaigns(self) -> DataFrame:
        return self.read(schemas.CAMPAIGNS)

    @property
    def labels(self) -> DataFrame:
        return self.read(schemas.LABELS)

    @property
    def activity(self) -> Activity:
        return Activity(self.users, self.events, self.orders, self.campaigns)


class LoadedRawData(RawData):
    """Raw tables published to a warehouse by the CSV loader."""

    def path(self, table_name: str) -> str:
        """Return the data directory of the latest load. Each load writes to a new directory."""
        table = Warehouse(self.spark, self.folder).table(table_name)
        if data_dirs := table.current_folders():
            return (
                dirname(data_dirs[0]) if table.version().partition_by else data_dirs[0]
            )
        empty_dir = Folder(self.spark, table.folder.uri("no-rows"))
        empty_dir.create()
        return empty_dir.location

    def table(self, table_name: str) -> DataFrame:
        return Warehouse(self.spark, self.folder).read(table_name)

    def read(self, feed: Feed) -> DataFrame:
        return self.table(feed.table_name).select(*feed.table_schema.fieldNames())


def open_raw(spark: SparkSession, raw_dir: str) -> RawData:
    """Open the raw tables, detecting whether they use the warehouse or plain Parquet layout."""
    is_warehouse = Warehouse(spark, raw_dir).table(schemas.USERS.table_name).exists()
    return LoadedRawData(spark, raw_dir) if is_warehouse else RawData(spark, raw_dir)
