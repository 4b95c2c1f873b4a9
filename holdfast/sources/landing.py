"""The landing directory, where source systems deliver CSV files.

Files are named ``<feed>_<delivery time>_<file id>.csv``, e.g. ``events_20240704T013000_17.csv``.
The ID is optional and the time may be a date. A name without a time, such as ``events.csv``, uses
the modification time instead. A missing ID is hashed from the name, size and modification time, so
a new file that reuses a name is a new delivery. Names are case-insensitive and may end in ``.gz``.
Any other CSV file whose name starts with a feed name fails the job, to prevent silent data loss.
"""

import uuid
from collections.abc import Sequence

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdfast.functions.values import sql_text
from holdfast.operators.arrays import Batches
from holdfast.runtime import get_parallelism, new_scratch_location
from holdfast.sources.files import Folder
from holdfast.sources.schemas import FEEDS, Feed

_FILE_NAME = r"(?i)^([a-z]+)(?:_([0-9]{8}[0-9T.]*)(?:_(-?[0-9]+))?)?\.csv(?:\.gz)?$"
_COMPACT_TIME = r"(?i)^(....)(..)(..)T(..)(..)"


class LandingFolder:
    """Access to the given feeds' files in a landing directory. Other files are ignored."""

    def __init__(
        self, spark: SparkSession, location: str, feeds: Sequence[Feed] = FEEDS
    ):
        self.spark = spark
        self.location = str(location)
        self.feeds = tuple(feeds)

    @classmethod
    def scratch(
        cls, spark: SparkSession, feeds: Sequence[Feed] = FEEDS
    ) -> "LandingFolder":
        """Return a new scratch landing directory under the cluster's shared directory."""
        return cls(spark, new_scratch_location(spark, "landing"), feeds)

    def files(self) -> DataFrame:
        """Return one row of metadata per file, without reading file contents."""
        files_df = self.spark.read.format("binaryFile").load(
            self.location, **self._name_filter()
        )
        return files_df.select(*_file_metadata()).withColumns(parse_file_name())

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of the given files (default: all). Large files are split across tasks."""
        lines = self._lines(self.spark.read)
        if file_names is None:
            return lines
        return lines.filter(
            f"file_name IN ({', '.join(map(sql_text, file_names)) or 'NULL'})"
        )

    def line_stream(self, files_per_batch: int) -> DataFrame:
        """Stream the lines of files as they arrive, reading each file once.

        Names without a timestamp raise an error, because the file source would not detect a new
        file that reuses a name.
        """
        lines = self._lines(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )
        name = F.when(F.col("file_name").contains("_"), F.col("file_name")).otherwise(
            _invalid_file_name_error()
        )
        return lines.withColumn("file_name", name)

    def restore(self, archive: DataFrame) -> int:
        """Restore archived deliveries as files, writing from executors, and return the file count.

        ``archive`` must have ``file_id``, ``target_table``, ``delivered_at`` and ``csv_text``.
        Each file is written atomically. Existing files are skipped but still counted.
        """
        landing_uri = (
            Folder(self.spark, self.location).create().replace("s3a://", "s3://", 1)
        )

        def write_files(batches: Batches) -> Batches:
            fs, directory = FileSystem.from_uri(landing_uri)
            for batch in batches:
                for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                    if (
                        fs.get_file_info(f"{directory}/{name}").type
                        == FileType.NotFound
                    ):
                        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
                        with fs.open_output_stream(temp_path) as stream:
                            stream.write(text.as_buffer())
                        fs.move(temp_path, f"{directory}/{name}")
                yield batch.select(["name"])

        timestamp = F.translate(F.col("delivered_at").cast("string"), " -:", "T")
        # Spark does not list zero-byte files, so write an empty delivery as a single newline.
        text = F.when(F.col("csv_text") == "", "\n").otherwise(F.col("csv_text"))
        files_df = archive.filter(
            F.col("target_table").isin(self._feed_names())
        ).select(
            F.format_string("%s_%s_%d.csv", "target_table", timestamp, "file_id").alias(
                "name"
            ),
            text.alias("text"),
        )
        repartitioned_df = files_df.repartition(get_parallelism(self.spark), "name")
        return repartitioned_df.mapInArrow(write_files, "name string").count()

    def _feed_names(self) -> list[str]:
        return [feed.name for feed in self.feeds]

    def _name_filter(self) -> dict[str, str]:
        def case_insensitive_glob(word: str) -> str:
            return "".join(f"[{letter}{letter.upper()}]" for letter in word)

        feeds = ",".join(map(case_insensitive_glob, self._feed_names()))
        return {
            "pathGlobFilter": "{"
            + feeds
            + "}*."
            + case_insensitive_glob("csv")
            + "{,.gz}"
        }

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema("value string").options(**self._name_filter())
        lines = reader.text(self.location, lineSep="\n")
        return lines.select(
            *_file_metadata(),
            F.col("_metadata.file_block_start").alias("block"),
            F.regexp_replace("value", r"\r\z", "").alias("text"),
        )


def parse_file_name() -> dict[str, Column]:
    """Parse ``file_name`` into delivery metadata columns. An invalid name fails the job."""
    feed, raw_time, raw_id = (
        F.regexp_extract("file_name", _FILE_NAME, i) for i in (1, 2, 3)
    )
    feed = F.when(
        F.lower(feed).isin([known_feed.name for known_feed in FEEDS]), F.lower(feed)
    )
    padded_time = F.regexp_replace(raw_time, "^.{8}$", "$0T000000")
    time = F.regexp_replace(padded_time, _COMPACT_TIME, "$1-$2-$3 $4:$5:").try_cast(
        "timestamp_ntz"
    )
    modified_at = F.col("modified_at").cast("timestamp_ntz")

    def parsed_or_default(token: Column, parsed: Column, default: Column) -> Column:
        value = F.when(token == "", default).otherwise(parsed)
        return F.coalesce(F.when(feed.isNotNull(), value), _invalid_file_name_error())

    derived_id = F.xxhash64("file_name", "file_size", "modified_at")
    return {
        "target_table": F.coalesce(feed, _invalid_file_name_error()),
        "delivered_at": parsed_or_default(raw_time, time, modified_at),
        "file_id": parsed_or_default(raw_id, raw_id.try_cast("long"), derived_id),
    }


def _file_metadata() -> list[Column]:
    return [
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _invalid_file_name_error() -> Column:
    return F.raise_error(F.concat(F.lit("badly named delivery: "), "file_name"))
