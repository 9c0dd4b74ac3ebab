"""Resolve the input tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.schemas import FEED_TABLES, SCHEMAS, raw_name
from tripweave.sources.archives import stream_zip_files, read_zip_files
from tripweave.storage import files
from tripweave.storage.store import TableStore

ARCHIVES = "feed_archives"


class Dataset:
    """Input tables, resolved from the given DataFrames or else the first folder that has them.

    A folder holds a table as a `<table>.parquet` file or subfolder, or as the output of another
    job. Job output is read from a snapshot taken when the dataset is created, so its tables are
    consistent. Tables loaded by a refresh contain multiple feeds; `feed_id` selects one. If there
    is no `feed_archives` table, the zip files in the first folder are used as the archives.
    """

    def __init__(
        self,
        spark: SparkSession,
        *folders: str,
        feed_id: str | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folders = [str(folder) for folder in folders]
        self._stores = [TableStore(spark, folder) for folder in self.folders]
        self._feed_id = feed_id
        self._tables = tables
        if feed_id is not None and not self._knows_feed():
            raise LookupError(f"no feed {feed_id} in {self.folders}")

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Dataset:
        return source if isinstance(source, Dataset) else cls(spark, source)

    def find(self, name: str) -> DataFrame | None:
        """Return an input table or a stored job output by name, or None if it does not exist."""
        if name in self._tables:
            return self._tables[name]
        for folder, store in zip(self.folders, self._stores):
            if self._has_files(folder, name):
                return self.spark.read.schema(SCHEMAS[name]).parquet(
                    f"{folder}/{name}.parquet"
                )
            if name in store.tables:
                return self._of_named_feed(store.read(name))
        return None

    def find_all(self) -> dict[str, DataFrame]:
        """Return all tables in the dataset, keyed by name."""
        stored_names = [name for store in self._stores for name in store.tables]
        tables = {
            name: self.find(name) for name in {*SCHEMAS, *self._tables, *stored_names}
        }
        return {name: df for name, df in tables.items() if df is not None}

    def table(self, name: str) -> DataFrame:
        """Return a table, raising an error if it is missing or not scoped to a single feed."""
        df = self.find(name)
        if df is None:
            raise self._missing(name)
        if "feed_id" in df.columns:
            raise ValueError(f"{name} is kept by feed, so one feed has to be named")
        return df

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        options = {"maxFilesPerTrigger": files_per_batch}
        for folder in self.folders:
            if self._has_files(folder, name):
                # A streaming source accepts a single file only as a glob pattern, hence the braces.
                reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
                return reader.parquet(f"{folder}/{{{name}.parquet}}")
        if name != ARCHIVES:
            raise self._missing(name)
        return stream_zip_files(self.spark, self._zip_folder(), options)

    def feed(self) -> dict[str, DataFrame]:
        """Return the four raw feed tables, keyed by short name."""
        return {table: self.table(raw_name(table)) for table in FEED_TABLES}

    @property
    def routes(self) -> DataFrame:
        return self.table("raw_routes")

    @property
    def stops(self) -> DataFrame:
        return self.table("raw_stops")

    @property
    def trips(self) -> DataFrame:
        return self.table("raw_trips")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("raw_stop_times")

    @property
    def calendar(self) -> DataFrame:
        return self.table("service_calendar")

    @property
    def exceptions(self) -> DataFrame:
        return self.table("service_exceptions")

    @property
    def updates(self) -> DataFrame:
        return self.table("trip_updates")

    @property
    def archives(self) -> DataFrame:
        df = self.find(ARCHIVES)
        return read_zip_files(self.spark, self._zip_folder()) if df is None else df

    def _has_files(self, folder: str, name: str) -> bool:
        return name in SCHEMAS and files.exists(self.spark, f"{folder}/{name}.parquet")

    def _zip_folder(self) -> str:
        if not self.folders or not files.exists(self.spark, self.folders[0]):
            raise self._missing(ARCHIVES)
        return self.folders[0]

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(f"no {name} in {self.folders}")

    def _knows_feed(self) -> bool:
        stored_tables = (
            store.read(name) for store in self._stores for name in store.tables
        )
        multi_feed_tables = (df for df in stored_tables if "feed_id" in df.columns)
        return any(not self._of_named_feed(df).isEmpty() for df in multi_feed_tables)

    def _of_named_feed(self, df: DataFrame) -> DataFrame:
        if self._feed_id is None or "feed_id" not in df.columns:
            return df
        return df.filter(F.col("feed_id") == self._feed_id).drop("feed_id")


# The input type of every job: a dataset or the path to its folder.
Source = str | Dataset
