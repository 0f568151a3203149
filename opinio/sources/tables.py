"""Reading the system's tables from a folder of Parquet files.

Every table is read with an explicit schema name list so a job only ever
selects the columns it needs; Catalyst then prunes the Parquet scan down to
those columns and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "media",
    "product_catalog",
    "article",
    "article_sentiment",
    "scraped_item",
    "thread_page",
    "thread_refetch",
    "listing_page",
    "labelled_post",
    "tweet",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the system from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    files, p = _file_system(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str, written: bool = True) -> bool:
    """Whether a table is there; one stored as a folder counts once it is wholly ``written``."""
    files, p = _file_system(spark, f"{path}/_SUCCESS" if written and is_folder(spark, path) else path)
    return files.exists(p)


UNFINISHED = "_unfinished"


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Whether a run that writes its tables to ``folder`` still goes on, or was stopped."""
    return path_exists(spark, f"{folder.rstrip('/')}/{UNFINISHED}")


@contextmanager
def published_together(spark: SparkSession, folder: str) -> Iterator[None]:
    """Keeps the tables written to ``folder`` from counting until all of them are there.

    A mark lies in the folder meanwhile; after a stop it stays, and
    :class:`Tables` reads the tables of the next folder instead.
    """
    files, mark = _file_system(spark, f"{folder.rstrip('/')}/{UNFINISHED}")
    files.create(mark, True).close()
    yield
    files.delete(mark, False)


class Tables:
    """Lazy access to the tables of a folder: ``Tables(spark, folder).article``.

    Further folders are fallbacks: a table missing from the first folder is
    read from the next one that has it. A job that writes new snapshots of
    some tables to its output folder can so be rerun on
    ``Tables(spark, output, original)``. The folder of a stopped run is passed over.
    """

    def __init__(self, spark: SparkSession, folder: str, *fallbacks: str):
        self.spark = spark
        self.folder = folder
        self.folders = (folder, *fallbacks)

    def folder_of(self, name: str) -> str:
        """The folder that a table is read from."""
        if len(self.folders) > 1:
            for f in self.folders:
                if path_exists(self.spark, table_path(f, name)) and not is_unfinished(self.spark, f):
                    return f
        return self.folder

    def beside(self, name: str, other: str) -> DataFrame | None:
        """The table ``other`` that was written together with the current ``name``, or None."""
        folder = self.folder_of(name)
        return read_table(self.spark, folder, other) if path_exists(self.spark, table_path(folder, other)) else None

    def stream(self, name: str, bytes_per_batch: int = 1 << 27) -> DataFrame:
        """A table as a stream of its files: all those of a folder, or the one file of that name.

        A batch takes files up to ``bytes_per_batch``, one at least: what a batch costs
        by itself then follows the size of a table, not the number of its files.
        """
        folder = self.folder_of(name)
        path = table_path(folder, name)
        stream = self.spark.readStream.schema(self.spark.read.parquet(path).schema).option("maxBytesPerTrigger", bytes_per_batch)
        if is_folder(self.spark, path):
            return stream.parquet(path)
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder_of(name), name)
