"""Read and write the tables and models in a job's output folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.schema import InputError
from orderlens.session import PARQUET_OPTIONS, new_scratch_path, run_in_parallel
from orderlens.sources import files
from orderlens.sources.csv_files import write_csv, read_written_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Named tables under one root, each stored as part files in a `<name>.<format>` folder.

    CSV is for people and external tools, Parquet for lossless reads by downstream steps,
    and JSON for model parameters. Writing a table overwrites any existing one of the same name.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputFolder:
        """Return the output folder at `root`, defaulting to a new scratch path for the session."""
        folder = cls(
            spark, str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        )
        log.info("Writing to %s", folder.root)
        return folder

    def below(self, name: str) -> OutputFolder:
        """Return the subfolder `name`."""
        return OutputFolder(self.spark, f"{self.root}/{name}")

    def path(self, name: str, file_format: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}.{file_format}"

    def is_complete(self, name: str, file_format: str) -> bool:
        """Return whether the table's write was committed."""
        return files.is_committed(self.spark, self.path(name, file_format))

    def write(self, name: str, df: DataFrame, file_format: str) -> None:
        """Write one table as 'csv', 'parquet' or 'json'."""
        path = self.path(name, file_format)
        if file_format == "csv":
            write_csv(df, path)
        else:
            options = PARQUET_OPTIONS if file_format == "parquet" else {}
            df.write.save(path, format=file_format, mode="overwrite", **options)

    def read(
        self, name: str, file_format: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table, raising `InputError` if it is missing or uncommitted."""
        path = self.path(name, file_format)
        if not self.is_complete(name, file_format):
            raise InputError(f"{path} is missing or was not written completely")
        if file_format == "csv":
            return read_written_csv(self.spark, path, schema)
        return self.spark.read.load(path, format=file_format, schema=schema)

    def count_csv_rows(self, name: str) -> int:
        """Count the records in a committed CSV table."""
        return self.read(name, "csv").count()

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table and read it back with the same schema."""
        self.write(name, df, file_format)
        return self.read(name, file_format, df.schema)

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "csv"
    ) -> None:
        """Write several tables in parallel."""
        writes = [
            partial(self.write, name, df, file_format) for name, df in tables.items()
        ]
        run_in_parallel(self.spark, *writes)
