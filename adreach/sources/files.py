"""Read the raw ad tables from Parquet with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adreach.schemas import SCHEMAS
from adreach.session import run_dir


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when the file does not carry exactly the declared columns and types."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatch(f"{name}: file has {got}, declared {want}")


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    With ``validate`` the file footer is checked first (metadata only, no data
    scan) and a mismatch raises :class:`SchemaMismatch`.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_if_present(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    """Rows of a partitioned Parquet folder, or none while nothing has been written there. Other errors are raised."""
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_step(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back, so that later steps never compute it again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_local(spark: SparkSession, data, name: str) -> DataFrame:
    """Ingest a small local frame (pandas or a list of tuples) as ``name`` with its declared schema.

    Meant for hand-made inputs such as fixtures and corrections; large data
    is read from files by Spark, never passed through the driver.
    """
    return spark.createDataFrame(data, SCHEMAS[name])


@dataclass
class AdTables:
    """The raw ad tables of one dataset, read lazily."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def ad_tables(spark: SparkSession, base_dir: str) -> AdTables:
    return AdTables(spark, base_dir)
