"""Store tables in a catalog namespace and replace them atomically.

A logical table ``<namespace>.<name>`` is a view over an immutable physical
table in the companion namespace ``<namespace>_store``. Replacing the table
writes a new physical version first and then repoints the view, so:

* readers see the old rows or the new rows, never a half-written table;
* a job may rebuild a table from its own current contents (Parquet tables
  cannot be overwritten while they are being read);
* partition pruning still works, because views are inlined into the plan;
* the physical tables stay out of the logical namespace, so a schema-wide
  share lists only the logical tables.

Earlier physical versions are left in place; they are the table's history
and are removed by the storage retention policy, not by the jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreach.session import new_run_id, warehouse_dir

STORE_SUFFIX = "_store"
LOCATION_PROPERTY = "adreach.location"


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(namespace: str, name: str) -> str:
    return f"{quote(namespace)}.{quote(name)}"


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")


def replace_table(
    df: DataFrame,
    namespace: str,
    name: str,
    partition_by: tuple[str, ...] | list[str] = (),
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
    cluster_by: tuple[str, ...] | list[str] = (),
    options: dict[str, str] | None = None,
    small_partitions: bool = False,
    rebalance: bool = True,
) -> DataFrame:
    """Store ``df`` as ``namespace.name``, replacing any earlier version.

    With ``partition_by`` the rows are rebalanced on those columns before the
    write (adaptive execution splits a hot partition and merges small ones),
    giving few, evenly sized files per directory. With ``small_partitions``
    the work is shared out by directories instead of bytes: creating many tiny
    files takes far longer than their rows suggest, and adaptive execution
    would leave all of them to one task. Each directory gets one file. Without
    ``rebalance`` every task writes its rows where they belong, which saves a
    shuffle of all rows and suits columns with a handful of values.

    With ``cluster_by`` the rows are range-partitioned and sorted by those
    columns instead: no directory per value, and Parquet min/max statistics
    let a filter on the leading column skip files and row groups. This is the
    layout for keys with millions of values, where a directory per value
    would not scale.

    ``options`` go to the file writer.
    """
    spark = df.sparkSession
    store_ns = namespace + STORE_SUFFIX
    ensure_namespace(spark, namespace)
    ensure_namespace(spark, store_ns)
    version = new_run_id()
    physical = f"{name}__{version}"
    location = os.path.join(warehouse_dir(spark), store_ns + ".files", name, version)
    if partition_by and small_partitions:
        # By a hash, as rows that lie partitioned by these columns already would stay in the few tasks they are in.
        out = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*partition_by))
    elif partition_by and rebalance:
        out = df.hint("rebalance", *partition_by)
    elif cluster_by:
        out = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    else:
        out = df
    table = qualified(store_ns, physical)
    writer = out.write.format(fmt).options(**(options or {}))
    if partition_by:
        # saveAsTable would list every new folder once more; a table that exists before its files only notes their names.
        listed = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        keys = ", ".join(quote(c) for c in partition_by)
        spark.sql(f"CREATE TABLE {table} ({listed}) USING {fmt} PARTITIONED BY ({keys}) LOCATION {sql_string(location)}")
        writer.mode("append").partitionBy(*partition_by).save(location)
        spark.catalog.recoverPartitions(table)
    else:
        writer.mode("errorifexists").option("path", location).saveAsTable(table)
    columns = ", ".join(quote(c) for c in df.columns)
    props = {LOCATION_PROPERTY: location, **(properties or {})}
    listed = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(namespace, name)} "
        f"TBLPROPERTIES ({listed}) "
        f"AS SELECT {columns} FROM {table}"
    )
    return spark.table(qualified(namespace, name))


def replace_view(
    spark: SparkSession, namespace: str, name: str, table: str, columns: list[str], condition: str, table_namespace: str | None = None
) -> None:
    """Show some rows of a stored table under a name of their own, without a copy.

    The table is in the view's namespace unless ``table_namespace`` names another.
    """
    listed = ", ".join(quote(c) for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS SELECT {listed} "
        f"FROM {qualified(table_namespace or namespace, table)} WHERE {condition}"
    )


def record_folder(spark: SparkSession, namespace: str, name: str, location: str, properties: dict[str, str]) -> None:
    """Note a folder that is no table of its own, such as a store of versions, under a catalog name."""
    ensure_namespace(spark, namespace)
    props = {LOCATION_PROPERTY: location, **properties}
    listed = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(namespace, name)} TBLPROPERTIES ({listed}) AS SELECT {sql_string(location)} AS folder"
    )


def stored_location(spark: SparkSession, namespace: str, name: str) -> str:
    """The folder holding the current version of a stored table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, name)} ({sql_string(LOCATION_PROPERTY)})").collect()
    return rows[0]["value"]


def table_property(spark: SparkSession, namespace: str, name: str, key: str) -> str | None:
    """A property of a stored table, or None when the table or the property is absent."""
    if name not in list_tables(spark, namespace):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, name)}").collect():
        if row["key"] == key:
            return row["value"]
    return None


def read_stored(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    return spark.table(qualified(namespace, name))


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the persistent tables and views of a namespace, at call time."""
    if not spark.catalog.databaseExists(namespace):
        return []
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
