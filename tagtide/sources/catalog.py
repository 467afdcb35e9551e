"""Register Parquet directories as external tables in the Spark catalog."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tagtide.session import temporary_settings
from tagtide.sources.folders import Folder
from tagtide.sources.stored import StoredTable

# Gathering statistics would list every partition, and nothing here uses them.
_DISABLE_STATS_CONF = {"spark.sql.hive.gatherFastStats": "false"}


def register_external_table(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_cols: Sequence[str],
    clustering: str = "",
) -> str:
    """Create an external table if it does not exist, recover its partitions and return its name.

    The name is derived from the path, so every session resolves the same table, whether or not the
    catalog is persistent. Dropping the table does not delete its files.
    """
    folder = Folder(spark, path).create()
    table_name = f"tagtide_{sha256(folder.uri().encode()).hexdigest()[:16]}"
    partitioning = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet"
        f" {partitioning} {clustering} LOCATION {folder.uri()!r}"
    )
    # A streaming file sink tracks its partitions in its own metadata log.
    if partition_cols and not (folder / "_spark_metadata").exists():
        with temporary_settings(spark, _DISABLE_STATS_CONF):
            spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)
    return table_name


def register_view(table: StoredTable, view_name: str) -> None:
    """Register a stored table's directories as external tables and create a view of their union.

    As with any file-based table, register it again to pick up new data.
    """
    repair_parts, data_parts = table.parts()
    if repair_parts or not data_parts:
        raise ValueError(
            "Only an existing table without repairs can be declared as a view"
        )
    columns = ", ".join(StructType.fromDDL(table.layout.schema).fieldNames())
    selects = []
    for part in data_parts:
        partition_cols = [*part.partitions, *table.layout.partitions()]
        source = register_external_table(
            table.spark, part.path, table.file_schema.toDDL(), partition_cols
        )
        selects.append(f"SELECT {columns} FROM {source} WHERE {part.condition}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(selects)}"
    )
