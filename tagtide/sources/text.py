"""Read and write line-delimited UTF-8 text files as DataFrames with a single `line` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.sources.folders import Folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory. Line feed is the only line separator."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def stream_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files `read_lines` would read, with an optional file limit per micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")


def stream_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a directory's lines as topic records, with the batch start time as `arrived_at`."""
    return stream_lines(spark, path, max_files_per_trigger).selectExpr(
        "bigint(NULL) AS record_id",
        "current_timestamp() AS arrived_at",
        "string(NULL) AS record_key",
        "line AS payload",
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write lines, in no particular order, to a directory that must not exist yet.

    `single_file` sends all rows through one task, so use it only for small exports.
    """
    lines = lines.select("line")
    (lines.repartition(1) if single_file else lines).write.text(path)


def publish_documents(documents: DataFrame, path: str) -> None:
    """Atomically replace the documents in a directory with the given `(name, body)` rows.

    Each run adds a numbered version with one file per name, under `<version>/name=<name>/`.
    Readers use the latest version.
    """
    folder = Folder(documents.sparkSession, path)
    staging_dir = folder.stage(
        documents.select("name", "body").write.partitionBy("name").text
    )
    staging_dir.move_to(folder / f"{_get_latest_version(folder) + 1:010d}")


def read_document(spark: SparkSession, path: str, name: str) -> str | None:
    """Return the named document from the latest version, or None if it is missing."""
    folder = Folder(spark, path)
    version_dir = folder / f"{_get_latest_version(folder):010d}"
    if not version_dir.names():
        return None
    documents = spark.read.schema("value string, name string").text(
        version_dir.path, wholetext=True
    )
    rows = documents.filter(col("name") == name).take(1)
    return rows[0].value.removesuffix("\n") if rows else None


def _get_latest_version(folder: Folder) -> int:
    return max((int(name) for name in folder.names() if name.isdigit()), default=0)
