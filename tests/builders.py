"""Builders for small test inputs. All tweets, names and IDs are synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.windows import Windows
from tagtide.sources.dataset import TABLE_SCHEMAS
from tagtide.sources.folders import read_parquet_stream

START = datetime(2024, 10, 19, 22, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, the start of the show."""
    return START + timedelta(seconds=seconds)


def millis(seconds: float) -> str:
    return str(int(START.timestamp()) * 1000 + round(seconds * 1000))


def line_time(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def window_ends(time: float, windows: Windows) -> range:
    """Return the end times of the windows containing `time`, all in seconds since `START`."""
    origin = int(START.timestamp())
    first_end = (
        (origin + int(time // 1)) // windows.slide * windows.slide
        + windows.slide
        - origin
    )
    return range(first_end, int(time // 1) + windows.size + 1, windows.slide)


def entity_lists(*entities: str) -> dict:
    return {
        "hashtags": [{"text": name[1:]} for name in entities if name[0] == "#"],
        "user_mentions": [
            {"screen_name": name[1:]} for name in entities if name[0] == "@"
        ],
    }


def tweet(seconds: float, *entities: str, **fields: object) -> str:
    """Build a tweet's JSON from entities written as `#Tag` or `@Name`."""
    document = {
        "timestamp_ms": millis(seconds),
        "text": "",
        "entities": entity_lists(*entities),
    }
    return json.dumps(document | fields)


def encode_base64(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode()


def push_body(leaderboard_line: str) -> str:
    return (
        quote(json.dumps({"message": {"data": encode_base64(leaderboard_line)}})) + "="
    )


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_occurrence_df(
    spark: SparkSession, occurrences: Iterable[tuple[float, str]]
) -> DataFrame:
    return make_df(
        spark,
        "ts timestamp, entity string",
        [(at(time), name) for time, name in occurrences],
    )


def make_series_df(
    spark: SparkSession, points: Iterable[tuple[str, float, int]]
) -> DataFrame:
    return make_df(
        spark,
        schemas.SERIES_SCHEMA,
        [(name, at(time), count) for name, time, count in points],
    )


def make_archive_df(
    spark: SparkSession, tweets: Iterable[tuple[float, str]]
) -> DataFrame:
    """Build an archive DataFrame from `(created_at, document)` pairs, with IDs starting at 1."""
    records = [
        (tweet_id, at(time), f"author{tweet_id}", False, False, "", document)
        for tweet_id, (time, document) in enumerate(tweets, 1)
    ]
    return make_df(spark, schemas.ARCHIVE_SCHEMA, records)


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a complete dataset as Parquet; tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to seconds since `START`."""

    def normalise(value: object) -> object:
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    records = [tuple(map(normalise, row.values())) for row in df.toArrow().to_pylist()]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def column(df: DataFrame) -> list:
    """Collect the sorted values of a single-column DataFrame."""
    return [value for (value,) in rows(df)]


class StreamInputFolder:
    """A folder that a test appends Parquet files to while a job reads it as a stream."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = schemas.TOPIC_SCHEMA
    ) -> None:
        folder.mkdir(parents=True)
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.size = 0

    def stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, str(self.folder), self.schema)

    def add(self, *records: tuple) -> None:
        staging_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(self.schema, records), staging_path)
        staging_path.rename(self.folder / f"{self.size}.parquet")
        self.size += len(records)

    def send(self, *arrivals: tuple[float, str | None]) -> None:
        """Append topic records given as `(arrival time, payload)` pairs."""
        indexed = enumerate(arrivals, self.size)
        self.add(
            *[(offset, at(time), None, payload) for offset, (time, payload) in indexed]
        )
