"""Jobs that produce the dashboard's data: the current leaderboard, charts and query responses."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tagtide.frames import cached, checkpoint, repartition_small_scan
from tagtide.functions.lines import format_json_line_with_body
from tagtide.functions.times import TimeRange
from tagtide.operators import boards, charts, documents
from tagtide.operators.charts import FillOptions
from tagtide.operators.lookups import explode_requested_entities, validate_requests
from tagtide.operators.parsing import IS_OK, rejects
from tagtide.sources.folders import BatchLog, new_batch_tag
from tagtide.sources.layouts import TableLayout
from tagtide.sources.stored import StoredTable
from tagtide.sources.text import publish_documents, read_document, write_lines
from tagtide.streaming.job import Batch, LiveJob, Stage

LEADERBOARD_LAYOUT = TableLayout(
    "push_id bigint, received_at timestamp, board_time timestamp,"
    " entries array<struct<entity: string, cnt: bigint>>"
)
RESPONSE_SCHEMA = "request_id bigint, status string, entity_count int, point_count bigint, body string"
CHART_SCHEMA = (
    "request_id bigint, entity_count int, point_count bigint, filled_count bigint,"
    " count_sum bigint, body string"
)

LEADERBOARD_DOCUMENT_NAME = "top"
_EMPTY_LEADERBOARD_DOCUMENT = '{"entities":[]}'


def serve_board(table: StoredTable, path: str) -> None:
    """Publish the stored leaderboard's document if it differs from the one being served."""
    leaderboard_df = table.read().selectExpr("board_time", "entries.entity AS names")
    rows = boards.with_board_document(leaderboard_df).select("body").take(1)
    body = rows[0].body if rows else _EMPTY_LEADERBOARD_DOCUMENT
    if body != read_document(table.spark, path, LEADERBOARD_DOCUMENT_NAME):
        document_cols = [
            lit(LEADERBOARD_DOCUMENT_NAME).alias("name"),
            lit(body).alias("body"),
        ]
        publish_documents(table.spark.range(0, 1, 1, 1).select(document_cols), path)


def build_leaderboard_stage(
    job: LiveJob, messages: DataFrame, table: StoredTable, document_dir: str | None
) -> Stage:
    """Build the stage that updates the current leaderboard from pushes or topic lines.

    If `document_dir` is set, the stage also publishes the leaderboard document there.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parse = (
            boards.parse_pushes
            if "body" in batch_df.columns
            else boards.parse_board_records
        )
        with cached(parse(repartition_small_scan(batch_df))) as parsed_df:
            job.log("quarantine").append(
                rejects(parsed_df, "push_id", "body"), batch.tag
            )
            valid_df = boards.filter_valid_boards(parsed_df)
            table.rewrite(
                lambda existing_df: boards.get_current_board(
                    valid_df.union(existing_df)
                )
            )
        if document_dir:
            serve_board(table, document_dir)

    return Stage("board", messages, process_batch)


def keep_current_board(
    messages: DataFrame,
    table: StoredTable,
    state_dir: str,
    document_dir: str | None = None,
) -> LiveJob:
    """Maintain a stream's latest leaderboard as the single row of a `LEADERBOARD_LAYOUT` table.

    Each batch is compared with the stored leaderboard, so an older one never overwrites it.
    """
    job = LiveJob(messages.sparkSession, state_dir)
    return job.then(build_leaderboard_stage(job, messages, table, document_dir))


def load_leaderboard_history(pushes: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine invalid pushes and return the ranked entries of the valid ones."""
    parsed_df = boards.parse_pushes(repartition_small_scan(pushes))
    parsed_df = checkpoint(
        parsed_df.withColumn("body", expr(f"if({IS_OK}, NULL, body)"))
    )
    BatchLog(quarantine_dir).append(
        rejects(parsed_df, "push_id", "body"), new_batch_tag()
    )
    return boards.explode_board_entries(boards.filter_valid_boards(parsed_df))


def export_leaderboard(pushes: DataFrame, path: str) -> DataFrame:
    """Publish the latest leaderboard document and return its snapshot as of each push."""
    snapshots = boards.get_board_after_each_push(
        boards.parse_pushes(repartition_small_scan(pushes))
    )
    documents_df = checkpoint(boards.with_board_document(snapshots))
    latest_body = expr("max_by(body, struct(received_at, push_id))")
    body = coalesce(latest_body, lit(_EMPTY_LEADERBOARD_DOCUMENT)).alias("body")
    publish_documents(
        documents_df.agg(lit(LEADERBOARD_DOCUMENT_NAME).alias("name"), body), path
    )
    return documents_df.select(
        "push_id", "board_time", "leader", "entity_count", "body"
    )


def export_charts(
    groups: DataFrame, points: DataFrame, time_range: TimeRange, path: str
) -> DataFrame:
    """Publish and return every chart's series document, replacing those of earlier runs."""
    documents_df = checkpoint(
        documents.build_chart_documents(groups, points, time_range)
    )
    publish_documents(documents_df.withColumnRenamed("group_name", "name"), path)
    return documents_df


def _write_responses(responses: DataFrame, path: str) -> None:
    write_lines(responses.select(format_json_line_with_body()), path)


def answer_requests(requests: DataFrame, points: DataFrame, path: str) -> None:
    """Write one `RESPONSE_SCHEMA` JSON line per data request, with `body` as a nested object."""
    _write_responses(
        documents.answer_requests(validate_requests(requests), points), path
    )


def _write_charts(
    requested_df: DataFrame, points: DataFrame, fill_options: FillOptions, path: str
) -> None:
    fragments = charts.chart_fragments(requested_df, points, "request_id", fill_options)
    observation = Observation()
    max_body_bytes = expr("zeroifnull(max(octet_length(body))) AS bytes")
    fragments.observe(observation, max_body_bytes).write.parquet(f"{path}/fragments")
    stored_df = requested_df.sparkSession.read.schema(fragments.schema).parquet(
        f"{path}/fragments"
    )
    documents_df = charts.build_documents_from_fragments(
        requested_df, stored_df, "request_id", largest_fragment=observation.get["bytes"]
    )
    _write_responses(documents_df, f"{path}/answers")


def export_filled_charts(
    requests: DataFrame,
    points: DataFrame,
    default_range: TimeRange,
    fill_options: FillOptions,
    path: str,
) -> None:
    """Write one JSON line per request: a `CHART_SCHEMA` row to `answers` or an error to `refused`.

    Requests without bounds use `default_range`. The `fragments` table stores all charts by hour,
    for consumers that cannot load a long chart as a single document.
    """
    validated_df = checkpoint(
        charts.with_default_bounds(validate_requests(requests), default_range)
    )
    _write_responses(documents.build_error_documents(validated_df), f"{path}/refused")
    _write_charts(
        explode_requested_entities(validated_df.filter(IS_OK)),
        points,
        fill_options,
        path,
    )


def export_chart(
    entities: DataFrame,
    points: DataFrame,
    time_range: TimeRange,
    fill_options: FillOptions,
    path: str,
) -> None:
    """Write one chart of `entities` in a range to `answers` (`CHART_SCHEMA`) and `fragments`."""
    request_cols = {
        "request_id": lit(0),
        "start": lit(time_range.start),
        "stop": lit(time_range.stop),
    }
    # Add a null entity so that a document is produced even when `entities` is empty.
    requested_df = (
        entities.select("entity")
        .union(entities.sparkSession.sql("SELECT NULL"))
        .distinct()
    )
    _write_charts(
        checkpoint(requested_df.withColumns(request_cols)), points, fill_options, path
    )


def read_responses(
    spark: SparkSession, path: str, schema: str = RESPONSE_SCHEMA
) -> DataFrame:
    """Read responses from JSON lines, returning each `body` as a JSON string."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
