"""Jobs that load and maintain the archive table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tagtide.frames import cached, repartition_small_scan
from tagtide.operators import archive
from tagtide.operators.deliveries import explode_pulled_messages, with_payload
from tagtide.operators.parsing import rejects
from tagtide.sources.catalog import register_view
from tagtide.sources.stored import StoredTable
from tagtide.streaming.job import Batch, LiveJob, Stage

REPORT_SCHEMA = (
    "delivery_id bigint, messages bigint, accepted bigint, added bigint, status string"
)


def _extract_messages(deliveries: DataFrame, batch: Batch) -> DataFrame:
    """Extract messages from pull responses, envelopes or topic records.

    Each pull response is one delivery. For the other two, the whole batch is one delivery.
    """
    if "received" in deliveries.columns:
        return explode_pulled_messages(deliveries)
    if "data_b64" in deliveries.columns:
        messages = with_payload(
            deliveries.selectExpr("message_id AS entry_pos", "data_b64")
        )
    else:
        messages = deliveries.selectExpr(
            "record_id AS entry_pos", "string(NULL) data_b64", "payload"
        )
    return messages.withColumn("delivery_id", lit(batch.number).cast("bigint"))


def initialise_archive(table: StoredTable, view_name: str, force: bool = False) -> bool:
    """Create the archive if it does not exist, and return whether it was created.

    Always registers it in the catalog as `view_name`. `force` truncates an existing archive.
    """
    created = table.create(force)
    register_view(table, view_name)
    return created


def _select_new_tweets(flattened_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the first accepted message for each id that is not yet in the archive."""
    return archive.filter_new_rows(
        archive.deduplicate_by_id(flattened_df), table.read_ids, ["id"]
    )


def append_new_tweets(flattened_df: DataFrame, table: StoredTable) -> None:
    """Deduplicate flattened messages by id and append the tweets not already in the table."""
    table.append(_select_new_tweets(flattened_df, table))


def ingest(deliveries: DataFrame, table: StoredTable, state_dir: str) -> LiveJob:
    """Stream pull responses, envelopes or topic records into the archive, deduplicated by id.

    Rejected records go to the job's `quarantine` log. Its `reports` log gets one `REPORT_SCHEMA`
    row per delivery.
    """
    job = LiveJob(deliveries.sparkSession, state_dir)
    commit_batch = job.committer("store", table.append_stream)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flattened_df = archive.flatten_messages(
            _extract_messages(repartition_small_scan(batch_df), batch)
        )
        undecoded_data = expr("if(tweet_json IS NULL, data_b64, NULL)")
        with cached(flattened_df.withColumn("data_b64", undecoded_data)) as messages:
            new_tweets = _select_new_tweets(messages, table)
            rejected_df = rejects(
                messages, "delivery_id", "coalesce(tweet_json, data_b64)"
            )
            job.log("quarantine").append(rejected_df, batch.tag)
            # Write the report first: after the commit, a replay would report no new tweets.
            job.log("reports").append(
                archive.build_delivery_report(messages, new_tweets), batch.tag
            )
        commit_batch(new_tweets.select(*archive.ARCHIVE_COLUMNS), batch)

    return job.then(Stage("archive", deliveries, process_batch))


def compact(table: StoredTable, source: DataFrame | None = None) -> None:
    """Rewrite a table deduplicated by id, from `source` if given or else from its existing rows.

    Concurrently appended rows are preserved.
    """
    table.rewrite(
        lambda existing_df: table.in_ranges(
            archive.compact(existing_df if source is None else source)
        )
    )
