"""Streaming jobs that publish to the listing topic."""

from pyspark.sql import DataFrame

from jobloom.functions.lines import format_line
from jobloom.functions.urls import DEFAULT_ORIGIN
from jobloom.operators.dedup import first_per_key
from jobloom.operators.joins import anti_join
from jobloom.plans.listing_files import send_files
from jobloom.plans.scrape import cards_of
from jobloom.session import materialize, scratch
from jobloom.sources.batches import BatchTable
from jobloom.sources.text_files import FILE_SCHEMA, list_listing_files
from jobloom.sources.topics import Topic
from jobloom.streaming.runner import Checkpoint, RunningJob, RunOptions

_SENT_CARD_SCHEMA = "crawl_id bigint, fingerprint string, page_id bigint, line string"


def publish_new_files(folder: str, topic: Topic, options: RunOptions) -> None:
    """Publish the lines of each listing file under ``folder`` once, blocking until done.

    Spark tasks list the folder, and newly discovered paths feed the stream. Files must be written
    atomically. A reset truncates the topic and republishes all files.
    """
    checkpoint = Checkpoint(topic.spark, options.checkpoint, options.reset)
    if options.reset:
        topic.recreate()
    discovered_files = BatchTable(topic.spark, f"{checkpoint.path}/files", FILE_SCHEMA)

    def discover_files() -> None:
        listed_files = materialize(list_listing_files(topic.spark, folder))
        new_files = anti_join(listed_files, discovered_files.read(), ["file_path"])
        if not new_files.isEmpty():
            discovered_files.append(new_files)

    def publish_batch(files: DataFrame, batch_name: str) -> None:
        send_files(files, folder, topic, batch_name)

    with scratch():
        discover_files()
    on_poll = None if options.idle_seconds is None else discover_files
    RunningJob(
        discovered_files.read_stream(), publish_batch, options, checkpoint, on_poll
    ).wait()


def start_page_publisher(
    pages: DataFrame, topic: Topic, options: RunOptions, origin: str = DEFAULT_ORIGIN
) -> RunningJob:
    """Publish each listing in a stream of result pages once per crawl, using its first card.

    The key ``<crawl_id>/<page_id>/<fingerprint>`` identifies a record's source. Deduplication state
    has no TTL, because the pages of a crawl may arrive days apart.
    """
    checkpoint = Checkpoint(topic.spark, options.checkpoint, options.reset)
    sent = checkpoint.memory("sent", _SENT_CARD_SCHEMA)
    dedup_keys = ["crawl_id", "fingerprint"]

    def publish(batch: DataFrame, batch_name: str) -> None:
        cards = cards_of(batch, "crawl_id", "page_id", origin=origin)
        first_cards = first_per_key(cards, dedup_keys, ["page_id", "item_no"])
        lines = first_cards.select(*dedup_keys, "page_id", format_line().alias("line"))
        new_lines = sent.append(anti_join(lines, sent.read(), dedup_keys), batch_name)
        messages = new_lines.selectExpr(
            "concat(crawl_id, '/', page_id, '/', fingerprint) AS msg_key",
            "line AS msg_value",
        )
        topic.send(messages, batch_name)

    return RunningJob(
        pages.select("crawl_id", "page_id", "html"), publish, options, checkpoint
    )


def parse_published_cards(records: DataFrame) -> DataFrame:
    """Parse the page publisher's records, splitting each message key into columns."""
    return records.selectExpr(
        "split(CAST(msg_key AS string), '/') AS key", "msg_value"
    ).selectExpr(
        "CAST(key[0] AS bigint) AS crawl_id",
        "key[2] AS fingerprint",
        "CAST(key[1] AS bigint) AS page_id",
        "CAST(msg_value AS string) AS line",
    )
