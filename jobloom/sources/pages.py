"""Page sources for the fetch job: archived fetch attempts or live web requests."""

from collections.abc import Callable
from functools import cache
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.dedup import last_per_key
from jobloom.operators.fetch import Fetcher, with_fetched_html
from jobloom.operators.joins import prefilter_by_keys
from jobloom.operators.sizing import estimated_bytes
from jobloom.session import create_temp_folder
from jobloom.sources.batches import BatchTable
from jobloom.sources.tables import write_without_dictionary_encoding

# Takes the requested ``url`` values and the batch name. Returns ``url`` and ``html``, with one row
# per URL that has a page. The result may safely include URLs that were not requested.
PageSource = Callable[[DataFrame, str], DataFrame]

FETCH_LOG_SCHEMA = "url string, html string, fetch_error string, fetched_at timestamp"

_BUCKET_BYTES = 16 << 20
_MAX_BUCKETS = 65_536


def get_latest_pages(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt with non-null HTML for each URL, regardless of status."""
    return last_per_key(
        attempts.filter("html IS NOT NULL"), ["url"], ["fetched_at", "fetch_id"]
    )


def make_archive_page_source(attempts: DataFrame) -> PageSource:
    """Create a page source that looks up the latest archived page for each URL.

    The first batch scans the archive. If more follow, the latest pages are materialized once,
    bucketed by URL, and each batch reads only the buckets containing its URLs.
    """
    spark = attempts.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Use the shuffle hash and a multiple of the partition count so each bucket maps to one task.
    num_buckets = num_tasks * max(
        1, min(estimated_bytes(attempts) // _BUCKET_BYTES, _MAX_BUCKETS) // num_tasks
    )
    bucket = F.pmod(F.hash("url"), F.lit(num_buckets)).alias("bucket")
    batch_counter = count()

    @cache
    def get_bucketed_pages() -> DataFrame:
        folder = create_temp_folder(spark, lasting=True)
        latest = get_latest_pages(attempts).select("url", "html", bucket)
        write_without_dictionary_encoding(latest, folder, partition_by=["bucket"])
        return spark.read.schema(latest.schema).parquet(folder)

    def lookup_pages(urls: DataFrame, batch_name: str) -> DataFrame:
        if next(batch_counter) == 0:
            return get_latest_pages(prefilter_by_keys(attempts, urls, ["url"])).select(
                "url", "html"
            )
        bucket_filter = F.col("bucket").isin(
            urls.select(F.collect_set(bucket)).first()[0]
        )
        return prefilter_by_keys(
            get_bucketed_pages().filter(bucket_filter), urls, ["url"]
        ).select("url", "html")

    return lookup_pages


def make_live_page_source(fetcher: Fetcher, log_path: str) -> PageSource:
    """Create a page source that fetches each URL once per batch.

    All pages and failures are persisted to the table at ``log_path`` before merging, so executor
    loss or a batch replay does not repeat completed fetches.
    """

    def fetch_pages(urls: DataFrame, batch_name: str) -> DataFrame:
        attempts = with_fetched_html(urls.distinct(), fetcher).withColumn(
            "fetched_at", F.now()
        )
        stored = BatchTable(urls.sparkSession, log_path, FETCH_LOG_SCHEMA).append(
            attempts, batch_name
        )
        return stored.filter("html IS NOT NULL").select("url", "html")

    return fetch_pages
