"""Per-row page fetching with a user-supplied function or client."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from jobloom.operators.sizing import repartition_if_small

# Pages are much larger than URLs, so keep output batches small.
_FETCH_BATCH_ROWS = 512

FetchFunction = Callable[[str], str]


class FetchClient(Protocol):
    """A client that is expensive to initialize, such as a browser."""

    def open(self) -> AbstractContextManager[FetchFunction]:
        """Start the client and yield a function that fetches the HTML for a URL."""


Fetcher = FetchFunction | FetchClient


def _try_fetch(fetch_fn: FetchFunction, url: str) -> tuple[bytes | None, str | None]:
    try:
        return fetch_fn(url).encode(), None
    except Exception as error:
        return None, ascii(error)


def with_fetched_html(df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Add ``html`` for each row's ``url``, or ``fetch_error`` if the fetch raised an exception.

    Null URLs are skipped. Each task opens a client lazily on its first URL and closes it when done.
    Unlike a UDF column, which the optimizer may inline into every expression that uses it, this runs
    once per row per action. If the fetcher defines ``max_tasks``, that caps the number of tasks.
    """
    schema = (
        StructType(list(df.schema)).add("html", "string").add("fetch_error", "string")
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            fetch_fn = None if hasattr(fetcher, "open") else fetcher
            for batch in batches:
                for start in range(0, batch.num_rows, _FETCH_BATCH_ROWS):
                    chunk = batch.slice(start, _FETCH_BATCH_ROWS)
                    urls = chunk["url"].to_pylist()
                    if fetch_fn is None and any(url is not None for url in urls):
                        fetch_fn = stack.enter_context(fetcher.open())
                    results = [
                        (None, None) if url is None else _try_fetch(fetch_fn, url)
                        for url in urls
                    ]
                    for name, values in zip(("html", "fetch_error"), zip(*results)):
                        chunk = chunk.append_column(name, pa.array(values, pa.string()))
                    yield chunk

    max_tasks = getattr(fetcher, "max_tasks", None)
    repartitioned = df.repartition(max_tasks) if max_tasks else repartition_if_small(df)
    return repartitioned.mapInArrow(fetch_partition, schema)
