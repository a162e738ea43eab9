"""Shared helpers for document operators: row keys, text processing and applying verdicts.

Operators compute verdicts on narrow rows keyed by ``doc_key``: the ``doc_id`` plus a hash of the
columns the verdict depends on. Null and duplicate ids are therefore safe, and rows share a key only
if they are indistinguishable to the operator. All other columns are ignored.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.llm.arrays import iter_batch_slices
from jobloom.operators.dedup import first_per_key
from jobloom.operators.joins import skew_join
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Cap the batch size because vectorized code needs about 20 times the text size in memory.
TEXT_BATCH_BYTES = 2 << 20
BROADCAST_BYTES = 32 << 20
_FIELD_BYTES = 24


def doc_key(*content_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a hash of ``text`` and ``content_cols``."""
    content_hash = F.xxhash64(
        *(F.xxhash64(F.col(name).cast("string")) for name in ("text", *content_cols))
    )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, content_hash.alias("content")).alias("doc_key")


def clean_text(column: str = "text") -> Column:
    """Cast the column to string, treating null as empty and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Select ``doc_key``, ``content_cols`` as strings, and ``text`` after :func:`clean_text`."""
    columns = (F.col(name).cast("string") for name in content_cols)
    return docs.select(doc_key(*content_cols), *columns, clean_text().alias("text"))


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``TEXT_BATCH_BYTES`` of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_BATCH_BYTES
        ):
            yield batch[row_slice]
        del batch
        release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory, which accumulates across an executor's idle workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` computes from it, as declared in ``output_ddl``."""
    passthrough_schema = df.drop("text").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            columns = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(columns, names=schema.names)

    return repartition_if_small(df).mapInArrow(map_batches, schema)


def join_by_size(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to the materialized ``lookup`` table, which must have one row per ``key``.

    Broadcast ``lookup`` to avoid shuffling ``df`` if its estimated size is at most
    ``BROADCAST_BYTES``. Otherwise use a shuffle join with salted hot keys.
    """
    row_bytes = F.lit(_FIELD_BYTES * len(lookup.columns))
    for name, dtype in lookup.dtypes:
        if any(varlen_type in dtype for varlen_type in ("string", "binary", "array")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    if (lookup.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, key, spread_by="spark_partition_id()", how=how)


def apply_verdicts(
    docs: DataFrame, verdicts: DataFrame, num_copies: Column, *content_cols: str
) -> DataFrame:
    """Drop or replicate rows of ``docs`` according to ``verdicts``, preserving all columns.

    ``verdicts`` has one row per row of ``docs``. ``num_copies`` is an aggregate over the verdicts
    for each ``doc_key`` that gives the output row count for that key. Only keys whose row count
    changes are joined to the documents.
    """
    key_counts = verdicts.groupBy("doc_key").agg(
        F.count("*").alias("found"), num_copies.alias("wanted")
    )
    changed_keys = materialize(key_counts.filter("found != wanted"))
    joined = join_by_size(
        docs.select(doc_key(*content_cols), F.struct("*").alias("doc")),
        changed_keys,
        "doc_key",
    )
    has_remainder = F.expr("coalesce(wanted % found != 0, false)")
    docs_with_counts = joined.filter(~has_remainder).selectExpr(
        "doc", "coalesce(wanted DIV found, 1) AS wanted"
    )
    if not changed_keys.filter(has_remainder).isEmpty():
        deduplicated = first_per_key(
            joined.filter(has_remainder), ["doc_key"], [F.expr("string(doc)")]
        )
        docs_with_counts = docs_with_counts.unionByName(
            deduplicated.select("doc", "wanted")
        )
    return docs_with_counts.selectExpr(
        "doc", "explode(array_repeat(0, int(wanted)))"
    ).select("doc.*")
