"""Joins for two common cases: skewed join keys, and a small batch against a large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.sizing import broadcast_limit, estimated_bytes, is_tiny
from jobloom.session import materialize

# Each salt bucket targets 1 / _SALTED_PARTS of all rows, which also caps the number of hot keys.
_SALTED_PARTS = 16_384
_MIN_ROWS_PER_SALT = 500
# Prefiltering rescans the batch, so it only pays off when the table is this many times larger.
_NARROWING_RATIO = 4
_HASH_BYTES = 8


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup``, which must have one row per key.

    Unless one side is tiny, keys are counted first to detect skew. Each hot key gets a number of
    salts proportional to its row count, and its lookup row is replicated for each salt. The salt is
    a hash of ``spread_by``, a column that varies within a key, so it is stable across task retries.
    """
    hot_keys = None if is_tiny(lookup) or is_tiny(df) else _find_hot_keys(df, key)
    if hot_keys is None:
        return df.join(lookup, key, how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        hashed = side.withColumn("_hash", _key_hash([key], like=df))
        with_salt_counts = hashed.join(F.broadcast(hot_keys), "_hash", "left").fillna(
            {"_salts": 1}
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_hash, _salts)", f"{salt_expr} AS _salt"
        )

    salted = add_salt(df, f"pmod(xxhash64({spread_by}), _salts)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _salts - 1))")
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def split_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match a key in ``batch`` and rows that definitely do not.

    The batch's distinct key hashes are counted. If they fit within the session's broadcast
    threshold, they filter the table during its scan, so a join only has to shuffle the first
    result. Otherwise, the first result is all of ``table``.
    """
    batch_keys = batch.select(*key)
    threshold = broadcast_limit(table.sparkSession)
    if estimated_bytes(table) > max(
        threshold, _NARROWING_RATIO * estimated_bytes(batch_keys)
    ):
        hashes = materialize(
            batch_keys.select(_key_hash(key, like=table).alias("_hash")).distinct()
        )
        if hashes.count() * _HASH_BYTES <= threshold:
            hashes = F.broadcast(hashes)
            condition = F.xxhash64(*key) == F.col("_hash")
            return table.join(hashes, condition, "left_semi"), table.join(
                hashes, condition, "left_anti"
            )
    return table, table.filter(F.lit(False))


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to rows that may match ``batch``, when that avoids a full table shuffle."""
    return split_by_keys(table, batch, key)[0]


def anti_join(batch: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``batch`` rows with no match in ``table``, reading only the table's key columns."""
    return batch.join(
        prefilter_by_keys(table.select(*key), batch, key), list(key), "left_anti"
    )


def semi_join(batch: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``batch`` rows with a match in ``table``, reading only the table's key columns."""
    return batch.join(
        prefilter_by_keys(table.select(*key), batch, key), list(key), "left_semi"
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the ``_hash`` and salt count (``_salts``) of each hot key, or None if there are none."""
    key_counts = df.groupBy(F.xxhash64(key).alias("_hash")).count()
    rows_per_salt = key_counts.selectExpr(
        f"greatest(sum(count) / {_SALTED_PARTS}, {_MIN_ROWS_PER_SALT})"
    )
    num_salts = F.floor(F.col("count") / rows_per_salt.scalar()).alias("_salts")
    hot_keys = materialize(key_counts.select("_hash", num_salts).filter("_salts > 1"))
    return None if hot_keys.isEmpty() else hot_keys


def _key_hash(key: Sequence[str], like: DataFrame) -> Column:
    """Hash the key columns after casting them to their types in ``like``.

    The cast is needed because equal values of different types hash differently.
    """
    dtypes = dict(like.dtypes)
    return F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key))
