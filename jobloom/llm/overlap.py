"""Count each set's shingles that also occur in other components, without pairwise comparisons.

Shingle sets are processed in blocks. Each block sends its distinct shingles to hash-partitioned
shards, which return those that occur in multiple components. Even a shingle shared by a third of all
documents therefore costs one entry per block rather than one row per document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import factorize, list_array, lengths_to_offsets, sum_segments

_MULTIPLE_OWNERS = -1


def count_shared_shingles(nodes: DataFrame, block_count: int) -> DataFrame:
    """Count each node's total shingles (``size``) and those in other components (``foreign``).

    ``nodes`` must have ``node``, a non-negative ``component`` and ``shingles``.
    """

    def report_owners(block: pa.Table) -> pa.Table:
        shingles, offsets = _flatten_lists(block["shingles"])
        codes, distinct_shingles = factorize(shingles)
        owners = _find_unique_owners(
            codes, np.repeat(block["component"].to_numpy(), np.diff(offsets))
        )
        shard_order = np.argsort(distinct_shingles % block_count)
        shard_ids, sizes = np.unique(
            distinct_shingles % block_count, return_counts=True
        )
        return pa.table(
            {
                "asker": np.full(len(shard_ids), block["block"][0].as_py()),
                "shard": shard_ids,
                "hashes": list_array(
                    distinct_shingles[shard_order], lengths_to_offsets(sizes)
                ),
                "holders": list_array(owners[shard_order], lengths_to_offsets(sizes)),
            }
        )

    nodes = nodes.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(block_count))
    ).repartition("block")
    responses = (
        nodes.groupBy("block")
        .applyInArrow(
            report_owners,
            "asker long, shard long, hashes array<long>, holders array<long>",
        )
        .groupBy("shard")
        .applyInArrow(_flag_shared_shingles, "asker long, disputed array<long>")
    )
    cogrouped = nodes.groupBy("block").cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(
        _count_shared_in_block, "node long, size long, foreign long"
    )


def _flag_shared_shingles(reports: pa.Table) -> pa.Table:
    hashes, offsets = _flatten_lists(reports["hashes"])
    codes, _ = factorize(hashes)
    is_shared = (
        _find_unique_owners(codes, _flatten_lists(reports["holders"])[0])[codes]
        == _MULTIPLE_OWNERS
    )
    shared_hashes = list_array(
        hashes[is_shared], lengths_to_offsets(is_shared)[offsets]
    )
    return pa.table({"asker": reports["asker"], "disputed": shared_hashes})


def _count_shared_in_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, offsets = _flatten_lists(block["shingles"])
    shared_counts = sum_segments(
        np.isin(shingles, _flatten_lists(answers["disputed"])[0]), offsets
    )
    return pa.table(
        {"node": block["node"], "size": np.diff(offsets), "foreign": shared_counts}
    )


def _find_unique_owners(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the owner of each code, or ``_MULTIPLE_OWNERS`` if it has more than one."""
    owner_by_code = np.zeros(codes.max() + 1, np.int64)
    owner_by_code[codes] = owners
    owner_by_code[codes[owner_by_code[codes] != owners]] = _MULTIPLE_OWNERS
    return owner_by_code


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
