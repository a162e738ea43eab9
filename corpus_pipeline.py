"""Training corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.bpe import BpeCodec
from jobloom.llm.exact_dedup import drop_exact_duplicates
from jobloom.llm.mixing import apply_mixture
from jobloom.llm.near_dedup import drop_near_duplicates
from jobloom.llm.quality import drop_low_quality
from jobloom.llm.queries import production_mixture
from jobloom.session import materialize, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Each document appears 0 to 2 times."""
    return apply_mixture(docs, production_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning doc_id, n_tokens, ids and the SHA-256 of the decoded text."""
    round_trip_df = BpeCodec().encode(docs, decoded=True)
    return round_trip_df.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(text, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with scratch():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs
