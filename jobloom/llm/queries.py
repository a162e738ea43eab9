"""Queries that run the operators with production settings on a directory of ``<table>.parquet``.

Queries that can be expressed in SQL are followed by a DuckDB reference query used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.bpe import BpeCodec
from jobloom.llm.chat import format_conversations
from jobloom.llm.exact_dedup import exact_duplicate_groups
from jobloom.llm.mixing import plan_mixture
from jobloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from jobloom.llm.quality import assess_quality
from jobloom.llm.token_records import read_token_records, write_token_records
from jobloom.llm.toxicity import fit_toxicity_model, score_toxicity
from jobloom.llm.warc import read_warc, write_warc
from jobloom.operators.running import with_running_aggregates
from jobloom.session import new_workspace

_SOURCE_WEIGHTS = [3, 1, 2]
_END_OF_DOCUMENT = 2


def production_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture with a budget of 150% of the total word count and at most two epochs.

    Sources are sorted by name and assigned the repeating weights 3, 1, 2.
    """
    sources = with_running_aggregates(
        docs.select("source").distinct(),
        {"place": (F.sum, F.lit(1))},
        key=[],
        order=[F.asc_nulls_last("source")],
    )
    weight = F.lit(_SOURCE_WEIGHTS)[
        F.expr(f"int(coalesce(place, 0) % {len(_SOURCE_WEIGHTS)})")
    ]
    return plan_mixture(
        docs, sources.withColumn("weight", weight), budget_ratio=1.5, max_epochs=2
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled."""
    return production_mixture(_read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), similarity
    ).drop("doc_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    output_dir = new_workspace(spark, "warc")
    write_warc(_read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
placed AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM placed
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    round_tripped = BpeCodec().encode(
        _read_table(spark, data_dir, "documents"), packed=True, decoded=True
    )
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ChatML with assistant spans."""
    rendered = format_conversations(_read_table(spark, data_dir, "conversations"))
    return rendered.withColumn("trained_spans", F.to_json("trained_spans"))


MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER so_far - 1 AS place, list([role, text]) OVER so_far AS history,
           count(*) OVER (PARTITION BY conv_id) AS n_turns,
           '<|im_start|>' || role || chr(10) AS opening, text || '<|im_end|>' || chr(10) AS said
    FROM turns
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text)
                      ROWS UNBOUNDED PRECEDING)),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM numbered
    WHERE place = n_turns - 1
      AND history NOT IN (SELECT history FROM numbered WHERE place < n_turns - 1)
    GROUP BY history),
placed AS (
    SELECT *, place // 4096 AS part, sum(length(opening || said)) OVER (
        PARTITION BY conv_id, place // 4096 ORDER BY place)::BIGINT AS stop
    FROM numbered JOIN maximal USING (conv_id))
SELECT conv_id, part, n_turns, n_copies, string_agg(opening || said, '' ORDER BY place) AS text,
       coalesce(to_json(list({'start': stop - length(said), 'stop': stop} ORDER BY place)
                        FILTER (role = 'assistant'))::VARCHAR, '[]') AS trained_spans
FROM placed GROUP BY conv_id, part, n_turns, n_copies
"""


def token_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and return a summary of each record."""
    output_dir = new_workspace(spark, "tokens")
    write_token_records(
        _read_table(spark, data_dir, "documents"), output_dir, _END_OF_DOCUMENT
    )
    records = read_token_records(spark, output_dir, packed=True)
    return records.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    return exact_duplicate_groups(_read_table(spark, data_dir, "documents")).drop(
        "is_frequent"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity, language band and ``kept`` flag."""
    return assess_quality(_read_table(spark, data_dir, "documents")).drop("doc_key")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
