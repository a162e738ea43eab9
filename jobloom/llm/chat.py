"""Convert chat logs to training text, dropping conversations that are a prefix of a longer one.

Many services log the full history with every request. Each turn gets a rolling hash of the
preceding turns, and an anti join removes conversations whose full hash matches one of these prefix
hashes. Only hashes are compared and each distinct hash is joined once, so neither common prefixes
nor heavily duplicated conversations cause skew. Turn numbering, comparison and span calculation run
without the text, which is joined back only to render the retained conversations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.documents import join_by_size, clean_text
from jobloom.operators.running import with_running_aggregates
from jobloom.session import materialize

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role + role + after_role + text + after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render conversations, dropping prefixes and keeping the smallest id among duplicates.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are used only for
            ordering, with nulls first and ties broken by role and then by the SHA-256 of the
            text. Null role and text are treated as empty. Duplicate rows count once, and rows
            with a null ``conv_id`` are dropped. Empty input produces empty output.
        turns_per_part: Maximum turns per output row, to bound row size. Longer conversations are
            split into parts, numbered from 0, that concatenate to the full text.

    Returns:
        conv_id, part, n_turns (for the whole conversation), n_copies (duplicate group size), text
        and trained_spans. Each span covers a ``trained_role`` message and its closing marker, with
        ``start`` and exclusive ``stop`` given as code point offsets into that row's text.
    """
    texts = _with_turn_key(turns)
    numbered_turns = materialize(_number_turns(texts))
    last_part = F.expr(f"(n_turns - 1) DIV {turns_per_part}")
    parts = _drop_prefix_conversations(numbered_turns).withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )
    retained_turns = numbered_turns.withColumn(
        "part", F.expr(f"position DIV {turns_per_part}")
    )
    retained_turns = retained_turns.join(parts, ["conv_id", "part"])

    role = F.col("turn_key.role")
    header = F.concat(F.lit(template.before_role), role, F.lit(template.after_role))
    body_length = F.col("chars") + len(template.after_text)
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    stop = F.sum(F.length(header) + body_length).over(running_window)
    span = F.struct((stop - body_length).alias("start"), stop.alias("stop"))
    turn_spans = materialize(
        retained_turns.withColumn("span", F.when(role == template.trained_role, span))
    )
    return (
        join_by_size(texts, turn_spans, "turn_key", "inner")
        .withColumn("piece", F.concat(header, "text", F.lit(template.after_text)))
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(
            F.expr(
                "array_join(sort_array(collect_set(struct(position, piece))).piece, '') text"
            ),
            F.expr("sort_array(collect_set(span)) AS trained_spans"),
        )
    )


def _with_turn_key(turns: DataFrame) -> DataFrame:
    """Return each ``text`` with a ``turn_key`` that identifies the turn and defines its order."""
    turn_key = F.struct(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        clean_text("role").alias("role"),
        F.unhex(F.sha2(clean_text(), 256)).alias("digest"),
    )
    valid_turns = turns.filter("conv_id IS NOT NULL")
    return valid_turns.select(turn_key.alias("turn_key"), clean_text().alias("text"))


def _number_turns(texts: DataFrame) -> DataFrame:
    """Deduplicate turns, replacing the text with ``chars`` and adding a zero-based ``position``."""
    turns = texts.selectExpr(
        "turn_key", "turn_key.conv_id", "length(text) AS chars"
    ).distinct()
    position_agg = {"position": (F.sum, F.lit(1))}
    numbered_turns = with_running_aggregates(
        turns, position_agg, key=["conv_id"], order=["turn_key"]
    )
    return numbered_turns.fillna({"position": 0})


def _drop_prefix_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations; return conv_id, n_turns and n_copies for the rest.

    A prefix hash is the XOR of its turns' 128-bit hashes, each of which includes the turn position.
    """
    digest = F.sha2(
        F.to_json(F.struct("position", "turn_key.role", "turn_key.digest")), 256
    )
    turn_hashes = numbered_turns.select(
        "conv_id",
        "position",
        *(F.xxhash64(F.lit(half), digest).alias(half) for half in _HASH_HALVES),
    )
    xor_aggs = {half: (F.bit_xor, F.col(half)) for half in _HASH_HALVES}
    prefixes = with_running_aggregates(
        turn_hashes, xor_aggs, key=["conv_id"], order=["position"]
    )
    prefixes = (
        prefixes.filter("position > 0")
        .selectExpr("position AS n_turns", *_HASH_HALVES)
        .distinct()
    )
    return (
        turn_hashes.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
        )
        .groupBy("n_turns", *_HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes, ["n_turns", *_HASH_HALVES], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )
