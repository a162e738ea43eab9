"""Test conversation snapshot deduplication against pairwise comparison. All turns are synthetic."""

import re
from collections import Counter

from jobloom.llm.chat import ChatTemplate, format_conversations
from jobloom.session import session_settings
from tests.llm.corpus import with_clashing_columns
from tests.support import executed_plans, create_dataframe, collect_sorted_rows, sha256

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")
# Use enough partitions that conversations span partition boundaries.
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "24"}


def test_renders_only_maximal_conversations(spark, chance, without_broadcasts):
    messages = [
        ("user", "hi"),
        ("user", "more"),
        ("assistant", "hi"),
        ("assistant", "é🙂"),
    ]
    snapshots = [
        tuple(chance.choices(messages, k=chance.randint(1, 9))) for _ in range(40)
    ]
    snapshots += [conv[: chance.randint(1, len(conv))] for conv in snapshots * 3]
    chance.shuffle(snapshots)
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, conv in enumerate(snapshots)
        for turn_number, turn in zip(
            sorted(chance.sample(range(-10, 20), len(conv))), conv
        )
    ]
    expected = [
        (snapshots.index(conv), start // 4, len(conv), copies, conv[start : start + 4])
        for conv, copies in Counter(snapshots).items()
        if not any(
            len(other) > len(conv) and other[: len(conv)] == conv for other in snapshots
        )
        for start in range(0, len(conv), 4)
    ]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual = sorted(
            format_conversations(
                create_dataframe(spark, rows, TURN_SCHEMA), PLAIN_TEMPLATE, 4
            ).collect()
        )
    for row, (*metadata, turns) in zip(actual, sorted(expected), strict=True):
        assert row[:5] == (
            *metadata,
            "".join(f"[{role}]{text};" for role, text in turns),
        )
        assert [row.text[start:stop] for start, stop in row.trained_spans] == [
            f"{text};" for role, text in turns if role == "assistant"
        ]


def test_deduplication_respects_turn_order_and_field_boundaries(spark):
    rows = [(1, 0, "a", "b"), (1, 1, "c", "d"), (2, 0, "c", "d"), (2, 1, "a", "b")]
    rows += [(3, 0, "ab", ""), (4, 0, "a", "b")]
    assert collect_sorted_rows(
        format_conversations(create_dataframe(spark, rows, TURN_SCHEMA)), "conv_id"
    ) == [(1,), (2,), (3,)]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, None, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "", ""),
        (3, -(2**63), "assistant", long_text),
    ]
    rendered_df = format_conversations(
        with_clashing_columns(create_dataframe(spark, rows, TURN_SCHEMA)),
        PLAIN_TEMPLATE,
    )
    assert sha256("b") < sha256("a")
    assert collect_sorted_rows(rendered_df, "conv_id", "n_turns", "text") == [
        (1, 3, "[];[user]b;[user]a;"),
        (3, 1, f"[assistant]{long_text};"),
    ]


def test_orders_unnumbered_turns_across_partitions(spark, as_if_large):
    texts = [f"remark {i}" for i in range(3000)]
    sorted_texts = sorted(texts, key=sha256)
    rows = [(2, None, "user", text) for text in texts * 2]
    rows += [(1, i, "user", text) for i, text in enumerate(sorted_texts[:2000])]
    parts = collect_sorted_rows(
        format_conversations(
            create_dataframe(spark, rows, TURN_SCHEMA), PLAIN_TEMPLATE, 1000
        )
    )
    assert [part[:3] for part in parts] == [(2, i, 3000) for i in range(3)]
    assert "".join(part[4] for part in parts) == "".join(
        f"[user]{text};" for text in sorted_texts
    )


def test_snapshot_detection_does_not_shuffle_text_column(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    with executed_plans(spark) as plans:
        format_conversations(create_dataframe(spark, rows, TURN_SCHEMA))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            format_conversations(create_dataframe(spark, [], TURN_SCHEMA))
        )
        == []
    )
