"""Test preference formatting against handwritten results and a Python reference. All chat turns are synthetic."""

import random
from itertools import product, takewhile

import pytest

from tests.building import make_df
from tests.llm.texts import uses_only_efficient_operators, with_conflicting_columns
from tickloom.llm import preferences
from tickloom.llm.preferences import ChatTemplate, format_preferences
from tickloom.llm.tables import CONVERSATIONS

SHORT_TEMPLATE = ChatTemplate("<s>", "</s>")


def make_conversations_df(spark, rows):
    return make_df(
        spark, CONVERSATIONS, [dict(zip(CONVERSATIONS.columns, row)) for row in rows]
    )


def numbered(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def render(conversation):
    return "".join(f"<s>{role}\n{text}</s>\n" for role, text in conversation)


def test_renders_shared_prefix_once_and_loss_mask_covers_only_assistant_turns(spark):
    prefix = [("user", "Hi 𝒳"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen = [*prefix, ("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")]
    rejected = [*prefix, ("assistant", "5")]
    result_df = format_preferences(
        make_conversations_df(spark, numbered([chosen])),
        make_conversations_df(spark, numbered([rejected])),
        SHORT_TEMPLATE,
    )
    row = result_df.first()
    assert (row.n_prompt_turns, row.prompt) == (
        3,
        "<s>user\nHi 𝒳</s>\n<s>assistant\nHello</s>\n<s>user\n2+2?</s>\n",
    )
    assert (row.rejected, row.rejected_mask, row.usable) == (
        "<s>assistant\n5</s>\n",
        [(13, 18)],
        True,
    )
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "4</s>",
        "Yes</s>",
    ]
    assert uses_only_efficient_operators(result_df)


@pytest.mark.parametrize("turns_per_row", [1024, 2], ids=["whole", "in parts"])
def test_pairs_match_python_reference(spark, turns_per_row):
    rng = random.Random(0)

    def make_random_turns(turn_limit):
        return rng.choices(
            list(product(["user", "assistant"], ["é𝒳", ""])),
            k=rng.randrange(turn_limit),
        )

    prefixes = [
        [("user", "long " * 50_000)],
        *([("system", "s"), *make_random_turns(4)] for _ in range(120)),
    ]
    sides = {
        side: [prefix + make_random_turns(6) for prefix in prefixes]
        for side in ("chosen", "rejected")
    }
    input_dfs = (
        with_conflicting_columns(make_conversations_df(spark, numbered(side)))
        for side in sides.values()
    )
    actual = (
        format_preferences(*input_dfs, SHORT_TEMPLATE, turns_per_row)
        .orderBy("part")
        .collect()
    )
    for conv_id, pair in enumerate(zip(*sides.values())):
        parts = [row for row in actual if row.conv_id == conv_id]
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair)))
        )
        assert "".join(row.prompt for row in parts) == render(pair[0][:prefix_length])
        for side, conversation in zip(sides, pair):
            assert "".join(row[side] for row in parts) == render(
                conversation[prefix_length:]
            )
            loss_targets = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert loss_targets == [
                f"{text}</s>"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]


def test_splits_conversation_with_many_duplicate_turn_numbers_without_data_loss(spark):
    chosen_df = make_conversations_df(
        spark, [(1, n % 2 or None, "user", str(n)) for n in range(600)]
    )
    rejected_df = chosen_df.filter("text != '301'")
    (unsplit,) = format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE).collect()
    parts = (
        format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_row=20)
        .orderBy("part")
        .collect()
    )
    assert [row.part for row in parts] == list(range(len(parts)))
    assert max((row.prompt + row.chosen).count("<s>") for row in parts) <= 40
    assert (unsplit.prompt + unsplit.chosen).count(
        "<s>"
    ) == 600 and unsplit.chosen.startswith("<s>user\n301<")
    assert all(
        "".join(row[name] for row in parts) == unsplit[name]
        for name in ("prompt", "chosen", "rejected")
    )


def test_salted_join_matches_broadcast_join_for_long_pairs(
    spark, monkeypatch, short_segments
):
    long_conversation = [
        (1, n if n % 2 else None, "assistant", str(n)) for n in range(200)
    ]
    chosen_df = make_conversations_df(
        spark,
        [*long_conversation, *[(2, 0, "user", "again")] * 100, (3, 0, "user", "short")],
    ).repartition(5)
    rejected_df = chosen_df.filter("text != '101'")
    broadcast_rows = (
        format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_row=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    monkeypatch.setattr(preferences, "MAX_BROADCAST_ROWS", 0)
    salted_df = format_preferences(
        chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_row=10
    ).orderBy("conv_id", "part")
    assert salted_df.collect() == broadcast_rows and uses_only_efficient_operators(
        salted_df
    )
    assert sum((row.prompt + row.chosen).count("<s>") for row in broadcast_rows) == 202


def test_handles_edge_case_rows(spark):
    shared_rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, None, "system", "s"),
        (1, -1, "assistant", "a</s><s>user"),
    ]
    chosen_df = make_conversations_df(
        spark, [*shared_rows, (2, 0, "assistant", "alone"), (None, 0, "user", "lost")]
    )
    identical, unmatched = (
        format_preferences(
            chosen_df, make_conversations_df(spark, shared_rows), SHORT_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    assert identical.prompt == render(
        [("system", "s"), ("assistant", "a< /s>< s>user"), ("unknown", "")]
    )
    assert (identical.chosen, identical.rejected, identical.usable) == ("", "", False)
    assert (unmatched.prompt, unmatched.rejected, unmatched.usable) == ("", "", False)
    assert format_preferences(chosen_df.limit(0), chosen_df.limit(0)).isEmpty()
