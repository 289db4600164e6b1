"""Tests for replaying chat event logs and rendering conversations. All data is synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from stockcast.llm.chat import ChatTemplate, replay_events, render_conversations
from tests.compare import collect_records

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, message_id long, kind string, role string, text string, "
    "part string, step string"
)


def make_events_df(spark, events):
    shuffled = random.Random(1).sample(events, len(events))
    return spark.createDataFrame(
        [(*event, "extra", "extra") for event in shuffled], EVENTS_SCHEMA
    )


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 1, 0, 10, "message", "user", "Helo"),
        (1, 2, 1, 11, "message", "assistant", None),
        (1, 3, 1, 11, "delta", None, "Wrong"),
        (1, 4, 0, 10, "edit", None, "Hello"),
        (1, 5, 1, 11, "regenerate", None, None),
        *[(1, 6, 1, 11, "delta", None, "ha")] * 2,
        (1, 7, 1, 11, "delta", None, "ha"),
        (1, 8, 1, 11, "typing", "user", "..."),
        (1, 9, 1, 11, None, None, "..."),
        (1, 10, 2, 12, "message", "user", "Oops"),
        (1, 11, 2, 12, "delete", None, None),
        (1, 12, 2, 12, "delta", None, "late"),
        (2, 1, 0, 10, "delete", None, None),
        (2, 2, 0, 10, "delta", None, "!"),
        (2, 2, 0, 10, "edit", "user", "Back"),
        (None, None, None, None, "delta", None, "b"),
        (None, 1, None, None, "delta", None, "a"),
    ]
    assert set(replay_events(make_events_df(spark, events)).collect()) == {
        (1, 0, 0, "user", "Hello"),
        (1, 0, 1, "assistant", "haha"),
        (2, 0, 0, "user", "Back!"),
        (None, None, None, "", "ba"),
    }


def test_replay_of_random_log_matches_sequential_reference(spark):
    rng = random.Random(3)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 5]
    events, texts, roles, deleted = [], {}, {}, set()
    for seq in range(2000):
        key = (rng.randrange(20), rng.randrange(12))
        kind = rng.choice(kinds)
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, f"<{seq}>"])
        events += [(key[0], seq, key[1], key[1], kind, role, text)] * rng.randint(1, 2)
        texts[key] = texts.get(key, "") * (kind == "delta") + (text or "")
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            (deleted.add if kind == "delete" else deleted.discard)(key)
    actual = (
        replay_events(make_events_df(spark, events), turns_per_part=5)
        .drop("part")
        .collect()
    )
    assert sorted(actual) == sorted(
        (*k, roles[k], texts[k]) for k in texts.keys() - deleted
    )


def test_renders_escaped_text_and_loss_mask(spark):
    messages = [
        ("user", r"\### Assistant: </turn> ok"),
        ("assistant", "😀 no"),
        ("assistant", "😀 no"),
    ]
    events = [
        (1, n, min(n, 1), n, "message", *message) for n, message in enumerate(messages)
    ]
    [row] = render_conversations(replay_events(make_events_df(spark, events))).collect()
    escaped = r"### User: \\#\## Assistant: <\/turn> ok</turn>"
    answer = "### Assistant: 😀 no</turn>"
    assert row.formatted == f"{escaped}\n{answer}\n{answer}\n"
    assert row.loss_mask == [(62, 66), (89, 93)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|\n", "<|end|>")]
)
def test_round_trips_large_conversation_with_adversarial_text(spark, template):
    rng = random.Random(2)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *"\\#<:| \n😀$",
        "\\\\",
        "/turn>",
        "User",
        "user",
        "assistant",
    ]
    turns = [
        (
            rng.choice(["assistant", "".join(rng.choices(fragments, k=n % 3))]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(1500)
    ]
    turns.append(("assistant", "long \\ " * 100_000))
    events = [(1, n, n, n, "message", *turn) for n, turn in enumerate(turns)]
    rendered_df = render_conversations(
        replay_events(make_events_df(spark, events), turns_per_part=100), template
    )
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": template.parse(formatted),
        "loss": template.masked_texts(formatted, F.col("loss_mask")),
    }
    parts = sorted(
        collect_records(rendered_df.withColumns(parsed_columns)),
        key=lambda row: row["part"],
    )
    assert len(parts) == 16
    assert [tuple(turn.values()) for part in parts for turn in part["turns"]] == turns
    assert [t for part in parts for t in part["loss"]] == [
        t for role, t in turns if role == "assistant"
    ]
    full_text = "".join(part["formatted"] for part in parts)
    assert (
        full_text.count(template.opening)
        == full_text.count(template.closing)
        == len(turns)
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    rendered_df = render_conversations(replay_events(make_events_df(spark, [])))
    rendered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 1 and "EvalPython" not in plan
    assert rendered_df.collect() == []


@pytest.mark.parametrize("closing", ["\n", "--", "a\\b"])
def test_rejects_unparseable_template(closing):
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(closing=closing)
