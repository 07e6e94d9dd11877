"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from itertools import product

from pyspark.sql.functions import col

from loanlens.llm import chat, jobs
from loanlens.sources.frames import create_local_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(formatted_df) -> dict:
    text = col("text")
    parsed_cols = chat.parse_turns(text, col("open_role")), chat.extract_loss_texts(
        text, col("loss")
    )
    parts_df = formatted_df.select("conv_id", "part", *parsed_cols)
    conversations = {}
    for conv_id, _, turns, loss in parts_df.orderBy("part").collect():
        previous = conversations.get(conv_id, ([], []))
        conversations[conv_id] = (
            [*previous[0], *map(tuple, turns)],
            [*previous[1], *loss],
        )
    return conversations


def expected_conversations(rows) -> dict:
    turns_by_conv = {}
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1]):
        turns_by_conv.setdefault(conv_id, []).append((role or "", text or ""))
    return {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in turns_by_conv.items()
    }


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant(spark):
    rows = [(1, 3, "assistant", "😀"), (1, 0, "user", "Hi")]
    rows += [(1, 1, "user", "</s>"), (1, 4, "assistant", "Bye")]
    (result,) = chat.format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert (
        result.text
        == "[INST]user[/INST]Hi<sep><\\/s></s>[INST]assistant[/INST]😀<sep>Bye</s>"
    )
    assert [result.text[start : start + n] for start, n in result.loss] == ["😀", "Bye"]


def test_arbitrary_text_round_trips_across_parts(spark):
    rng = random.Random(6)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"\\<[/]>\n$😀",
        "s>",
        "INST]",
        "\\\\",
        "$1",
        "sep>",
        "x",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/INST]</s>\\"]

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=n)) for n in range(8))]
        )

    rows = [
        (*key, rng.choice(roles), random_text())
        for key in product((None, 1, 2), range(90))
    ]
    rows.append((3, 0, "assistant", "long " * 400_000))
    turns_df = create_local_df(
        spark, rng.sample(rows, len(rows)), TURNS_SCHEMA
    ).repartition(3)
    turns_df = turns_df.selectExpr("*", "1 AS part", "2 AS loss")
    formatted_df = chat.format_conversations(turns_df, turns_per_part=16)
    assert formatted_df.where("conv_id = 1").count() == 6
    assert parse_formatted(formatted_df) == expected_conversations(rows)


def test_role_block_continues_across_parts(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 255, "assistant", "a"),
        (1, 256, "assistant", "b"),
    ]
    rows += [
        (1, 256, "assistant", "b"),
        (1, 9000, "assistant", "c"),
        (1, None, "user", "Bye"),
    ]
    formatted_df = chat.format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA), turns_per_part=2
    )
    parts = sorted(formatted_df.collect())
    assert [part.text for part in parts] == [
        "[INST]user[/INST]Hi</s>[INST]assistant[/INST]a",
        "<sep>b<sep>b",
        "<sep>c</s>[INST]user[/INST]Bye</s>",
    ]
    assert [part.open_role for part in parts] == [None, "assistant", "assistant"]
    assert [
        part.text[start : start + n] for part in parts for start, n in part.loss
    ] == list("abbc")


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = random.Random(7)
    turn_numbers = [None, *range(40), 700]
    roles = ["assistant", "assistant", "</s>\\", None]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice([None, "<sep>", "😀x"]),
        )
        for conv_id, _ in product((None, *range(12)), range(30))
    ]
    turns_df = create_local_df(spark, rows, TURNS_SCHEMA)

    def format_and_concat(turns_per_part):
        conversations = {}
        formatted_df = chat.format_conversations(
            turns_df, turns_per_part=turns_per_part
        )
        for part in formatted_df.orderBy("part").collect():
            text, loss = conversations.get(part.conv_id, ("", []))
            shifted_spans = [(len(text) + start, n) for start, n in part.loss]
            conversations[part.conv_id] = (text + part.text, [*loss, *shifted_spans])
        return conversations

    assert format_and_concat(1) == format_and_concat(4) == format_and_concat(1000)


def test_turn_order_with_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "x"),
        (1, 0, "a", "y"),
        (1, 0, "b", "x"),
    ]
    turns = parse_formatted(
        chat.format_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    )[1][0]
    assert turns == [("a", "y"), ("b", "x"), ("b", "x"), ("a", "last")]


def test_part_size_is_bounded_with_many_tied_and_null_turn_numbers(spark):
    turns_df = spark.range(100_000).selectExpr(
        "1L conv_id",
        "IF(id < 60000, 0, NULL) turn",
        "'user' role",
        "string(id % 2) text",
    )
    formatted_df = chat.format_conversations(turns_df)
    parts = formatted_df.select("part", chat.parse_turns(col("text"))["text"]).collect()
    assert max(len(texts) for _, texts in parts) == 256
    concatenated = "".join(text for _, texts in sorted(parts) for text in texts)
    assert concatenated == "".join(
        digit * n for n in (30_000, 20_000) for digit in "01"
    )


def test_corpus_job_round_trips_without_python_udfs(spark, corpus, table):
    formatted_df = jobs.formatted_conversations(spark, corpus)
    assert parse_formatted(formatted_df) == expected_conversations(
        table("conversations").collect()
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert chat.format_conversations(create_local_df(spark, [], TURNS_SCHEMA)).isEmpty()
