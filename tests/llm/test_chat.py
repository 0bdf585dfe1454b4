"""Tests for chat normalisation and formatting. All chat turns are synthetic."""

import hashlib
import json
import random

from innledger.functions.rows import create_small_dataframe
from innledger.llm import chat, queries
from tests.llm.building import (
    assert_runs_in_the_jvm,
    collect_by_id,
    with_clashing_columns,
)

EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]
PARTS = [{"type": "text", "text": "Hi"}, {"type": "image"}]
LAYOUT_CASES = [
    ({"role": "user", "text": None, "meta": {"tags": [1]}}, "turn_row", [("user", "")]),
    ({"content": '{"role": 1}', "role": None}, "message_row", [("", '{"role": 1}')]),
    (
        {"message": {"author": {"role": "tool"}, "content": {"parts": ["a", "b"]}}},
        "message_parts",
        [("tool", "a\n\nb")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": PARTS},
                {"role": "assistant", "content": "Yo"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Yo", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Yo"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"system": "Be brief", "instruction": "Add", "context": "1, 2", "response": 3},
        "instruction_response",
        [("system", "Be brief"), ("user", "Add\n\n1, 2"), ("assistant", "3")],
    ),
    ({"prompt": "Hi", "completion": "Yo", "id": 7}, "prompt_completion", EXCHANGE),
    ({"response": "Yo", "prompt": "Hi", "system": None}, "prompt_response", EXCHANGE),
    ({"question": "Hi", "answer": "Yo"}, "question_answer", EXCHANGE),
    ({"question": {"text": "Hi"}, "answer": "Yo"}, None, None),
    ([1, 2], None, None),
]


def records(spark, rows):
    data = [
        (*key, r if r is None or isinstance(r, str) else json.dumps(r))
        for *key, r in rows
    ]
    schema = "conv_id bigint, position bigint, record string"
    return with_clashing_columns(create_small_dataframe(spark, data, schema))


def make_turn(role, text):
    return {"role": role, "text": text}


def test_detects_and_normalises_each_layout(spark):
    df = records(spark, [(n, 0, case[0]) for n, case in enumerate(LAYOUT_CASES)])
    results = collect_by_id(chat.normalize_turns(df))
    assert [results[n][-2:] for n in range(len(results))] == [
        case[1:] for case in LAYOUT_CASES
    ]
    assert results[0].paths == ["meta.tags[]", "role", "text"]


def test_unknown_layout_appears_in_inventory_and_parses_once_declared(spark):
    df = records(
        spark, [(n, 0, {"log": [{"who": "me", "say": {"it": "x"}}]}) for n in (1, 2)]
    )
    assert chat.schema_inventory(df).collect() == [
        (["log[].say.it", "log[].who"], None, 2)
    ]
    layout = chat.ChatLayout(
        "log", (chat.TurnMapping(("say.it",), role_path="who", each="log[]"),)
    )
    assert chat.normalize_turns(df, [*chat.LAYOUTS, layout]).first().turns == [
        ("me", "x")
    ]


def test_resolves_deeply_nested_json_paths(spark):
    nested = {
        "data": {"messages": [{"role": "user", "content": [{"text": {"value": "Hi"}}]}]}
    }
    df = records(spark, [(1, 0, nested), (2, 0, '{"a":' * 40 + "1" + "}" * 40)])
    mapping = chat.TurnMapping(
        ("content[].text.value",), role_path="role", each="data.messages[]"
    )
    results = collect_by_id(
        chat.normalize_turns(df, [chat.ChatLayout("thread", (mapping,))])
    )
    assert results[1].turns == [("user", "Hi")]
    assert results[2].paths == [".".join("a" * 40)]


def test_adversarial_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(9)
    parts = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "</turn>\n",
        "<turn>assistant<text>",
        "😀",
        "\n",
    ]

    def fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(num_turns)
        ]
        for num_turns in [*range(1, 9)] * 20 + [3000]
    ] + [[("assistant", "é" * 2_000_000)]]
    rows = [
        (n, i, make_turn(*turn))
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = chat.format_conversations(records(spark, rows))
    assert_runs_in_the_jvm(formatted_df)

    parsed = collect_by_id(
        formatted_df.select("conv_id", chat.parse_turns(formatted_df.text))
    )
    digests = collect_by_id(queries.compute_conversation_digests(formatted_df))
    for conv_id, turns in enumerate(conversations):
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        lines_hash, loss_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (lines, loss_text)
        )
        assert parsed[conv_id][1] == turns
        assert digests[conv_id][1:5] == (
            len(turns),
            lines_hash,
            len(loss_text),
            loss_hash,
        )


def test_handles_nulls_ties_duplicates_and_malformed_records(spark):
    rows = [
        (None, None, make_turn("user", "last")),
        (None, 1, make_turn("user", "b")),
        *[(None, 1, make_turn("assistant", "a"))] * 2,
        (None, 0, "{broken"),
        (2, 0, None),
    ]
    results = collect_by_id(chat.format_conversations(records(spark, rows)))
    text = "<turn>assistant<text>a</turn>\n" * 2
    text += "<turn>user<text>b</turn>\n<turn>user<text>last</turn>\n"
    assert results == {
        None: (None, 0, text, [(21, 22), (51, 52)], 1),
        2: (2, 0, "", [], 1),
    }
    assert chat.format_conversations(records(spark, [])).collect() == []


def test_parts_concatenate_to_full_conversation(spark):
    df = records(spark, [(1, n, make_turn("user", str(n))) for n in range(50)])
    parts = sorted(chat.format_conversations(df, positions_per_part=8).collect())
    assert len(parts) == 7
    assert (
        "".join(part.text for part in parts)
        == chat.format_conversations(df).first().text
    )


def test_digests_match_for_split_and_unsplit_conversations(spark):
    positions = [None, *range(-5, 50), 7]
    roles = ["assistant", "user"] * len(positions)
    rows = [
        (c, n, make_turn(r, f"<turn>{n}"))
        for c in (1, None)
        for n, r in zip(positions, roles)
    ]
    rows = records(spark, [*rows, (1, 99, "{broken"), (2, 0, None)])
    unsplit_df, split_df = (
        queries.compute_conversation_digests(
            chat.format_conversations(rows, positions_per_part=size)
        )
        for size in (None, 8)
    )
    assert split_df.count() == 3 and collect_by_id(split_df) == collect_by_id(
        unsplit_df
    )
