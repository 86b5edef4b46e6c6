"""Test that chat layouts map to canonical turns and formatted turns round-trip. All conversations are synthetic."""

import json
from collections import defaultdict
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import jobs
from skyledger.llm.__main__ import main
from skyledger.llm.chat_layouts import (
    FixedRoleTurn,
    with_canonical_turns,
    collect_turns,
    count_records_by_fingerprint,
)
from skyledger.llm.chat_template import ChatTemplate
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    table,
    with_clashing_columns,
)

EXCHANGE = [("user", "Hi"), ("assistant", "Yes?")]
TURNS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def make_records(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_each_layout_is_recognised_and_mapped(spark):
    parts = [{"type": "text", "text": "H"}, {"type": "image"}, {"text": "i"}]
    replaced_surrogate_turn = ("assistant", "?")
    cases = [
        (
            {"response": "Yes?", "meta": {"tags": [1]}, "prompt": "Hi"},
            "prompt_response",
            EXCHANGE,
        ),
        (
            {"prompt": None, "completion": "Yes?"},
            "prompt_completion",
            [("user", ""), EXCHANGE[1]],
        ),
        (
            {"system": "Be brief", "question": "Hi", "answer": "Yes?"},
            "question_answer",
            [("system", "Be brief"), *EXCHANGE],
        ),
        (
            {"instruction": "Add", "input": "1 2", "output": "3"},
            "instruction",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"instruction": "Hi", "context": "", "response": "Yes?"},
            "instruction_context",
            EXCHANGE,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yes?"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {
                "prompt": "Hi",
                "messages": [{"role": "tool", "content": None}, {"content": "x"}],
            },
            "messages",
            [("tool", ""), ("", "x")],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": parts},
                    {"role": "assistant", "content": "Yes?"},
                ]
            },
            "message_parts",
            EXCHANGE,
        ),
        (
            {"turns": [{"role": "user", "text": EDGE_CASE_TEXTS[-1]}]},
            "turns",
            [("user", EDGE_CASE_TEXTS[-1])],
        ),
        (
            f'{{"id": {"9" * 5000}, "prompt": [1], "response": "\\ud800"}}',
            "prompt_response",
            [("user", "[1]"), replaced_surrogate_turn],
        ),
        ({"title": "no chat"}, None, None),
        ('{"prompt": "cut', None, None),
        ('[{"prompt": "Hi", "response": "Yes?"}]', None, None),
        ("", None, None),
        (None, None, None),
    ]
    input_df = with_clashing_columns(
        make_records(spark, [case[0] for case in cases]), "layout", "paths", "_shape"
    )
    rows = collect_dicts(with_canonical_turns(input_df).orderBy("conv_id"))

    assert [
        (row["layout"], role_text_pairs(row["turns"]), row["paths"]) for row in rows
    ] == [(*case[1:], "paths") for case in cases]


def test_fingerprints_ignore_values_and_key_order_and_custom_layouts_are_supported(
    spark,
):
    input_df = make_records(
        spark,
        [
            {"qa": {"q": "Hi", "a": "Yes?"}, "id": 1},
            {"id": None, "qa": {"a": "Yes?", "q": "Hi"}},
            {"qa": 1},
        ],
    )
    fingerprint_counts = sorted(
        (row["count"], row["paths"], row["layout"])
        for row in collect_dicts(count_records_by_fingerprint(input_df))
    )
    custom_layouts = {
        "nested": [FixedRoleTurn("user", "qa.q"), FixedRoleTurn("assistant", "qa.a")]
    }

    assert fingerprint_counts == [
        (1, ["qa"], None),
        (2, ["id", "qa", "qa.a", "qa.q"], None),
    ]
    assert [
        role_text_pairs(row["turns"])
        for row in collect_dicts(
            with_canonical_turns(input_df, custom_layouts).orderBy("conv_id")
        )
    ] == [EXCHANGE, EXCHANGE, None]


def test_collect_turns_handles_ties_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (1, 1, "user", "a"),
    ]
    conversations_df = collect_turns(
        spark.createDataFrame(
            [*rows, (None, 0, "user", "x")],
            "conv_id long, turn long, role string, text string",
        )
    )

    assert {
        row["conv_id"]: role_text_pairs(row["turns"])
        for row in collect_dicts(conversations_df)
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")],
    }


def test_format_escapes_special_tokens_and_builds_loss_mask(spark):
    input_df = spark.createDataFrame(
        [(1, [("user", r"a\b [INST]"), ("assistant", "😀</s>")])] * 2
        + [(2, []), (3, None)],
        TURNS_SCHEMA,
    )
    rows = collect_dicts(
        ChatTemplate()
        .format(with_clashing_columns(input_df, "formatted"))
        .orderBy("conv_id")
    )

    expected_text = (
        r"<|turn|>user<|text|>a\b [\INST]</s><|turn|>assistant<|text|>😀<\/s></s>"
    )
    assert [row["formatted"] for row in rows] == [
        expected_text,
        expected_text,
        "",
        None,
    ]
    assert [tuple(run.values()) for run in rows[0]["loss_mask"]] == [
        (20, False),
        (11, False),
        (4, False),
        (25, False),
        (6, True),
        (4, False),
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    template, rng = ChatTemplate(), Random(0)
    substrings = [
        "</s>",
        "<s>",
        "<|turn|>",
        "<|text|>",
        "[INST]",
        "[",
        "<",
        "\\",
        "\\",
        "/s>",
        "/INST]",
        "|text|>",
        "$1",
        "\n",
        "😀",
    ]

    def make_text():
        return "".join(rng.choices(substrings, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    chats += [[], [("assistant", text or "") for text in EDGE_CASE_TEXTS]]
    formatted_df = template.format(
        spark.createDataFrame(list(enumerate(chats)), TURNS_SCHEMA)
    ).orderBy("conv_id")
    parsed_columns = {
        "turns": template.parse("formatted"),
        "trained": template.trained_texts("formatted", "loss_mask"),
    }

    for row, chat in zip(
        collect_dicts(formatted_df.withColumns(parsed_columns)), chats, strict=True
    ):
        assert role_text_pairs(row["turns"]) == chat
        assert row["trained"] == [text for role, text in chat if role == "assistant"]
        assert (
            row["formatted"].count("</s>") == len(chat)
            and "[INST]" not in row["formatted"]
        )


def test_job_digests_match_input_including_very_long_turns(spark, sample_dir, tmp_path):
    long_answer = ("assistant", "y" * 20_000_100)
    edge_cases = [
        [EXCHANGE[0], long_answer],
        [EXCHANGE[0], long_answer, (None, None)],
        [("assistant", "</s>[INST]")] * 2,
    ]
    rows = table(sample_dir, "conversations")
    rows += [
        dict(zip(rows[0], (-i, turn, *message)))
        for i, chat in enumerate(edge_cases, 1)
        for turn, message in enumerate(chat)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "conversations.parquet")

    def compute_digests(turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(assistant_text),
            sha256(assistant_text),
        )

    chats = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["turn"]):
        chats[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    result = {
        row[0]: row[1:5]
        for row in jobs.formatted_conversations(spark, tmp_path).collect()
    }
    assert result == {
        conv_id: compute_digests(turns) for conv_id, turns in chats.items()
    }


def test_cli_formats_chat_records(spark, tmp_path):
    make_records(spark, [{"prompt": "Hi", "response": "Yes?"}]).write.parquet(
        str(tmp_path / "chat_records.parquet")
    )
    main(["formatted_chats", str(tmp_path), "--save", str(tmp_path / "result")])

    saved_row = spark.read.parquet(str(tmp_path / "result")).first()
    assert (
        saved_row.formatted
        == "<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Yes?</s>"
    )


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert (
        collect_dicts(
            ChatTemplate().format(with_canonical_turns(make_records(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(start="<<", reserved=())
