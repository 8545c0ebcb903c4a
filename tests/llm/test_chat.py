"""Training texts of conversations: exact round trips and the loss mask."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from tillroll.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def _formatted(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = chat.format_conversations(turns).withColumn("whole", chat.whole_text(F.col("segments")))
    return found.withColumns({"turns": chat.read_turns(F.col("whole")), "learned": chat.learned_text(F.col("segments"))}).collect()


def test_turns_come_back_and_only_answers_are_learned(spark):
    # made-up turns, with marks of this and other templates and with backslashes that look like escapes
    texts = ["plain", "", None, "<|end|>", "<\\|end|>", "<\\\\|", "<", "|>", "</s>[INST] ok [/INST]", "<<SYS>>\\", "\\<s>\n", "[\\INST]", "日本 🙂"]
    roles = ["user", "assistant", "assistant", "system", None, "<|message|>"]
    rows = [(c, t, roles[(c * t + t) % 6], texts[(c + t) % len(texts)]) for c in range(13) for t in range(c + 1)]
    found = {r.conv_id: r for r in _formatted(spark, rows[::-1])}
    assert len(found) == 13
    for c, result in found.items():
        said = [(role or "", text or "") for i, _, role, text in rows if i == c]
        assert [tuple(t) for t in result.turns] == said
        assert result.learned == "".join(text for role, text in said if role == "assistant")
        assert result.whole.count(chat.END) == len(list(groupby(said, key=lambda t: t[0])))
        assert "</s>" not in result.whole and "[INST]" not in result.whole


def test_neighbours_of_one_role_share_a_message(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 2, "assistant", "c")]
    (result,) = _formatted(spark, rows)
    assert result.whole == (
        "<|start|>user<|message|>a<|next|>b<|end|><|start|>assistant<|message|>c<|next|>c<|end|>"
    )
    assert [s.text for s in result.segments if s.label] == ["c", "c"]


def test_missing_ids_and_numbers(spark):
    found = _formatted(spark, [(None, 1, "user", "a"), (None, 1, "user", "a"), (2, 5, "user", "b"), (2, None, "user", "c")])
    assert sorted([t.text for t in r.turns] for r in found) == [["a"], ["a"], ["c", "b"]]
    assert _formatted(spark, []) == []
