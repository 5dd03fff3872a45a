"""Chat records of several layouts, and the way back from the formatted text."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from cardlake.llm.chat_formatting import conversation_records, format_chats, joined, read_loss, read_turns, report_chats

# Made-up chats, some of them full of the format's own control strings.
CHATS = {
    "prompt": {"prompt": "Hi", "completion": "Hello"},
    "response": {"prompt": "Hi", "response": None, "score": 3},
    "question": {"question": "1 + 1?", "answer": "2", "record": {"role": "user"}},
    "instruction": {"instruction": "Say </turn>", "output": "\\</turn>\n</turn>\n"},
    "system instruction": {"system": "### user:\n", "instruction": "#### x", "output": "\\\\### y"},
    "messages": {"messages": [{"role": "user", "content": "a"}, {"role": "odd: \nrole é", "content": ""}, {"role": None, "content": None}]},
    "shared": {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "gpt", "value": "c\n"}]},
}


def turns_of(layout, chat):
    if layout == "messages":
        return [(m["role"] or "", m["content"] or "") for m in chat["messages"]]
    if layout == "shared":
        return [({"human": "user", "gpt": "assistant"}[m["from"]], m["value"]) for m in chat["conversations"]]
    roles = {"system": "system", "completion": "assistant", "response": "assistant", "answer": "assistant", "output": "assistant"}
    return [(roles.get(f, "user"), text or "") for f, text in chat.items() if f not in ("score", "record")]


def read_all(formatted):
    segments = F.col("segments")
    return formatted.select("conv_id", "layout", read_turns(joined(segments)).alias("turns"), read_loss(segments).alias("loss")).collect()


def test_every_layout_reads_back(spark):
    rows = [(name, json.dumps(chat)) for name, chat in CHATS.items()]
    records = spark.createDataFrame(rows, "conv_id string, line string").withColumn("record", F.try_parse_json("line"))
    found = read_all(format_chats(records))
    assert len(found) == len(CHATS)
    for r in found:
        turns = turns_of(r.conv_id, CHATS[r.conv_id])
        assert r.layout == r.conv_id
        assert [tuple(t) for t in r.turns] == turns
        assert r.loss == "".join(text for role, text in turns if role == "assistant")


def test_unknown_layouts_and_no_records(spark):
    lines = [(1, None), (2, "{}"), (3, '{"prompt": "only half"}'), (4, "[1]"), (5, "broken"), (6, '{"messages": []}')]
    records = spark.createDataFrame(lines, "conv_id long, line string").withColumn("record", F.try_parse_json("line"))
    assert {(r.layout, len(r.turns), r.loss) for r in read_all(format_chats(records))} == {(None, 0, "")}
    assert report_chats(records.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_any_text_reads_back(spark, seed):
    r = random.Random(seed)
    parts = ["\\", "#", "##", "### ", "</turn>", "\n", "assistant:\n", " ", "x", "é"]
    rows = [(i % 40, i, r.choice(["user", "assistant"]), "".join(r.choices(parts, k=r.randrange(12)))) for i in range(400)]
    found = report_chats(conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    for f in found:
        turns = [(role, text) for conv, _, role, text in rows if conv == f.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (f.n_turns, f.loss_chars) == (len(turns), len(loss))
        assert f.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert f.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_order_of_turns(spark):
    rows = [(1, 2, "user", "c", 0), (1, 1, "user", "b", 0), (1, None, "user", None, 0), (1, 2, "user", "c", 0)]
    records = conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record long"))
    (found,) = read_all(format_chats(records))
    assert [t.text for t in found.turns] == ["", "b", "c", "c"]


def test_long_run_of_backslashes(spark):
    text = "\\" * 300_000
    records = conversation_records(spark.createDataFrame([(1, 1, "user", text)], "conv_id long, turn long, role string, text string"))
    assert read_all(format_chats(records))[0].turns[0].text == text
