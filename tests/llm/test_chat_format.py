"""All chat turns below are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from catbayes.llm.chat_format import (MAPPINGS, Mapping, conversation_records, format_chats, formatted_chat_report,
                                      read_learned, read_turns)


def test_layouts_become_the_same_turns(spark):
    records = spark.read.json(spark.sparkContext.parallelize([
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a"}', '{"instruction": "q", "output": "a"}', '{"question": "q", "answer": "a"}',
        '{"system": "s", "prompt": "q", "response": "a"}', '{"unknown": "q"}']))
    rows = format_chats(records.select(F.struct("*").alias("record"))).collect()
    plain = "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    assert [r.formatted for r in rows] == [plain] * 5 + ["<|im_start|>system\ns<|im_end|>\n" + plain, None]
    assert all(r.formatted is None or r.formatted[r.loss_spans[0].start:][:r.loss_spans[0].length] == "a" for r in rows)
    assert len({r.layout for r in rows}) == 7


def test_nested_and_further_fields(spark):
    records = spark.read.json(spark.sparkContext.parallelize([
        '{"data": {"prompt": "q", "response": "a"}}', '{"id": 7, "prompt": "q", "response": "a", "meta": {"lang": "en"}}',
        '{"chat": {"turns": [{"by": {"role": "user"}, "text": "q"}, {"by": {"role": "assistant"}, "text": "a"}]}}',
        '{"id": 8}']))
    nested = (Mapping(turns=(("user", "data.prompt"), ("assistant", "data.response"))),
              Mapping(messages=("chat.turns", "by.role", "text")))
    rows = format_chats(records.select(F.struct("*").alias("record")), mappings=MAPPINGS + nested).collect()
    plain = "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    assert [r.formatted for r in rows] == [plain] * 3 + [None]


def test_any_text_survives(spark):
    rng = random.Random(7)
    parts = ["<", "|", "\\", ">", "\n", "<|im_end|>", "<|im_start|>", "<\\|", "assistant", "é", "🙂", " ", "n", "$1"]
    some = lambda: "".join(rng.choices(parts, k=rng.randint(0, 8)))
    turns = [(c, t, rng.choice(["user", "assistant", some()]), some()) for c in range(200) for t in range(5)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = format_chats(conversation_records(rows))
    got = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                       read_learned("formatted", "loss_spans").alias("learned")).collect()
    for r in got:
        own = [t for t in turns if t[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [t[2:] for t in own]
        assert r.learned == "".join(t[3] for t in own if t[2] == "assistant")


def test_report_describes_the_files(spark, out_dir):
    rows = [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", None), (1, 0, None, "x"), (None, None, "user", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in formatted_chat_report(df, out_dir).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].n_turns == 3 and got[None].n_turns == 1
    assert got[1].turns_sha256 == digest("\nx\nuser\n\nassistant\nb<|im_end|>\n")
    assert got[1].loss_chars == 11 and got[1].loss_sha256 == digest("b<|im_end|>")
    assert formatted_chat_report(df.limit(0), f"{out_dir}/none").count() == 0
