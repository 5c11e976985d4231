"""Rendered conversations read back: an exact round trip. All turns are made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from thermofeed.llm.chat_format import digests, format_conversations, parse

SCHEMA = "conv_id long, turn long, role string, text string, segments string, plain int"
CONTROL = ["[INST]", " [/INST]", "</s>", "<s> ", "[ROLE=x] ", " [/ROLE]", "[\\INST]", "<\\\\/s>", "\\", "$1", "[", "<", " ", "\n", "é😀", "[ROLE", ""]


def made_up():
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi there"), (2, 1, "assistant", "second"), (2, 0, "system", None),
            (3, 0, None, "no role"), (3, 1, "a b]é", "odd role"), (4, 0, "user", "</s>[INST] ok [/INST]"), (4, 1, "assistant", "</s>[INST] ok [/INST]"),
            (5, None, "user", ""), (5, 0, "user", "twice"), (5, 0, "user", "twice"), (None, 0, "assistant", "no id"), (7, 0, "user", "x" * 200_000)]
    for i, a in enumerate(CONTROL):
        rows += [(100 + i, j, ("user", "assistant", "tool")[j % 3], a + b + a) for j, b in enumerate(CONTROL)]
    return [(*r, "s", 1) for r in rows]


def test_round_trip(spark):
    rows = made_up()
    made = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert made.columns == ["conv_id", "formatted", "segments"]
    want = defaultdict(list)
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    got = {r.conv_id: r for r in made.withColumn("turns", parse(F.col("formatted"))).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == dict(want)
    assert all("".join(s.text for s in r.segments) == r.formatted for r in got.values())
    assert got[1].formatted == "[INST] hello [/INST]<s> hi there </s>"
    for r in digests(made).collect():
        turns = want[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(loss), len(got[r.conv_id].formatted))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
