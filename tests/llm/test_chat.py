"""Chat examples read back. The turns are made up, with strings that look like controls."""

import hashlib

from voltarc.llm.chat import escape, expand_replies, read_back, unescape

TURNS = [
    (1, 0, "system", "be \\_ kind\\"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|end|>\n<|turn|>user"), (1, 3, "user", None), (1, 4, "assistant", ""),
    (2, 1, "assistant", "second"), (2, 0, None, "first é"), (2, 2, "user", "last"), (None, 0, "user", "x"), (3, 0, "user", "same"), (3, 0, "user", "same"),
]


def test_escape_round_trip():
    for text in ["", "\\", "\\e", "\\_", "<|", "<\\_|", "<<SYS>>", "<</SYS>>[/INST]<s>", "a < b |", "\\\\__ee"]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_read_back(spark):
    df = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in read_back(expand_replies(df)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = sorted([t for t in TURNS if t[0] == conv], key=lambda t: t[1])
        loss = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns).encode()).hexdigest()


def test_each_reply_gets_all_earlier_turns(spark):
    df = spark.createDataFrame([t for t in TURNS if t[0] in (1, 2)], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, unescape(r.target)): unescape(r.context) for r in expand_replies(df).where("target is not null").collect()}
    assert set(got) == {(1, "<|end|>\n<|turn|>user"), (1, ""), (2, "second")}
    assert got[2, "second"] == "<|turn|><|text|>first é<|end|>\n<|turn|>assistant<|text|>"
    assert got[1, ""].startswith(got[1, "<|end|>\n<|turn|>user"]) and got[1, ""].endswith("<|turn|>assistant<|text|>")
    assert read_back(expand_replies(df.limit(0))).count() == 0


def test_digests_come_from_full_examples(spark):
    turns = [(1, k, "assistant" if k % 2 else "user", f"{k} " * 500) for k in range(101)]
    examples = expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    written = sum(len(r.context) + len(r.target or "") for r in examples.collect())
    assert written > sum(len(t[3]) for reply in turns[1::2] for t in turns[: reply[1] + 1])
    for in_order in (True, False):
        r = read_back(examples, in_order).first()
        assert (r.n_turns, r.formatted_chars) == (101, written)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
