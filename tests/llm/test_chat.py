"""Chat rendering on conversations made up for the test."""

from stressline.llm.chat import render_conversations


def test_only_longest_conversations_stay(spark):
    said = lambda conv, *texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t, "x") for i, t in enumerate(texts)]
    rows = said(1, "hi") + said(2, "hi", "hello") + said(3, "hi", "hello", "bye <|end|>") + said(4, "hi", "no") + said(5, "hi", "no") + said(6, "hello", "hi")
    rows += said(4, "hi", "no") + [(None, 0, "user", "lost", "x"), (7, None, None, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, n string")
    got = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(frame).collect()}
    assert got == {
        3: (3, "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nbye < |end|><|end|>\n"),
        4: (2, "<|user|>\nhi<|end|>\n<|assistant|>\nno<|end|>\n"),
        6: (2, "<|user|>\nhello<|end|>\n<|assistant|>\nhi<|end|>\n"),
        7: (1, "<|unknown|>\n<|end|>\n"),
    }
    assert render_conversations(frame.limit(0)).collect() == []
