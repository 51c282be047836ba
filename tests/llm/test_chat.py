import os
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorkit.llm.chat import END, chat_windows, escape, read_windows, unescape
from sensorkit.llm.packing import tokenizer

# Invented turns, some with control strings of chat templates inside.
PIECES = ["word ", "<|end|>", "<|start|>", "<\\|end|>", "</s>", "[INST] ", "[\\\\/INST]", "<<SYS>>", "<", "\\", "|", "ü€ ", "中文字符編碼" * 9, "\n", "long text " * 30]


def conversations():
    r = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(r.randint(1, 30)):
            role = "system" if turn == 0 and conv % 2 else r.choice(["user", "assistant", "assistant", "tool<|message|>"])
            rows.append((conv, turn, role, "".join(r.choices(PIECES, k=r.randint(0, 12)))))
    return rows + [(70, None, None, None), (70, 1, "assistant", None), (70, 1, "assistant", "b"), (70, 1, "assistant", "b"), (71, 5, "system", "only"), (None, 0, "user", "no id"), (None, 1, "assistant", "x"), (72, 0, "assistant", "y" * 100_000)]


@pytest.mark.parametrize("budget,history", [(8192, 1024), (1200, 200), (160, 0)])
def test_conversations_come_back(spark, budget, history):
    rows = conversations()
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, window int, part string")
    windows = chat_windows(df, budget=budget, history=history)
    turns, targets = defaultdict(list), defaultdict(list)
    for r in sorted(read_windows(windows).collect(), key=lambda r: r.window):
        turns[r.conv_id] += map(tuple, r.turns)
        targets[r.conv_id] += r.targets
    whole = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        whole[conv].append((role or "", text or ""))
    assert turns == whole
    assert targets == {c: [t for role, t in w if role == "assistant"] for c, w in whole.items()}
    encoding = tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for r in windows.collect():
        parts = r.formatted.split(END)[:-1]
        if r.conv_id and r.conv_id < 70 and r.conv_id % 2 and r.window:
            assert parts[0].startswith("<|start|>system<|message|>")
        if len(parts) > r.n_context + 1:
            assert len(encoding.encode_ordinary(r.formatted)) <= budget


def test_escaping_is_reversible(spark):
    @given(st.lists(st.lists(st.sampled_from([*PIECES, "[", "]", "/s>", "s>", "INST]", "SYS>>"]), max_size=8).map("".join), min_size=50, max_size=50))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        for r in df.select("t", escape(df.t).alias("e"), unescape(escape(df.t)).alias("u")).collect():
            assert r.u == r.t and "<|" not in r.e and "</s>" not in r.e and "[INST]" not in r.e

    from hypothesis import settings

    settings(max_examples=5, deadline=None)(check)()


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_windows(chat_windows(df)).count() == 0
