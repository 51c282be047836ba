import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorkit.llm.packing import best_fit_decreasing, encode, pack_documents, tokenizer

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DOCS = [(1, "Hello, world"), (2, None), (3, ""), (4, "long text " * 9000), (5, "<|endoftext|> ünï"), (6, "a b c"), (6, "a b c"), (None, "no id"), *((i, f"text {i} " * (i % 60)) for i in range(10, 400))]


def slow_best_fit(sizes, length):
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= size]
        k = min(fits, key=free.__getitem__) if fits else free.append(length) or len(free) - 1
        free[k] -= size
    return sorted(free)


@given(st.lists(st.integers(1, 37), max_size=80))
def test_rows_are_those_of_a_plain_search(sizes):
    rows = best_fit_decreasing(np.array(sizes, int), 37)
    assert sorted(p for r in rows for p in r) == [*range(len(sizes))]
    assert sorted(37 - sum(sizes[p] for p in r) for r in rows) == slow_best_fit(sizes, 37)


@pytest.mark.parametrize("block_tokens", [2_000_000, 500])
def test_documents_come_back(spark, block_tokens):
    df = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, ids int")
    pieces = []
    rows = pack_documents(df, RANKS, length=128, height=4, block_tokens=block_tokens).collect()
    assert len({r.matrix_id for r in rows}) == len(rows)
    for r in rows:
        ids = np.frombuffer(r.ids, np.uint16)
        assert len(ids) == r.n_rows * 128 == r.cu_seqlens[-1] and r.cu_seqlens[:-1] == r.position_resets
        assert {*range(0, len(ids), 128)} <= {*r.position_resets}
        for doc_id, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens[:-1], r.cu_seqlens[1:]):
            if at is None:
                assert (ids[a:b] == 50256).all()
            else:
                pieces.append((-1 if doc_id is None else doc_id, at, ids[a:b].tolist()))
    encoding, texts, tokens = tokenizer(RANKS), [], {}
    for doc_id, at, ids in sorted(pieces):
        if doc_id != 6:
            assert at == len(tokens.get(doc_id, []))
        tokens.setdefault(doc_id, []).extend(ids)
    for doc_id, ids in tokens.items():
        texts += [(doc_id, encoding.decode(t)) for t in split_at_end(ids)]
    assert sorted(texts) == sorted((-1 if i is None else i, t or "") for i, t in DOCS)


def split_at_end(ids):
    out = [[]]
    for i in ids:
        if i == 50256:
            out.append([])
        else:
            out[-1].append(i)
    assert out.pop() == []
    return out


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x " + "\u3000" * 25_000 + " y" + " " * 9_999 + "z", " " * 20_000, "\t" * 20_001 + "é"])
def test_very_long_white_space_comes_back(text):
    encoding = tokenizer(RANKS)
    assert encoding.decode(encode(encoding, text)) == text


@given(st.text(st.sampled_from(" \n\tab\x1cé")))
def test_other_texts_are_encoded_as_usual(text):
    encoding = tokenizer(RANKS)
    assert encode(encoding, text) == encoding.encode_ordinary(text)
