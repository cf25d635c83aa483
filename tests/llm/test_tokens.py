from __future__ import annotations

import base64
import os

import regex
from hypothesis import given
from hypothesis import strategies as st
from llm.corpus import docs_df, odd_texts

from loglens.llm.tokens import SPLIT, PieceCounter, with_token_counts

BYTES = [bytes([i]) for i in range(256)]


def greedy(word: bytes, pieces: set[bytes]) -> int:
    n = at = 0
    while at < len(word):
        at += max(k for k in range(1, len(word) - at + 1) if word[at : at + k] in pieces)
        n += 1
    return n


@given(st.sets(st.text("ab", min_size=2, max_size=7), max_size=12), st.text("abc", max_size=30))
def test_counts_are_those_of_greedy_longest_match(pieces, word):
    pieces = [*BYTES, *(p.encode() for p in pieces)]
    assert PieceCounter(pieces).count(word.encode()) == greedy(word.encode(), set(pieces))


def test_pieces_of_more_than_255_bytes():
    counter = PieceCounter([*BYTES, b"a" * 300 + b"b"])
    assert [counter.count(b"a" * n) for n in (300, 900)] == [300, 900]
    assert counter.count(b"a" * 301 + b"b") == 2


def test_whole_texts_with_a_small_vocabulary(spark, tmp_path):
    pieces = [*BYTES, b" x1", b"same", b" same", "é".encode(), b"  "]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    texts = [*odd_texts(2), "it's 10€ \n\n now", "same " * 5000]
    got = with_token_counts(docs_df(spark, texts).withColumnRenamed("lang", "n_tokens"), str(path)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [sum(greedy(w.encode(), set(pieces)) for w in regex.findall(SPLIT, t or "")) for t in texts]
    assert with_token_counts(docs_df(spark, []), str(path)).collect() == []


def test_public_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = with_token_counts(docs_df(spark, ["The license of the software", None]), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [5, 0]
