"""Piece encoding: exact round trips, and the best segmentation by brute force."""

import os
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from brasserie.llm.pieces import PieceModel, tokenize

with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    MODEL = PieceModel(file.read())


def encoded(word: str) -> np.ndarray:
    return np.frombuffer(MODEL.encode_words([word])[word], np.int32)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_round_trip(text):
    assert MODEL.decode(encoded(" " + text)) == text


def test_shared_prefixes_give_the_best_segmentation():
    words = [" transform", " transformer", " transformed", " trans", " tra", " xyzzy", "\n"]
    score = dict(MODEL.ids.values()) | dict.fromkeys(MODEL.bytes.values(), MODEL.byte_score)

    @cache
    def best(marked: str) -> float:
        if not marked:
            return 0.0
        ways = [MODEL.ids[marked[:n]][1] + best(marked[n:]) for n in range(1, len(marked) + 1) if marked[:n] in MODEL.ids]
        return max([*ways, MODEL.byte_score + best(marked[1:])])

    for word, ids in MODEL.encode_words(words).items():
        assert abs(sum(score[i] for i in np.frombuffer(ids, np.int32)) - best(word.replace(" ", "▁"))) < 1e-9


def test_odd_rows(spark):
    texts = [None, "", " ", "  a  b ", "▁ mark", "\0 \n\t x", "x" * 200_000, "名前 é 🙂"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, pieces string")
    rows = sorted(tokenize(docs).collect())
    assert all(r.exact for r in rows)
    assert rows[0].pieces is None and rows[1].pieces == []
