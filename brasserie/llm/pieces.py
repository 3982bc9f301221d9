"""Encode texts into subword pieces and decode them, exactly.

A vocabulary file lists pieces by merge rank. A word's encoding is the
segmentation with the highest total score, found by Viterbi search, where the
piece of rank r scores like the r-th most frequent word of a text (Zipf's
law: minus the logarithm of the rank). Words carry their leading blanks as
the mark U+2581.

The distinct words of a batch are sorted and searched as a trie, depth first:
a word starts from the forward scores of the prefix that it shares with the
word before it, so common beginnings are scored once.

Characters that no piece covers, and the mark itself where a text contains
it, are spelled with byte pieces; so every text decodes to itself.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = "▁"
_WORD = re.compile(r" *[^ ]+| +")
_CACHED_WORDS = 300_000
_TEXTS_AT_ONCE = 1024
_LONGEST_CACHED = 64


class PieceModel:
    """Pieces of a SentencePiece vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: list[str] = []
        self.bytes: dict[int, int] = {}
        self.ids: dict[str, tuple[int, float]] = {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            self.pieces.append(piece)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.ids[piece] = (i, -math.log(len(self.ids) + 10))
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no byte pieces, so it cannot spell every text")
        # Every ending of a piece, so that a search backwards stops where no piece can begin.
        self.tails = {piece[k:]: (-1, -math.inf) for piece in self.ids for k in range(1, len(piece))} | self.ids
        self.byte_score = -2 * math.log(len(self.pieces) + 10)
        self.letters = {i: p.replace(_MARK, " ") for p, (i, _) in self.ids.items()}
        self.is_byte = np.zeros(len(self.pieces), bool)
        self.is_byte[list(self.bytes.values())] = True

    def spelled(self, letter: str) -> list[int]:
        return [self.bytes[b] for b in letter.encode("utf-8", "surrogatepass")]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Best pieces of each distinct word, as packed 32-bit ids; words hold blanks, not marks."""
        found: dict[str, bytes] = {}
        tails, byte_score = self.tails, self.byte_score
        before, best, back = "", [0.0], [(0, -1)]  # for each prefix of `before`: best score, and the last piece's start and id
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], back[shared + 1 :]
            marked = word.replace(_MARK, "\0").replace(" ", _MARK)
            size = len(word)
            for end in range(shared + 1, size + 1):
                top, step = best[end - 1] + byte_score, (end - 1, -1)
                for start in range(end - 1, -1, -1):
                    piece = tails.get(marked[start:end])
                    if piece is None:
                        break
                    if best[start] + piece[1] > top:
                        top, step = best[start] + piece[1], (start, piece[0])
                best.append(top)
                back.append(step)
            before, end, pieces = word, size, []
            while end:
                start, i = back[end]
                if i >= 0:
                    pieces.append(i)
                else:
                    pieces += self.spelled(word[start])[::-1]
                end = start
            pieces.reverse()
            found[word] = array("i", pieces).tobytes()
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        raw = np.flatnonzero(np.diff(self.is_byte[ids], prepend=False, append=False))
        parts, at = [], 0
        for start, end in zip(raw[::2].tolist(), raw[1::2].tolist(), strict=True):
            parts += map(self.letters.__getitem__, ids[at:start].tolist())
            parts.append(bytes(int(self.pieces[i][3:5], 16) for i in ids[start:end].tolist()).decode("utf-8", "surrogatepass"))
            at = end
        parts += map(self.letters.__getitem__, ids[at:].tolist())
        return "".join(parts)[1:]


def _shared_model(spark: SparkSession, path: str | None):
    """The vocabulary's bytes, sent to every task; ``path`` defaults to the 32k piece model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(spark: SparkSession, text: Column, model_path: str | None = None) -> Column:
    """struct(pieces array<int>, exact boolean) of a whole text: its piece ids, and whether they decode to it again.

    A null text has null pieces, an empty one none.
    """
    shared = _shared_model(spark, model_path)

    @F.pandas_udf("pieces array<int>, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = PieceModel(shared.value), {}
        for batch in batches:
            # Some texts at a time: their words are sorted together, and few word lists are held at once.
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = batch.iloc[at : at + _TEXTS_AT_ONCE].tolist()
                split = [_WORD.findall(" " + t) if t else [] for t in texts]
                fresh = model.encode_words({w for words in split for w in words if w not in known})
                known.update(fresh)
                ids = [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]
                exact = [model.decode(x) == (t or "") for x, t in zip(ids, texts, strict=True)]
                yield pd.DataFrame({"pieces": [None if t is None else x for x, t in zip(ids, texts, strict=True)], "exact": exact})
                if len(known) > _CACHED_WORDS:
                    known = {}
                else:
                    for w in [w for w in fresh if len(w) > _LONGEST_CACHED]:
                        del known[w]

    return encoded.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, model_path: str | None = None) -> Column:
    """The text of an array of piece ids; null for null."""
    shared = _shared_model(spark, model_path)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(shared.value)
        for rows in batches:
            yield pd.Series([None if x is None else model.decode(x) for x in rows], dtype=object)

    return texts.asNondeterministic()(ids)


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, pieces, n_pieces, exact): every document's piece ids, and whether they decode to its text again."""
    encoded = docs.select("doc_id", encode(docs.sparkSession, F.col("text"), model_path).alias("e"))
    return encoded.select("doc_id", "e.pieces", F.size("e.pieces").alias("n_pieces"), "e.exact")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"))
