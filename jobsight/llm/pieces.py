"""SentencePiece encoding and decoding by an Aho-Corasick automaton and one Viterbi pass.

The automaton holds all pieces of a model.  Reading a text once, it reports at
each position every piece that ends there (it follows its output links), and each
of them may improve the best score of that position.  Walking back from the end
gives the best-scoring segmentation.

No piece spans from a letter to a following space, so the best segmentation of a
text is that of its words side by side, and workers remember frequent words.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space inside pieces
REMEMBERED = 400_000  # words per worker
UNKNOWN_PENALTY = 10.0


class Pieces:
    """A piece table ready to encode and decode.

    A unigram model's scores are log probabilities and are used as they are.  A
    byte-pair model only ranks its pieces by merge order, so their log
    probabilities are taken from Zipf's law: minus the logarithm of the rank.
    Characters without a piece become UTF-8 byte pieces.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], unknown_id: int = 0):
        self.byte_ids, self.unknown_id = byte_ids, unknown_id
        known = {p: (x, i) for i, (p, x) in enumerate(zip(pieces, scores, strict=True)) if p and x is not None}
        self.alphabet = set().union(*known)
        unknown = min((x for x, _ in known.values()), default=0.0) - UNKNOWN_PENALTY
        for char in self.alphabet - known.keys():  # within longer pieces only
            known[char] = (unknown, -1)
        self.automaton = ahocorasick.Automaton()
        for piece, (score, i) in known.items():
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.memory: dict[str, tuple[int, ...]] = {}
        # Where no piece can span, a text may be cut: before spaces, and around line breaks without a piece.
        line = "" if "\n" in self.alphabet else "\n"
        cut = f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+|\n+"
        self.words = re.compile("(?s).+" if any(SPACE in p.lstrip(SPACE) for p in known) else cut)
        self.values = [p.replace(SPACE, " ").encode() for p in pieces]
        for value, i in enumerate(byte_ids):
            self.values[i] = bytes([value])

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in ids]
        pieces = ["" if p.is_control(i) or p.is_unknown(i) else p.id_to_piece(i) for i in ids]
        scores = [None if special[i] else p.get_score(i) for i in ids]
        real = [x for x in scores if x is not None]
        if all(x == round(x) for x in real):  # merge ranks, not log probabilities
            ranks = {i: n for n, i in enumerate((i for i in ids if not special[i]), 2)}
            scores = [-math.log(ranks[i]) if i in ranks else None for i in ids]
        byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(p.is_byte(i) for i in ids) else []
        return cls(pieces, scores, byte_ids, p.unk_id())

    def encode(self, text: str) -> list[int]:
        """Ids of the best segmentation; an empty text has none."""
        if not text:
            return []
        ids: list[int] = []
        memory = self.memory
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            found = memory.get(word)
            if found is None:
                found = self._segment(word)
                if len(word) < 40:
                    if len(memory) >= REMEMBERED:
                        memory.clear()
                    memory[word] = found
            ids += found
        return ids

    def _segment(self, word: str) -> tuple[int, ...]:
        """Ids of a word; characters that are in no piece stand by themselves."""
        if self.alphabet.issuperset(word):
            return tuple(self._viterbi(word))
        out: list[int] = []
        for inside, run in groupby(word, self.alphabet.__contains__):
            out += self._viterbi("".join(run)) if inside else self._unknown("".join(run))
        return tuple(out)

    def _unknown(self, text: str) -> list[int]:
        if not self.byte_ids:
            return [self.unknown_id] * len(text)
        return [self.byte_ids[b] for b in text.replace(SPACE, " ").encode()]

    def _viterbi(self, word: str) -> list[int]:
        """One pass over the pieces that the automaton reports, by the position where they end."""
        best, back = [0.0] + [-math.inf] * len(word), [(0, 0)] * (len(word) + 1)
        for last, (length, score, i) in self.automaton.iter(word):
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1] = score
                back[last + 1] = (length, i)
        out: list[int] = []
        end = len(word)
        while end:
            length, i = back[end]
            out += [i] if i >= 0 else reversed(self._unknown(word[end - length : end]))
            end -= length
        out.reverse()
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; exact for a model with byte pieces, unless the text itself holds the space sign."""
        return b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "replace")[1:]


def default_model() -> str:
    """Path of a public model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_loaded: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The model of this worker process, prepared once."""
    key = hash(model)
    if key not in _loaded:
        _loaded[key] = Pieces.load(model)
    return _loaded[key]


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, ids, decoded)`` for every row: the token ids of the whole text and the text they give back.

    A null text has null ``ids`` and ``decoded`` and no tokens; an empty text an empty list.
    """
    with open(model_path or default_model(), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # lists of ids of a few hundred texts at a time
                part = batch.slice(start, 500)
                ids = [None if t is None else pieces.encode(t) for t in part.column("text").to_pylist()]
                decoded = [None if x is None else pieces.decode(x) for x in ids]
                columns = [part.column("id"), pa.array([len(x or ()) for x in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"])

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    out = rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, n_tokens bigint, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
