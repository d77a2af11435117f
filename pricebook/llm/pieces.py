"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over all pieces reports, at every position, the
pieces that end there.  One pass from left to right relaxes the best way to
reach each position.  For a unigram model that is the highest sum of scores.
For a BPE model it is the one piece that merging by rank would leave next to
the piece before it, so the ids equal those of the merge procedure.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricebook.llm.text_slices import TextSlice, map_slices

SPACE = "▁"
#: Words, and pairs of pieces, remembered by one Python worker before it starts afresh.
REMEMBERED = 500_000


class PieceCoder:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite characters or white space are not supported")
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        table = SentencePieceProcessor(model_proto=model)
        size = table.vocab_size()
        self.unknown = table.unk_id()
        self.byte_ids = [table.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [table.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        self.score: dict[str, float] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(size):
            if table.is_byte(i):
                self.surface[i] = bytes([int(table.id_to_piece(i)[3:5], 16)])
            elif table.is_control(i) or table.is_unknown(i):
                self.surface[i] = b"" if table.is_control(i) else " ⁇ ".encode()
            else:
                piece = table.id_to_piece(i)
                self.score[piece] = table.get_score(i)
                self.automaton.add_word(piece, (i, piece, len(piece), self.score[piece]))
        self.automaton.make_automaton()
        self.characters = {p for p in self.score if len(p) == 1}
        self.words = self._word_pattern()
        self.coded: dict[str, bytes] = {}
        self.stable: dict[tuple[str, str], bool] = {}

    def _word_pattern(self) -> re.Pattern:
        """Stretches of text that no piece crosses: words with the spaces before them, and what stands between.

        Letters that some piece joins to a sign count as signs, and so on until
        no piece is crossed.
        """
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            return re.compile(r"(?s).+")
        pairs = {(a, b) for p in self.score for a, b in zip(p.lstrip(SPACE), p.lstrip(SPACE)[1:])}
        letters = {c for pair in pairs for c in pair if c.isalpha()}
        while joined := {c for a, b in pairs if (a in letters) != (b in letters) for c in (a, b) if c in letters}:
            letters -= joined
        some = re.escape("".join(sorted(letters)))
        return re.compile(f"{SPACE}*[{some}]+|{SPACE}*[^{some}{SPACE}]+|{SPACE}+" if letters else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.score.get(parts[k] + parts[k + 1], -np.inf), -k))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves a border between two neighbouring pieces."""
        if len(self.stable) > REMEMBERED:
            self.stable.clear()
        fits = self.stable[before, piece] = self._merge(before + piece) == [before, piece]
        return fits

    def _best_path(self, word: str) -> list[int]:
        """Ids of a word whose characters are all pieces."""
        size, stable = len(word) + 1, self.stable
        ids, pieces, totals = [-1] * size, [""] * size, [0.0] * size
        for last, (number, piece, length, score) in self.automaton.iter(word):
            end = last + 1
            start = end - length
            if self.merges:
                if ids[end] < 0:
                    pair = pieces[start], piece
                    if not start or (stable[pair] if pair in stable else self._fits(*pair)):
                        ids[end], pieces[end] = number, piece
            elif ids[end] < 0 or totals[start] + score > totals[end]:
                ids[end], pieces[end], totals[end] = number, piece, totals[start] + score
        path, end = [], len(word)
        while end:
            path.append(ids[end])
            end -= len(pieces[end])
        return path[::-1]

    def _encode_word(self, word: str) -> bytes:
        if self.characters.issuperset(word):
            ids = self._best_path(word)
        else:
            ids = []
            for known, some in groupby(word, self.characters.__contains__):
                part = "".join(some)
                ids += self._best_path(part) if known else self._fallback(part)
        return np.array(ids, np.int32).tobytes()

    def _fallback(self, text: str) -> list[int]:
        """Characters that are no pieces: their bytes, or the unknown id where the model has no bytes."""
        if self.unknown in self.byte_ids:
            return [self.unknown] * len(text)
        return [self.byte_ids[b] for b in text.encode()]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if not text:
            return b""
        coded, out = self.coded, []
        if len(coded) > REMEMBERED:
            coded.clear()
        for word in self.words.findall(self.prefix + text.replace(" ", SPACE)):
            if word not in coded:
                coded[word] = self._encode_word(word)
            out.append(coded[word])
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_CODERS: dict[int, PieceCoder] = {}


def _coder(key: int, model) -> PieceCoder:
    if key not in _CODERS:
        _CODERS[key] = PieceCoder(model.value)
    return _CODERS[key]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every text.

    ``model`` is the content of a SentencePiece model file.  Returns one row per
    input row: doc_id, tokens (array of ids, without begin or end), n_tokens and
    round_trip, which says that decoding gives the text back.  Only a text that
    holds the character U+2581 itself comes back with spaces in its place.  A
    null text counts as an empty one, with no tokens.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), hash(model)

    def work(part: TextSlice) -> pa.RecordBatch:
        coder = _coder(key, shared)
        texts = [t.decode() for t in part.texts()]
        coded = [coder.encode(t) for t in texts]
        ids = np.frombuffer(b"".join(coded), np.int32)
        n = np.array([len(c) // 4 for c in coded], np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(ids))
        same = [coder.decode(np.frombuffer(c, np.int32).tolist()) == t for c, t in zip(coded, texts)]
        return pa.RecordBatch.from_pydict({"doc_id": part.rows.column("doc_id"), "tokens": lists, "n_tokens": n,
                                           "round_trip": pa.array(same)})

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, tokens array<int>, n_tokens long, round_trip boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, tokens).  Null tokens give a null text."""
    shared, key = encoded.sparkSession.sparkContext.broadcast(model), hash(model)

    def run(batches):
        for batch in batches:
            coder = _coder(key, shared)
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")
