"""Token counts of whole texts.

Texts are cut at boundaries no token can cross, so every piece is encoded by
itself, and a piece that comes back is not encoded again.  New pieces of a
slice, which holds a bounded number of bytes, go to the tokenizer as one batch,
and only their lengths are kept.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricebook.llm.text_slices import TextSlice, map_slices

#: Lengths remembered by one Python worker before it starts afresh.
REMEMBERED = 1_000_000


class _Lengths(dict):
    """Number of tokens of each piece, filled in batches."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, pieces: set[bytes]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = [p for p in pieces if p not in self]
        coded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        self.update(zip(new, map(len, coded)))


_LENGTHS: dict[int, _Lengths] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text.

    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers``
    library that drops white space, so that words can be encoded one by one.
    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).  A null text counts as an empty
    one, with no tokens.  No special tokens are added, and nothing is cut off.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = hash(tokenizer_json)

    def work(part: TextSlice) -> pa.RecordBatch:
        if key not in _LENGTHS:
            _LENGTHS[key] = _Lengths(content.value)
        lengths = _LENGTHS[key]
        words = [text.split() for text in part.texts()]
        lengths.learn(set().union(*words))
        n_tokens = np.array([sum(map(lengths.__getitem__, w)) for w in words], np.int64)
        return pa.RecordBatch.from_pydict({
            "doc_id": part.rows.column("doc_id"), "n_bytes": np.diff(part.bounds), "n_tokens": n_tokens,
            "over_limit": n_tokens > limit})

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
