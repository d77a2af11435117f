"""Texts made up for the tests: copies, near copies, odd white space, and nothing at all."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, print string, name string, score string"


def made_rows() -> list[tuple]:
    """Rows with repeated and missing ids, null and empty texts, and columns whose names operators use themselves."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    shared, long = text(60), text(3000)
    texts = [None, "", " \t\n", "word", text(34), text(35), shared, shared, f"{text(20)}\n{shared} {text(9)}",
             "same " * 200, "one two " * 90, long, long + " end", long.upper(), " wide gap \x1c x", "日本語 テキスト 😀"]
    texts += [text(draw.randint(1, 120)) for _ in range(30)]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)]
    return rows + [(3, text(50), "x", None, "y"), (None, shared, None, None, None), (None, None, None, None, None), rows[6]]
