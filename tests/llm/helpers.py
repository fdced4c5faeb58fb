"""Small made-up document tables with the odd rows that every operator has to bear."""

from __future__ import annotations

import random

# Clashing names on purpose: operators use several of these for columns of their own.
SCHEMA = "doc_id bigint, text string, lang string, id string, size int, n int, shard int, token string, score string"


def documents(spark, rows):
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, lang)`` with further columns of clashing names."""
    full = [(*r, *([None] * (3 - len(r))), "x", 1, None, 2, "y", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_texts(seed: int = 5, n: int = 60) -> list[tuple[int, str | None]]:
    """Made-up texts: null, empty, blank, very long, repeated whole and in part."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " ", "\n\t", "one", "Two words", "x" * 5000, " ".join(words * 30)]
    while len(texts) < n:
        kind = pick.random()
        if kind < 0.2:
            texts.append(pick.choice(texts))
        elif kind < 0.5:
            known = (pick.choice(texts) or "a b").split(" ")
            known[pick.randrange(len(known))] = "changed"
            texts.append(" ".join(known))
        else:
            texts.append(" ".join(pick.choices(words, k=pick.randint(1, 200))))
    return list(enumerate(texts))
