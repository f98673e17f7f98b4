"""Small made-up documents: copies, near copies, shared passages, odd texts."""

from __future__ import annotations

import random


def odd_documents() -> list[tuple]:
    pick = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, long = text(20), text(60)
    texts = [None, "", "  \t\n", "one", "one two", "One  TWO", long, long, long.upper(), long.replace(" ", "\n", 3), text(9_000)]
    texts += [" ".join([*long.split()[:k], "changed", *long.split()[k + 1:]]) for k in (5, 20, 55)]
    texts += [f"{text(15)} {passage} {text(15)}" for _ in range(4)] + [f"{text(12)} \x1c ÀÉ ß 中国 🙂 İ" for _ in range(3)]
    return [(n * 7, t, f"extra{n}") for n, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, row string"
