"""Texts made up for the tests: random words with copies, near copies, shared passages and
odd rows, so that every rule has something to act on."""

from __future__ import annotations

import random

ODD = [
    None,
    "",
    " \t\n ",
    "one",
    "\n\n\n",
    "ÜBER Straße  naïve word",
    "x" * 5000,
    "a b " * 600,
    "MiXed Case words Here and THERE\r\n  mixed case WORDS here and there",
]


def corpus(seed: int, n: int = 60, vocabulary: int = 400) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(vocabulary)]
    passage = " ".join(rng.choices(words, k=60))
    line = " ".join(rng.choices(words, k=8))
    texts: list[str | None] = []
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
            continue
        if kind < 0.4 and any(texts):
            old = rng.choice([t for t in texts if t]).split(" ")
            for _ in range(rng.randint(1, 3)):
                old[rng.randrange(len(old))] = rng.choice(words)
            texts.append(" ".join(old))
            continue
        parts = [rng.choice(words) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(rng.randint(1, 150))]
        if kind > 0.7:
            parts.insert(rng.randrange(len(parts)), passage)
        if kind > 0.8:
            parts.insert(rng.randrange(len(parts)), f"\n  {line.upper()} \n")
        texts.append(" ".join(parts))
    texts += ODD
    rng.shuffle(texts)
    return list(enumerate(texts, -5))
