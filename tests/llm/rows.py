"""Small made-up tables for the operator tests, odd rows included."""

import random

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu".split()


def made_up_text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words))


def odd_documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text) rows: prose, copies, near copies, empty, null, white space and long texts."""
    rng = random.Random(seed)
    texts = [made_up_text(rng, rng.randint(3, 200)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " ba be", made_up_text(rng, 30_000)]
    texts += [None, "", " \t\n ", "one", "one two three", "A\u00a0b \u2003c\x0bd", "###" * 30, "ba " * 400, "\u00c9t\u00e9 \U0001f600 " * 5]
    texts += ["line a b c d e\n" * 5 + "x\n\n \n"]
    return [(i * 3, text) for i, text in enumerate(texts)]
