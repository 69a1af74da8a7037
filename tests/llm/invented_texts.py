"""Invented words and texts for the tests of the text operators."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "pra", "vel", "dor", "ni", "quo") for b in ("ra", "ne", "st", "lim", "pod", "ux", "ge", "fa", "wit", "zo")]


def sentence(seed: int, words: int) -> str:
    """Reproducible invented prose."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


# Null, empty, blank and one-word texts, a long one, text without spaces, and other scripts.
ODD_TEXTS = [None, "", " \n\t ", "word", "word", sentence(1, 30_000), "x" * 5_000, "日本語のテキスト 한국어 \u0000 \U0001F600", "a\n\n\na\na"]
