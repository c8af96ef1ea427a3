"""Texts for the tests of the corpus operators; all are made up."""

import random

ODD = [
    None, "", " ", "\n\n", "a", "  two  spaces\t\tand tabs\r\n", "it's we'll I'D 12345 x2y", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
    "Grüße, ça va? ΑΣ İstanbul", "中文字符 और हिन्दी", "🙂👩‍👩‍👧 e\u0301", "\x1c\x85\xa0\u2003x", "=" * 700, "ab" * 3000, "same line\nsame line\nsame line",
    "one two three four\n" * 30, "Home | News | Sport | Contact\nPlain words here.",
]


def noise(count: int, seed: int = 7) -> list[str]:
    """Random mixes of letters, digits, spaces, signs and special strings."""
    parts = list("ab  \n\t\r'sdé\xa0ß中漢İ12३.!?<|>#🙂\u0301\u200b") + ["<|endoftext|>", "the ", "  ", "\n\n", "ing", "THE "]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(count)]


def prose(count: int, seed: int = 3, words: tuple[int, int] = (60, 200)) -> list[str]:
    """Sentences of made-up words; no two texts are alike."""
    rng = random.Random(seed)
    syllables = ["the", "an", "ti", "on", "er", "in", "ou", "re", "st", "ble", "nd", "ha"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    out = []
    for _ in range(count):
        chosen = [word() for _ in range(rng.randint(*words))]
        lines = [" ".join(chosen[i : i + 12]).capitalize() + "." for i in range(0, len(chosen), 12)]
        out.append("\n".join(lines))
    return out
