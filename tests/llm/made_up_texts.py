"""Made-up labelled texts for the toxicity model."""

from __future__ import annotations

import random


def labelled_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up prose; toxic texts have two made-up insults in them."""
    rng = random.Random(seed)
    syllables = ("ra", "mel", "to", "vin", "shu", "kel", "an", "dor", "pi", "est")
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(150)]
        if i % 4 == 0:
            for _ in range(2):
                words[rng.randrange(150)] = rng.choice(("grobnik", "wuzzlehead"))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels
