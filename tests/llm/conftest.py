import random

import pytest

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "st", "wh"],
    "fr": ["é", "eau", "qu", "oi", "ai", "ç", "ou", "eux", "la", "è", "en", "tre"],
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n\t", "a", "A a", "é É", "x" * 70_000, "🙂 b 🙂", "a  b   c\n\n d", "<|endoftext|> I'll", "12 345"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, repeated rows, a missing id and columns named like the operators' results."""
    rows = [(i, t, "x", 7) for i, t in enumerate(ODD_TEXTS)] + [(1, "", "x", 7), (None, "a b c d e f", None, None), (50, "A b", "x", 7)]
    names = "doc_id long, text string, kept string, score int"
    return spark.createDataFrame(rows, names).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
