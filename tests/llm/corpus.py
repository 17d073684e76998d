"""Synthetic text generators for tests."""

from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on ing ed an st ly wh ou".split(),
    "bb": "sch ung ein ver keit ü ß au ch en".split(),
    "cc": "ción ñ os ado ue rr ll es ía co".split(),
}


def words(rng: Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with random tokens."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)
