import random

import pytest

WORDS = "river stone Lamp garden window paper don't CAFÉ über naïve 12 3.5 rain, cloud. mirror; the of and in was".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.5) for _ in range(words))


ODD_TEXTS = [
    None, "", " ", "\n\t \r\n", "word", "two  spaces", " lead", "trail ", "a b   c　 d", "tab\t x \n\n  y", "é é è", "日本語 テキスト です",
    "🙂 🙂🙂 don't we'll", "1 22 333 4444", "<|endoftext|> is text", "x" * 3000, "no-break  space \u0085 next", prose(1, 400), prose(1, 400),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts with nulls, blanks, several scripts, repeated rows and a
    column name that the operators use themselves."""
    rows = [(i, text, "en", None if i % 4 == 0 else f"s{i % 3}", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "\n\t \r\n", None, "s0", 1), (None, "no id", None, None, None), (7, "other text, same id", "en", "s1", 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
