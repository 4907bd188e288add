import random

import pytest

SCHEMA = "doc_id bigint, text string, hash string, class string, n int"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choice("abdeiklmnorstu") for _ in range(drawn.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by doc_id: copies, near copies, a shared passage, and odd ones."""
    base, passage = prose(1, 120).split(), prose(2, 70)
    changed = [*base[:60], "changed", *base[61:]]
    return {
        1: " ".join(base), 2: "\n".join(base), 3: " ".join(base) + "  ", 4: " ".join(changed),
        5: f"{prose(3, 90)} {passage} {prose(4, 30)}", 6: f"{prose(5, 20)} {passage} {prose(6, 80)}",
        7: None, 8: "", 9: " \t\n", 10: "one", 11: "One", 12: "a b c d", 13: prose(7, 4000), 14: "x" * 30_000,
        15: "same " * 300, 16: "ΑΣ don't <|endoftext|> é 中文 🙂 12", 17: prose(8, 60),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names the jobs use themselves; document 17 comes twice."""
    rows = [(i, text, "x", "y", 1) for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
