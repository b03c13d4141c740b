import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ("part", "bucket", "bits", "node", "kept", "n_tokens", "fingerprint", "component_id", "row", "spans", "tokens", "epochs", "score")


def made_up_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, copies, near copies, shared passages, repetition and very long ones."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdeéß日") for _ in range(rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, first = prose(45), prose(120)
    return [
        None, None, "", " \n\t", "one", first, first, first.replace(" ", "  ", 3), first + " end", first.upper(),
        prose(30) + " " + shared + " " + prose(10), shared, prose(5) + "\n" + shared[3:], shared + " " + shared,
        "same words again " * 60, "line one here\n" * 30, prose(6000), "x" * 30_000, " " * 3000 + "y", prose(80), "a b c d\x1fe",
    ]


@pytest.fixture(scope="session")
def docs(spark):
    texts = made_up_texts()
    rows = [(i * 7 % 23, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"src{i % 3}", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[5:6], SCHEMA)  # one row twice
    return df.selectExpr("*", *(f"'x' AS {c}" for c in CLASHING))


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
