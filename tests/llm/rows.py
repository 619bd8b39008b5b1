"""Small documents for the tests, odd ones included. All texts and contact details are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, key string"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n)]


def edited(tokens: list[str], *places: int) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(tokens)]


def texts() -> list[str | None]:
    base, other = words(1, 120), words(2, 90)
    return [
        " ".join(base),
        None,
        "",
        " ".join(base),
        " ".join(edited(base, 60)),
        " ".join(edited(base, 60, 10)),
        " ".join(edited(base, 5, 30, 55, 80, 105)),
        " ".join(other),
        " ".join(other[:40] + base[20:70] + other[40:]),
        "one",
        "One",
        "two words",
        " \n\t ",
        "é　ß 中文 🙂 <|endoftext|> it's 12.5%\r\n\r\n  end ",
        " ".join(words(3, 30) * 40),
        " ".join(words(4, 5000)),
        "x" * 5000,
        " ".join(base[50:90]),
    ]


def documents(spark, values=None):
    """The texts as documents, with columns whose names the operators use themselves."""
    values = texts() if values is None else values
    return spark.createDataFrame([(i, t, "en", f"s{i % 7}", "x", "y") for i, t in enumerate(values)], SCHEMA)


def by_id(frame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
