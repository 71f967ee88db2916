"""Small made-up tables, with odd rows, that the tests of several operators share."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int = 60, seed: int = 5, words: int = 400) -> list[str | None]:
    """Random prose with copies, near copies, shared passages, repeats in one text, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijé") for _ in range(rng.randint(1, 7))) for _ in range(500)]
    prose = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    passage = prose(90)
    texts: list[str | None] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:
            old = rng.choice([t for t in texts if t]).split(" ")
            old[rng.randrange(len(old))] = "changed"
            texts.append(" ".join(old))
        elif kind < 0.55:
            texts.append(f"{prose(rng.randint(1, 80))}\n{passage}\t{prose(rng.randint(1, 80))}")
        elif kind < 0.62:
            texts.append((prose(9) + "\n") * rng.randint(2, 30))
        else:
            texts.append(prose(rng.randint(1, words)))
    return [*texts, None, "", " \n\t ", "one", "x" * 3000, "Ü" * 700, passage, passage, "a b " * 2000]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    ids = ids or [(i * 7919) % 100_003 for i in range(len(texts))]
    rows = [(i, t, "en" if k % 3 else None, f"s{k % 4}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
