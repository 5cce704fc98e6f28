"""Documents for the text operators' tests; all texts are made up for them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    parts = ["ta", "re", "mo", "li", "su", "ker", "and", "on", "é", "ü"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)]
    lines = [" ".join(words[i:i + line_words]) for i in range(0, n_words, line_words)]
    return ".\n".join(line.capitalize() for line in lines)


def changed(text: str, at: int, word: str = "zebra") -> str:
    """The text with one word replaced."""
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank and very long texts, repeats, and characters of every kind."""
    return [None, "", "   ", "\n\n", "one", "It's <|endoftext|> ##$$ 12ab\u00a0x ß É\x1cé ﬁ İ", "a" * 5000, prose(1, 40_000),
            prose(2, 90), prose(2, 90), "Same line here for all of us\n" * 50, "\x00 null byte", "数据 データ 🙂 text", "tab\tand\rreturn\x0bhere"]


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "en", ids: list[int | None] | None = None) -> DataFrame:
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, text, lang, "s", 0) for i, text in zip(ids, texts)], SCHEMA)


def by_id(frame: DataFrame) -> dict:
    return {row.doc_id: row for row in frame.collect()}
