"""Keyword search over award titles and descriptions, best matches first."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.text import matching_key
from grantlake.operators.dedupe import current_awards
from grantlake.sinks.intermediate import save

# How soon repeats of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def query_words(query: str) -> list[str]:
    """The distinct words of a query, split and folded as award texts are."""
    folded = unicodedata.normalize("NFKC", query).lower()
    marked = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in folded)
    return list(dict.fromkeys(marked.split()))


def search_awards(awards: DataFrame, queries: Sequence[str], k: int = 50) -> DataFrame:
    """``query``, ``rank``, ``grant_id`` and ``score`` of the ``k`` current awards that fit each query best.

    Scores are Okapi BM25 over title and description together: rare query words count more, repeats
    of a word less and less, and long texts are held back.  Awards without a grant id are left out,
    and so are those without any of a query's words.  Equal scores (to 6 decimals) come in order of
    grant id.  A query without words finds nothing.
    """
    queries = list(dict.fromkeys(queries))
    spark = awards.sparkSession
    wanted = [(query, word) for query in queries for word in query_words(query)]
    listed = spark.createDataFrame(wanted, "query string, word string")
    vocabulary = F.array(*[F.lit(w) for w in dict.fromkeys(word for _, word in wanted)]).cast("array<string>")

    current = current_awards(awards.where("grant_id is not null").select("record_id", "grant_id", "_crawled_at", "grant_title", "grant_description"))
    # Keys hold no line breaks, so no word reaches from the title into the description.
    text = F.concat_ws("\n", matching_key("grant_title"), matching_key("grant_description"))
    words = current.select("grant_id", F.regexp_extract_all(text, F.lit(f"({WORD})"), 1).alias("words"))
    counted = words.select("grant_id", F.size("words").alias("length"), F.filter("words", lambda w: F.array_contains(vocabulary, w)).alias("hits"))
    # Texts are read once; what follows needs only the lengths and the words searched for.
    counted = save(counted.where("length > 0"), "award-words")

    n_awards, mean_length = counted.agg(F.count("*"), F.avg("length")).first()
    hits = (counted.where(F.size("hits") > 0).select("grant_id", "length", F.explode("hits").alias("word"))
            .groupBy("grant_id", "length", "word").agg(F.count("*").alias("f")))
    holding = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n_awards) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length or math.nan))
    # One row per word searched for.
    weights = F.broadcast(listed.join(holding, "word").select("query", "word", rarity.alias("rarity")))
    scored = (hits.join(weights, "word").groupBy("query", "grant_id")
              .agg(F.round(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)), 6).alias("score")))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "grant_id")
    return scored.select("query", F.row_number().over(best_first).alias("rank"), "grant_id", "score").where(F.col("rank") <= k)
