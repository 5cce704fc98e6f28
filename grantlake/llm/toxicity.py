"""Score documents for toxicity with a weighted lexicon.

Text is folded first: look-alike letters, digits and signs that stand for letters, and
case.  An Aho-Corasick automaton then finds all terms in one pass.  The weights of the
terms come from labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.text_arrays import map_texts, with_columns_schema

# Labelled documents that a lexicon is learned from, at most.
MAX_LABELLED = 50_000

# Signs that stand for letters, then Cyrillic and Greek letters that look like Latin ones.
_SIGNS = dict(zip("0134578@$!|", "oieastbasil"))
_LOOKALIKES = dict(zip("абвеікмнорсԁѕтухјһαεικνορτυχ", "abbeikmhopcdstyxjhaeiknoptux"))
_ACCENTED = {"à": "a", "á": "a", "â": "a", "ã": "a", "ä": "a", "å": "a", "ç": "c", "è": "e", "é": "e", "ê": "e", "ë": "e",
             "ì": "i", "í": "i", "î": "i", "ï": "i", "ñ": "n", "ò": "o", "ó": "o", "ô": "o", "õ": "o", "ö": "o",
             "ù": "u", "ú": "u", "û": "u", "ü": "u", "ý": "y"}
_LOWER_FOLD = str.maketrans(_LOOKALIKES | _ACCENTED | {"​": None, "­": None})
_SIGN_FOLD = str.maketrans(_SIGNS)
# Everything but letters becomes a space, so that terms are found as whole words.
_ASCII_WORDS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def fold(text: str) -> str:
    """Lower case, look-alikes as Latin letters, signs inside words as letters, words set apart by one space."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOWER_FOLD)
    words = []
    for word in text.split():
        if not word.isalpha():
            word = word.strip(".,;:!?()[]\"'")
            if not word.isalpha():
                # A sign is a letter only between letters; pure numbers stay out.
                word = word.translate(_SIGN_FOLD) if any(c.isalpha() for c in word[:-1]) and word[:1].isalnum() else word
                word = word.encode().translate(_ASCII_WORDS).decode()
        words.append(word)
    return " " + " ".join(words) + " "


@dataclass(frozen=True)
class ToxicLexicon:
    """Terms and their weights, phrases that excuse a term inside them, and the scale of scores."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    threshold: float = 1.0

    def matcher(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(f" {term} ", (len(term) + 2, weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def density(self, text: str, automaton) -> float:
        """Weight of the terms found, over the square root of the length in hundreds of words."""
        if not len(automaton):
            return 0.0
        folded = fold(text)
        found, excused = [], []
        for end, (size, weight) in automaton.iter(folded):
            (found if weight else excused).append((end + 1 - size, end + 1, weight))
        total = sum(w for a, b, w in found if not any(c <= a and b <= d for c, d, _ in excused))
        return total / math.sqrt(max(1.0, folded.count(" ") / 100)) if total else 0.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(min(50.0, -self.slope * (density - self.threshold))))


# Phrases in which a term of abuse is harmless.
HARMLESS_PHRASES = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "sore loser")


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = HARMLESS_PHRASES, min_documents: int = 5,
                  min_share: float = 0.6, max_labelled: int = MAX_LABELLED) -> ToxicLexicon:
    """Learn terms from rows with ``text`` and ``toxic`` (0 or 1; other rows are left out).

    A term is a folded word in at least ``min_documents`` documents whose smoothed share of
    toxic documents is at least ``min_share`` and well above chance.  Of more than
    ``max_labelled`` rows, those with the smallest text hashes are used.  Without any
    term, every score is low.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("text"), "toxic").limit(max_labelled)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("toxic", T.IntegerType())])

    def words(part: pa.RecordBatch) -> dict:
        found = [(word, toxic) for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist())
                 for word in set(fold(text).split())]
        return dict(zip(schema.names, zip(*found))) if found else {"word": [], "toxic": []}

    totals = {row.toxic: row.n for row in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n, base = sum(totals.values()), totals.get(1, 0)
    if not base or base == n:
        return ToxicLexicon({}, exceptions)
    base /= n
    counts = map_texts(rows, schema, words).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    share = (F.col("bad") + base) / (F.col("n") + 1)
    surprise = (F.col("bad") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    terms = counts.where((F.col("n") >= min_documents) & (share >= min_share) & (surprise >= 5)).select("word", share.alias("share"))
    odds = math.log(base / (1 - base))
    # At most as many terms as there are distinct words in the bounded sample.
    weights = {row.word: math.log(row.share / (1 - row.share)) - odds for row in terms.collect()}
    lexicon = ToxicLexicon(weights, exceptions)
    return _calibrate(lexicon, rows) if weights else lexicon


def _calibrate(lexicon: ToxicLexicon, rows: DataFrame) -> ToxicLexicon:
    """Put the threshold where it separates the labelled documents best."""
    schema = T.StructType([T.StructField("density", T.DoubleType()), T.StructField("toxic", T.IntegerType())])

    def measure(part: pa.RecordBatch, automaton) -> dict:
        return {"density": [lexicon.density(text, automaton) for text in part.column("text").to_pylist()], "toxic": part.column("toxic")}

    table = map_texts(rows, schema, measure, start=lexicon.matcher).groupBy(F.round("density", 2).alias("density")).agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).orderBy("density").collect()
    levels = np.array([row.density for row in table])
    bad, good = np.array([row.bad for row in table]), np.array([row.good for row in table])
    # Errors when everything above a level counts as toxic.
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best = int(np.argmin(errors))
    above = levels[best + 1] if best + 1 < len(levels) else levels[best] + 1
    # Between two levels, a single light term is enough.
    threshold = levels[best] + min(above - levels[best], min(lexicon.weights.values())) / 2
    return ToxicLexicon(lexicon.weights, lexicon.exceptions, 3.0 / max(threshold, 0.1), threshold)


def score_toxicity(documents: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1; 0.5 and more is toxic) to each document.

    Null and empty texts hold no term and score lowest.  An input column of that name is replaced.
    """
    kept, schema = with_columns_schema(documents, [T.StructField("toxicity", T.DoubleType())])

    def compute(part: pa.RecordBatch, automaton) -> dict:
        texts = part.column("text").cast(pa.string()).to_pylist()
        return {name: part.column(name) for name in kept} | {
            "toxicity": [lexicon.score(lexicon.density(text or "", automaton)) for text in texts]}

    return map_texts(documents, schema, compute, start=lexicon.matcher)
