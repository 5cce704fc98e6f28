"""A join of texts with texts that differ in a few characters.

Two texts within ``k`` edits share all but ``3 k`` of their runs of three characters.  So if
each text keeps only its ``3 k + 1`` rarest runs, near texts still have one in common.
The join meets on these runs alone, and common ones such as those of ``university`` are
hardly ever among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.sinks.intermediate import save

RUN = 3


def similar_pairs(texts: DataFrame, text: str = "text", id_col: str = "id", chars_per_edit: int = 15) -> DataFrame:
    """Pairs of ids (``a`` < ``b``) whose different texts are at most so many edits apart as the
    shorter one has full stretches of ``chars_per_edit`` characters.

    An edit inserts, deletes or replaces one character.  ``id_col`` is a unique integer and each
    text occurs once.  Null texts and those too short for an edit have no pairs.
    """
    if chars_per_edit < 2 * RUN:
        raise ValueError(f"chars_per_edit must be at least {2 * RUN}, else short texts have too few runs to meet")
    length = F.char_length("text")
    runs = F.transform(F.sequence(F.lit(1), length - (RUN - 1)), lambda at: F.substring("text", at, F.lit(RUN)))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where(length >= chars_per_edit)
    rows = rows.select("id", "text", F.floor(length / chars_per_edit).cast("int").alias("edits"), F.posexplode(runs).alias("pos", "run"))
    # A run that comes again in a text is another one, so that each stands for one place.
    rows = rows.withColumn("time", F.row_number().over(Window.partitionBy("id", "run").orderBy("pos")))
    rows = save(rows, "runs")
    frequency = rows.groupBy("run", "time").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("id").orderBy("n", "run", "time")
    rows = rows.join(frequency, ["run", "time"]).withColumn("place", F.row_number().over(rarest))
    rows = save(rows.where(F.col("place") <= RUN * F.col("edits") + 1).select("run", "time", "id", "edits", "text"), "rare-runs")
    near = "a.id < b.id and levenshtein(a.text, b.text, least(a.edits, b.edits)) >= 0"
    return (rows.alias("a").join(rows.alias("b"), ["run", "time"]).where(near)
                .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
