"""One directory of recipient organisations across all funders' data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import matching_key
from grantlake.operators.components import connected_components
from grantlake.operators.name_search import find_names
from grantlake.operators.similar_text import similar_pairs
from grantlake.plans.pages import page_text
from grantlake.sinks.intermediate import save

ABBREVIATIONS = {"univ": "university", "inst": "institute", "coll": "college", "ctr": "center", "hosp": "hospital",
                 "lib": "library", "soc": "society", "natl": "national"}


def written_out(name: Column, abbreviations: Mapping[str, str]) -> Column:
    """The words of a name without punctuation, abbreviated ones written out."""
    words = F.regexp_replace(F.regexp_replace(name, "&", " and "), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    if not abbreviations:
        return F.trim(words)
    full = F.create_map(*[F.lit(x) for pair in abbreviations.items() for x in pair])
    return F.array_join(F.transform(F.split(F.trim(words), " "), lambda word: F.coalesce(F.try_element_at(full, word), word)), " ")


def match_organisations(names: list[DataFrame], abbreviations: Mapping[str, str] = ABBREVIATIONS) -> DataFrame:
    """One row per written name: ``name_key``, ``org_key`` and ``n_rows``.

    ``names`` are tables whose only column holds organisation names, one row per use.  Two names
    are one organisation if they are written out alike, but for one character in every 15; this
    carries over along chains.  ``org_key`` is the name with most rows among them, the first in
    code-point order if there are several.  Null and blank names are left out.
    """
    stacked = reduce(DataFrame.union, [table.toDF("name").groupBy("name").count() for table in names])
    # The Unicode key is found once per name as written.
    keys = (stacked.groupBy("name").agg(F.sum("count").alias("n")).withColumn("name_key", matching_key("name"))
                   .where("name_key is not null").groupBy("name_key").agg(F.sum("n").alias("n_rows")))
    keys = save(keys.withColumn("form", written_out(F.col("name_key"), abbreviations)), "names")
    forms = save(keys.where("form != ''").select("form").distinct().withColumn("id", F.monotonically_increasing_id()), "name-forms")
    groups = connected_components(similar_pairs(forms, "form"))
    # A name without letters and digits matches none and is its own group.
    grouped = (keys.join(forms.join(groups, F.col("id") == F.col("node"), "left")
                              .select("form", F.coalesce("root", "id").alias("org")), "form", "left")
                   .withColumn("org", F.struct("org", F.when(F.col("org").isNull(), F.col("name_key")).alias("alone"))))
    most = grouped.groupBy("org").agg(F.min(F.struct(-F.col("n_rows"), "name_key"))["name_key"].alias("org_key"))
    return grouped.join(most, "org").select("name_key", "org_key", "n_rows")


def institutions_in_text(awards: DataFrame, pages: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_id``, ``organisation`` and ``n_mentions`` for every award and landed page that
    names a known recipient.

    Award titles and descriptions are searched each for itself, pages by their visible text.
    Recipients of a single word are left out, since most such words have other meanings.
    """
    fields = F.explode(F.array("grant_title", "grant_description"))
    texts = awards.select(F.lit("awards").alias("table_name"), F.col("record_id").alias("row_id"), fields.alias("text"))
    for name, table in pages.items():
        texts = texts.union(page_text(table).select(F.lit(name), "page_id", "text"))
    return find_names(texts, awards.select("recipient_org_name")).withColumnRenamed("name", "organisation")
