"""Reports on who funds what: shared recipients, money at work per year, topics.

All of them look at current awards (the latest crawl of each grant id) and convert
amounts to US dollars at the rate of the start date.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.text import matching_key, normalise_key
from grantlake.operators.currency import convert_currency_asof
from grantlake.operators.dedupe import current_awards

# Neither a letter nor a digit may touch a term.
_TERM_PATTERN = r"(?<![\p{L}\p{Nd}])%s(?![\p{L}\p{Nd}])"


def _current_usd(awards: DataFrame, rates: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``usd`` of current awards; a ``usd`` that is no number is null."""
    needed = {"record_id", "grant_id", "_crawled_at", "award_amount", "award_currency", "grant_start_date", *columns}
    current = current_awards(awards.select(*sorted(needed)))
    return convert_currency_asof(current, rates).select(*columns, F.nanvl("usd", F.lit(None).cast("double")).alias("usd"))


def cofunding_pairs(awards: DataFrame, rates: DataFrame) -> DataFrame:
    """Pairs of funders with common recipients: how many, and what each gave to them.

    Recipients with the same set of funders are added up first.  The pairs are then
    built per distinct set, so a common combination costs as much as a rare one.
    """
    given = (_current_usd(awards, rates, "recipient_org_name", "funder_org_name")
             .groupBy("recipient_org_name", "funder_org_name").agg(F.sum("usd").alias("usd"))
             .withColumn("recipient", matching_key("recipient_org_name"))
             .where("recipient is not null and funder_org_name is not null")
             .groupBy("recipient", "funder_org_name").agg(F.sum("usd").alias("usd")))
    # A recipient's list holds each funder once.
    funders = given.groupBy("recipient").agg(
        F.sort_array(F.collect_list(F.struct(F.col("funder_org_name").alias("funder"), "usd"))).alias("given"))
    per_set = (funders.where(F.size("given") > 1)
               .select(F.col("given.funder").alias("funders"), F.explode("given").alias("g"))
               .groupBy("funders", "g.funder").agg(F.count("*").alias("n"), F.sum("g.usd").alias("usd")))
    left = per_set.select("funders", F.col("funder").alias("funder_a"), "n", F.col("usd").alias("usd_a"))
    right = per_set.select("funders", F.col("funder").alias("funder_b"), F.col("usd").alias("usd_b"))
    return (left.join(right, "funders").where("funder_a < funder_b")
                .groupBy("funder_a", "funder_b")
                .agg(F.sum("n").alias("n_recipients"), F.sum("usd_a").alias("usd_a"), F.sum("usd_b").alias("usd_b")))


def funding_by_active_year(awards: DataFrame, rates: DataFrame) -> DataFrame:
    """Awards running and US dollars at work per source and calendar year.

    Every day from start to end carries the same share of an award.  Awards without
    both dates, or that end before they start, are left out.
    """
    start, end = F.col("grant_start_date"), F.col("grant_end_date")
    running = _current_usd(awards, rates, "source", "grant_start_date", "grant_end_date").where(start <= end)
    yearly = running.withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
    first = F.greatest(start, F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least(end, F.make_date("year", F.lit(12), F.lit(31)))
    share = (F.datediff(last, first) + 1) / (F.datediff(end, start) + 1)
    return yearly.groupBy("source", "year").agg(F.count("*").alias("n_awards"), F.sum(F.col("usd") * share).alias("usd"))


def _mentions(text: Column, term: str) -> Column:
    key = normalise_key(term)
    if key is None:
        raise ValueError("a term needs at least one character that isn't white space")
    return text.rlike(_TERM_PATTERN % re.escape(key))


def topic_funding(awards: DataFrame, rates: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per term and funder: current awards whose title or description has the term as
    whole words, and their US dollars.  Case, spacing and the form of accents don't matter."""
    # Keys hold no line breaks, so no term reaches from the title into the description.
    text = F.concat_ws("\n", matching_key("grant_title"), matching_key("grant_description"))
    found = F.array_compact(F.array(*[F.when(_mentions(F.col("text"), t), F.lit(t)) for t in dict.fromkeys(terms)]))
    return (_current_usd(awards, rates, "funder_org_name", "grant_title", "grant_description")
            .select("funder_org_name", "usd", text.alias("text"))
            .select("funder_org_name", "usd", F.explode(found).alias("term"))
            .groupBy("term", "funder_org_name").agg(F.count("*").alias("n_awards"), F.sum("usd").alias("total_usd")))


def funding_gaps(awards: DataFrame) -> DataFrame:
    """Spells in which a recipient was funded every day: ``recipient_key``, ``spell_start``, ``spell_end``,
    ``n_awards``, ``n_funders`` and ``gap_days``, the days until its next spell.

    Awards without both dates, or that end before they start, are left out.  A recipient's awards are
    first combined per start day and funder, so the rows that are put in order are bounded by the
    calendar, however many awards it has.
    """
    current = current_awards(awards.select("record_id", "grant_id", "_crawled_at", "recipient_org_name", "funder_org_name", "grant_start_date", "grant_end_date"))
    keys = ["recipient_org_name", "funder_org_name", "grant_start_date"]
    combined = (current.where("grant_start_date <= grant_end_date").groupBy(*keys).agg(F.max("grant_end_date").alias("end"), F.count("*").alias("n"))
                .withColumn("recipient_key", matching_key("recipient_org_name")).where("recipient_key is not null")
                .groupBy("recipient_key", "funder_org_name", F.col("grant_start_date").alias("start")).agg(F.max("end").alias("end"), F.sum("n").alias("n")))
    in_time = Window.partitionBy("recipient_key").orderBy("start", "end", "funder_org_name")
    covered = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    combined = combined.withColumn("opens", F.coalesce((F.col("start") > F.date_add(covered, 1)).cast("int"), F.lit(1)))
    combined = combined.withColumn("spell", F.sum("opens").over(in_time))
    spells = combined.groupBy("recipient_key", "spell").agg(
        F.min("start").alias("spell_start"), F.max("end").alias("spell_end"), F.sum("n").alias("n_awards"), F.count_distinct("funder_org_name").alias("n_funders"))
    following = F.lead("spell_start").over(Window.partitionBy("recipient_key").orderBy("spell"))
    return spells.withColumn("gap_days", F.datediff(following, "spell_end") - 1).drop("spell")


def funding_by_place(awards: DataFrame, rates: DataFrame) -> DataFrame:
    """``place``, ``level``, ``n_awards`` and ``total_usd`` per country, region and town of the recipients.

    Locations run from the smallest place to the largest, with commas between; an award counts for
    each of them, so places with the same name in different regions stay apart.
    """
    per_location = (_current_usd(awards, rates, "recipient_org_location").groupBy("recipient_org_location")
                    .agg(F.count("*").alias("n"), F.sum("usd").alias("usd")).withColumn("location", matching_key("recipient_org_location")))
    parts = F.filter(F.transform(F.split("location", ","), lambda part: F.trim(part)), lambda part: part != "")
    placed = per_location.select("n", "usd", parts.alias("parts")).where(F.size("parts") > 0)
    placed = placed.select("n", "usd", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("level"))
    place = F.array_join(F.slice("parts", -F.col("level"), F.col("level")), ", ")
    return placed.groupBy(place.alias("place"), "level").agg(F.sum("n").alias("n_awards"), F.sum("usd").alias("total_usd"))
