"""Which named participants are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import matching_key, strip_text
from grantlake.operators.components import connected_components
from grantlake.sinks.intermediate import save


def resolve_people(awards: DataFrame) -> DataFrame:
    """One row per named participant with the first participant of the same person.

    Two participants are one person if they share an identifier, or their name and also
    the grant or an affiliation; this carries over along chains.  Each shared feature links
    its participants to the lowest of them, so a feature that very many share gives one
    link each, not one per pair.
    """
    people = save(
        awards.select("record_id", "grant_id", F.posexplode("named_participants").alias("pos", "p"))
        .select("record_id", "grant_id", F.col("pos").cast("int").alias("pos"), matching_key("p.full_name").alias("name"),
                "p.affiliations", "p.identifiers")
        .where("name is not null").withColumn("node", F.monotonically_increasing_id()), "participants")

    identifier, id_type = (F.lower(strip_text(f"i.{part}")) for part in ("id_value", "id_type"))
    by_identifier = (people.select("node", F.explode("identifiers").alias("i"))
                     .where((id_type != "") & (identifier != ""))
                     .select("node", F.lit("identifier").alias("kind"), id_type.alias("what"), identifier.alias("value")))
    by_grant = people.where("grant_id is not null").select("node", F.lit("grant").alias("kind"), F.col("name").alias("what"),
                                                           F.col("grant_id").alias("value"))
    by_affiliation = (people.select("node", "name", F.explode("affiliations").alias("affiliation"))
                      .select("node", F.lit("affiliation").alias("kind"), F.col("name").alias("what"),
                              matching_key("affiliation").alias("value"))
                      .where("value is not null"))
    features = save(by_identifier.union(by_grant).union(by_affiliation), "features")
    shared = ["kind", "what", "value"]
    lowest = features.groupBy(*shared).agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top").drop("top")
    links = features.join(lowest, shared).where("node != b").select(F.col("node").alias("a"), "b").distinct()

    groups = connected_components(links)
    grouped = people.select("record_id", "pos", "node").join(groups, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min(F.struct("record_id", "pos")).alias("person"))
    return grouped.join(first, "root").select(
        "record_id", "pos", F.col("person.record_id").alias("person_record_id"), F.col("person.pos").alias("person_pos"))
