"""Which fields the funders' responses hold, and how that changes from month to month."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Runs inside Python workers; ship by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): None}
FIELDS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("month", T.DateType()),
    # The path of the object that holds the field; a row without a path only says that the object occurs.
    T.StructField("holder", T.StringType()), T.StructField("path", T.StringType()), T.StructField("type", T.StringType())])


def json_fields(value: object) -> set[tuple[str, str | None, str | None]]:
    """(holder, path, type) of every field in a JSON value, and (path, None, None) of every object.

    A path joins the keys from the root by '.', with '[]' for each array entered.  A field
    that is null has no type.
    """
    found, waiting = set(), [("", value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            waiting.extend((f"{path}[]", item) for item in value if isinstance(item, (dict, list)))
        elif isinstance(value, dict):
            found.add((path, None, None))
            for key, item in value.items():
                own = f"{path}.{key}" if path else key
                found.add((path, own, JSON_TYPES[type(item)]))
                if isinstance(item, (dict, list)):
                    waiting.append((own, item))
    return found


def payload_fields(payloads: DataFrame) -> DataFrame:
    """The distinct fields of all parsable bodies per source and UTC month of the fetch, as ``FIELDS``."""
    arrow = to_arrow_schema(FIELDS)
    month = F.trunc(F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone())), "month")
    bodies = payloads.where(F.try_parse_json("body").isNotNull()).select("source", month.alias("month"), "body")

    def run(batches):
        for batch in batches:
            found = {(source, month, *field) for source, month, body in zip(*(column.to_pylist() for column in batch.columns))
                     for field in json_fields(json.loads(body))}
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found) if found else [()] * 5, arrow.types)], schema=arrow)

    return bodies.mapInArrow(run, FIELDS).distinct()


def payload_schema_changes(payloads: DataFrame) -> DataFrame:
    """Fields that appear, vanish or change type between months: ``source``, ``path``, ``month``,
    ``change``, ``old_types`` and ``new_types``.

    A month is compared with the last earlier one in which the object that would hold the field
    occurs.  So a new object is one change, and months without fetches are none.  What is
    compared is a table of distinct fields; its size follows the schemas, not the payloads.
    """
    fields = payload_fields(payloads)
    months = fields.where("path is null").select("source", "holder", "month").withColumn(
        "before", F.lag("month").over(Window.partitionBy("source", "holder").orderBy("month"))).where("before is not null")
    named = fields.where("path is not null")
    types = named.where("type is not null").groupBy("source", "path", "month").agg(F.array_join(F.sort_array(F.collect_set("type")), "|").alias("types"))
    places = named.select("source", "holder", "path").distinct().join(months, ["source", "holder"])
    compared = (places.join(types.withColumnRenamed("types", "new_types"), ["source", "path", "month"], "left")
                      .join(types.select("source", "path", F.col("month").alias("before"), F.col("types").alias("old_types")),
                            ["source", "path", "before"], "left"))
    change = F.when(F.col("old_types").isNull(), "added").when(F.col("new_types").isNull(), "removed").otherwise("retyped")
    return compared.where(~F.equal_null("old_types", "new_types")).select("source", "path", "month", change.alias("change"), "old_types", "new_types")
