"""The canonical award record and its participant type.

Every adapter ends in ``conform_awards``, which projects to exactly these
fields in this order.  Money is double, durations are text, dates are dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION_DEFAULT = "0.1.1"
SCHEMA_VERSIONS = ("0.1.0", "0.1.1")

IDENTIFIER = T.StructType([
    T.StructField("id_type", T.StringType()),
    T.StructField("id_value", T.StringType()),
])

PARTICIPANT = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("is_pi", T.BooleanType()),
    T.StructField("affiliations", T.ArrayType(T.StringType())),
    T.StructField("grant_role", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("identifiers", T.ArrayType(IDENTIFIER)),
])

AWARD_FIELDS = [
    T.StructField("_crawled_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("grant_id", T.StringType()),
    T.StructField("funder_org_name", T.StringType()),
    T.StructField("recipient_org_name", T.StringType()),
    T.StructField("funder_org_ror_id", T.StringType()),
    T.StructField("recipient_org_ror_id", T.StringType()),
    T.StructField("recipient_org_location", T.StringType()),
    T.StructField("pi_name", T.StringType()),
    T.StructField("named_participants", T.ArrayType(PARTICIPANT)),
    T.StructField("grant_year", T.IntegerType()),
    T.StructField("grant_duration", T.StringType()),
    T.StructField("grant_start_date", T.DateType()),
    T.StructField("grant_end_date", T.DateType()),
    T.StructField("award_amount", T.DoubleType()),
    T.StructField("award_currency", T.StringType()),
    T.StructField("award_amount_usd", T.DoubleType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("grant_title", T.StringType()),
    T.StructField("grant_description", T.StringType()),
    T.StructField("program_of_funder", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("raw_source_data", T.StringType()),
    T.StructField("_award_schema_version", T.StringType()),
]

AWARD_SCHEMA = T.StructType(AWARD_FIELDS)
AWARD_COLUMNS = [f.name for f in AWARD_FIELDS]

# Fields every award must carry, in the order checks report them.
REQUIRED_FIELDS = ["_crawled_at", "source", "grant_id", "funder_org_name", "recipient_org_name"]

# The eleven funding-mechanism categories of the federal health funder's
# project files, in the order its profiles list them.
NIH_MECHANISMS = ["SB", "RP", "RC", "OR", "TR", "TI", "CO", "IM", "IAA", "SRDC", "Other"]

# Mixed date layouts found in the federal health funder's bulk files.
NIH_DATE_FORMATS = ["M/d/yyyy", "yyyy-MM-dd", "M/d/yyyy h:mm:ss a", "yyyy-MM-dd'T'HH:mm:ss"]
