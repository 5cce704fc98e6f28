"""Award validation as projections that emit violation rows.

Each rule family is a Column holding an ``array<violation>`` for one award;
``violations`` explodes the arrays it is given.  Every stage is therefore one
narrow projection, and all stages together still read the table once.

Stages, in the order they gate an export:

1. required fields that are empty (null, '', 0, false or an empty list)
2. grant years out of range and start dates after end dates
3. malformed currency codes, negative amounts, amounts without a currency
4. participants without a name and PI participants on awards with no PI name
5. type check of the stored table: required fields, participant fields and
   the schema version must not be null
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.schema import REQUIRED_FIELDS

VIOLATION = T.StructType([
    T.StructField("stage", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("participant_pos", T.IntegerType()),
])

VIOLATION_COLUMNS = ["record_id", "grant_id", "stage", "rule", "field", "participant_pos"]


def _violation(stage: int, rule: str, field: str, pos: Column | None = None) -> Column:
    return F.struct(
        F.lit(stage).cast("int").alias("stage"),
        F.lit(rule).alias("rule"),
        F.lit(field).alias("field"),
        (pos.cast("int") if pos is not None else F.lit(None).cast("int")).alias("participant_pos"),
    )


def _scalar_rules(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """array<violation> of the entries whose condition holds."""
    if not pairs:
        return F.array().cast(T.ArrayType(VIOLATION))
    return F.array_compact(F.array(*[F.when(cond, v) for cond, v in pairs]))


def _participants(df_has: bool) -> Column:
    return F.coalesce(F.col("named_participants"), F.array()) if df_has else F.array()


def is_empty(col: Column, dtype: T.DataType) -> Column:
    """Falsy in the record sense: null, '', 0, false or an empty list.
    White space is a value, and NaN is not zero."""
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    if isinstance(dtype, T.NumericType):
        return col.isNull() | (col == F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return col.isNull() | ~col
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return col.isNull() | (F.size(col) == 0)
    return col.isNull()


def required_field_rules(df: DataFrame, additional_required: Sequence[str] = ()) -> Column:
    """Stage 1: 'empty' per required field; 'missing' for a named column the
    table does not have."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for name in [*REQUIRED_FIELDS, *[a for a in additional_required if a not in REQUIRED_FIELDS]]:
        if name in types:
            pairs.append((is_empty(F.col(name), types[name]), _violation(1, "empty", name)))
        else:
            pairs.append((F.lit(True), _violation(1, "missing", name)))
    return _scalar_rules(pairs)


def date_rules(as_of_year: int) -> Column:
    """Stage 2: grant_year outside 1900..as_of_year+1 (null and 0 skipped),
    and a start date after the end date."""
    year = F.col("grant_year")
    start, end = F.col("grant_start_date"), F.col("grant_end_date")
    return _scalar_rules([
        (year.isNotNull() & (year != 0) & ~year.between(1900, as_of_year + 1),
         _violation(2, "year_range", "grant_year")),
        (start.isNotNull() & end.isNotNull() & (start > end),
         _violation(2, "date_order", "grant_start_date")),
    ])


def currency_rules() -> Column:
    """Stage 3: currency length (no code list), negative amounts (NaN
    passes), and an amount with a null currency ('' passes)."""
    cur = F.col("award_currency")
    amount, usd = F.col("award_amount"), F.col("award_amount_usd")
    return _scalar_rules([
        (cur.isNotNull() & (cur != "") & (F.length(cur) != 3), _violation(3, "currency_length", "award_currency")),
        (amount < 0, _violation(3, "negative_amount", "award_amount")),
        (usd < 0, _violation(3, "negative_amount", "award_amount_usd")),
        (amount.isNotNull() & cur.isNull(), _violation(3, "missing_currency", "award_currency")),
    ])


def participant_rules() -> Column:
    """Stage 4: each participant without a name, with its position; once per
    award, a PI participant while pi_name is empty."""
    people = F.coalesce(F.col("named_participants"), F.array())
    nameless = F.filter(
        F.transform(people, lambda p, i: F.when(
            p.isNull() | p.getField("full_name").isNull() | (p.getField("full_name") == ""),
            _violation(4, "participant_schema", "full_name", i))),
        lambda v: v.isNotNull())
    pi_name = F.col("pi_name")
    has_pi = F.exists(people, lambda p: F.coalesce(p.getField("is_pi"), F.lit(False)))
    award_rule = _scalar_rules([
        (has_pi & (pi_name.isNull() | (pi_name == "")), _violation(4, "pi_without_pi_name", "pi_name")),
    ])
    return F.concat(nameless, award_rule)


def type_rules() -> Column:
    """Stage 5: required fields null ('' passes), participant name or PI
    flag null, schema version null."""
    people = F.coalesce(F.col("named_participants"), F.array())
    scalar = _scalar_rules(
        [(F.col(f).isNull(), _violation(5, "required", f)) for f in REQUIRED_FIELDS]
        + [(F.col("_award_schema_version").isNull(), _violation(5, "version", "_award_schema_version"))])
    per_person = F.flatten(F.transform(people, lambda p, i: F.array_compact(F.array(
        F.when(p.isNull() | p.getField("full_name").isNull(), _violation(5, "participant_type", "full_name", i)),
        F.when(p.isNull() | p.getField("is_pi").isNull(), _violation(5, "participant_type", "is_pi", i))))))
    return F.concat(scalar, per_person)


def stage_rules(df: DataFrame, as_of_year: int, additional_required: Sequence[str] = ()) -> Column:
    """Stages 1 to 4 in order, as one array per award."""
    return F.concat(required_field_rules(df, additional_required), date_rules(as_of_year),
                    currency_rules(), participant_rules())


def violations(df: DataFrame, rules: Column) -> DataFrame:
    """One row per violation: record_id, grant_id, stage, rule, field, participant_pos."""
    return (df.select("record_id", "grant_id", F.explode(rules).alias("v"))
              .select("record_id", "grant_id", "v.stage", "v.rule", "v.field", "v.participant_pos"))


def validate_required_fields(df: DataFrame, additional_required: Sequence[str] = ()) -> DataFrame:
    return violations(df, required_field_rules(df, additional_required))


def validate_dates(df: DataFrame, as_of_year: int) -> DataFrame:
    return violations(df, date_rules(as_of_year))


def validate_currency_fields(df: DataFrame) -> DataFrame:
    return violations(df, currency_rules())


def validate_participants(df: DataFrame) -> DataFrame:
    return violations(df, participant_rules())


def validate_awards(df: DataFrame) -> DataFrame:
    return violations(df, type_rules())


def rule_counts(df: DataFrame, as_of_year: int, additional_required: Sequence[str] = (),
                by: Sequence[str] = ()) -> DataFrame:
    """Violation counts per (by..., stage, rule) over all five stages, in one scan.

    A rule about participants counts every participant that breaks it, so a missing PI
    name counts once per PI participant.
    """
    rules = F.concat(stage_rules(df, as_of_year, additional_required), type_rules())
    pis = F.size(F.filter("named_participants", lambda p: p.getField("is_pi")))
    times = F.when(F.col("v.rule") == "pi_without_pi_name", F.col("_pis")).otherwise(1)
    return (df.select(*by, pis.alias("_pis"), F.explode(rules).alias("v"))
              .groupBy(*by, F.col("v.stage").alias("stage"), F.col("v.rule").alias("rule"))
              .agg(F.sum(times).alias("n")))


def validate_all(df: DataFrame, as_of_year: int, additional_required: Sequence[str] = ()) -> DataFrame:
    """Rule counts of the lowest failing stage; no rows means the write may go ahead.

    The counts are a small aggregate; the lowest stage is found with an
    equi-join on the minimum, so nothing is collected to pick it.
    """
    counts = rule_counts(df, as_of_year, additional_required)
    lowest = counts.agg(F.min("stage").alias("stage"))
    return counts.join(lowest, "stage", "inner").select("stage", "rule", "n")


def flag_rows(df: DataFrame, as_of_year: int, additional_required: Sequence[str] = ()) -> DataFrame:
    """Every row with ``good`` and ``rules`` (distinct names, alphabetical)."""
    rules = stage_rules(df, as_of_year, additional_required)
    names = F.array_sort(F.array_distinct(F.transform(rules, lambda v: v.getField("rule"))))
    return df.withColumn("rules", names).withColumn("good", F.size("rules") == 0)


def quarantine_awards(df: DataFrame, as_of_year: int,
                      additional_required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split awards into (good, bad); bad rows carry the rules they break.
    Good plus bad rows equal the input."""
    flagged = flag_rows(df, as_of_year, additional_required)
    good = flagged.filter(F.col("good")).drop("good", "rules")
    bad = flagged.filter(~F.col("good")).drop("good")
    return good, bad


def valid_for_stages(df: DataFrame, stages: Sequence[int], as_of_year: int = 9999,
                     additional_required: Sequence[str] = ()) -> DataFrame:
    """Rows that break no rule of the given stages.  Only those stages'
    rules are built, so columns other stages read are not scanned."""
    builders = {1: lambda: required_field_rules(df, additional_required), 2: lambda: date_rules(as_of_year),
                3: currency_rules, 4: participant_rules}
    rules = F.concat(*[builders[s]() for s in sorted(set(stages))])
    return df.filter(F.size(rules) == 0)
