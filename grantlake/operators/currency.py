"""Award amounts in US dollars from euro reference rates.

Rates come as ``(rate_date, currency, per_eur)``: units of a currency per
euro on a business day; the euro itself is 1.  A conversion is
``amount / per_eur(currency) * per_eur(USD)``.

Awards are never range-joined to the rates.  The rate table, whose size is
fixed by the calendar and the currency list, is first made dense (one row per
day and currency for the as-of rule, one per 1 January and currency for the
interpolated rule), and awards then take an equi-join to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.operators.joins import MAX_BROADCAST_ROWS, count_upto, join_dimension


def currency_code(col: str | Column = "award_currency") -> Column:
    """Trimmed, upper-cased currency code."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def clean_rates(rates: DataFrame) -> DataFrame:
    """One row per (rate_date, currency) with a usable rate."""
    return (rates.select("rate_date", F.upper(F.trim("currency")).alias("currency"), "per_eur")
                 .filter(F.col("rate_date").isNotNull() & F.col("currency").isNotNull()
                         & F.col("per_eur").isNotNull() & (F.col("per_eur") > 0))
                 .dropDuplicates(["rate_date", "currency"]))


def paired_rates(rates: DataFrame) -> DataFrame:
    """(rate_date, currency, cur_per_eur, usd_per_eur) on days when both the
    currency and USD have a rate; EUR pairs with every USD day at 1."""
    r = clean_rates(rates)
    usd = r.filter(F.col("currency") == "USD").select("rate_date", F.col("per_eur").alias("usd_per_eur"))
    others = (r.filter((F.col("currency") != "USD") & (F.col("currency") != "EUR"))
               .select("rate_date", "currency", F.col("per_eur").alias("cur_per_eur"))
               .join(usd, "rate_date", "inner"))
    eur = usd.select("rate_date", F.lit("EUR").alias("currency"), F.lit(1.0).alias("cur_per_eur"), "usd_per_eur")
    return others.unionByName(eur)


def dense_asof_rates(rates: DataFrame, lookback: int = 5) -> DataFrame:
    """(day, currency, rate_date, cur_per_eur, usd_per_eur): for each day the
    latest paired rate date in ``[day - lookback, day]``.

    Each paired rate is offered to the ``lookback + 1`` days it can serve,
    and the latest offer per (day, currency) wins, a keyed aggregate with
    map-side combining.
    """
    if lookback < 0:
        raise ValueError("lookback must not be negative")
    pairs = paired_rates(rates)
    offers = pairs.select(
        F.explode(F.sequence(F.col("rate_date"), F.date_add("rate_date", lookback))).alias("day"),
        "currency", F.struct("rate_date", "cur_per_eur", "usd_per_eur").alias("r"))
    best = offers.groupBy("day", "currency").agg(F.max("r").alias("r"))
    return best.select("day", "currency", "r.rate_date", "r.cur_per_eur", "r.usd_per_eur")


def usd_rates_by_day(rates: DataFrame, lookback: int = 5) -> DataFrame:
    """Dense daily US-dollar factors per currency (USD itself excluded), for
    broadcast joins to award tables."""
    return dense_asof_rates(rates, lookback).select(
        "day", "currency", "rate_date", (F.col("usd_per_eur") / F.col("cur_per_eur")).alias("usd_per_unit"))


def convert_currency_asof(awards: DataFrame, rates: DataFrame, date_col: str = "grant_start_date",
                          lookback: int = 5, rate_rows: int | None = None) -> DataFrame:
    """Add ``rate_date`` and ``usd``: the amount at the rate of the latest
    paired day within ``lookback`` days before ``date_col``.

    USD amounts are copied with a null rate date.  A null amount, currency or
    date, an unknown currency or no rate in reach gives a null ``usd``.
    ``rate_rows`` is the rate table's row count (capped) when the caller has
    it already; otherwise it is counted here.
    """
    dense = dense_asof_rates(rates, lookback).select(
        F.col("day").alias("_day"), F.col("currency").alias("_cur"),
        F.col("rate_date").alias("_rate_date"), "cur_per_eur", "usd_per_eur")
    cur = currency_code()
    keyed = awards.withColumn("_code", cur).withColumn(
        "_lookup_day", F.when(F.col("_code") != "USD", F.col(date_col)))
    # Each rate row offers itself to at most lookback + 1 days, and EUR adds
    # one pair per USD row, so the dense table is bounded by the raw table.
    if rate_rows is None:
        rate_rows = count_upto(rates, MAX_BROADCAST_ROWS)
    bound = 2 * rate_rows * (lookback + 1)
    joined = join_dimension(keyed, dense,
                            (F.col("_lookup_day") == F.col("_day")) & (F.col("_code") == F.col("_cur")),
                            row_bound=bound)
    amount = F.col("award_amount")
    usd = (F.when(F.col("_code") == "USD", amount)
            .when(F.col("_rate_date").isNotNull(), amount / F.col("cur_per_eur") * F.col("usd_per_eur")))
    rate_date = F.when(F.col("_code") != "USD", F.col("_rate_date"))
    return (joined.withColumn("rate_date", rate_date).withColumn("usd", usd)
                  .drop("_code", "_lookup_day", "_day", "_cur", "_rate_date", "cur_per_eur", "usd_per_eur"))


def january_rates(rates: DataFrame) -> DataFrame:
    """(rate_day, currency, per_eur) on 1 January of every year the series
    spans: the day's rate, else linear in days between the nearest earlier
    and later rates.  Days outside a currency's series get no row."""
    r = clean_rates(rates).filter(F.col("currency") != "EUR")
    years = r.groupBy("currency").agg(F.year(F.min("rate_date")).alias("y0"), F.year(F.max("rate_date")).alias("y1"))
    targets = years.select("currency", F.explode(F.sequence("y0", "y1")).alias("y")).select(
        "currency", F.make_date("y", F.lit(1), F.lit(1)).alias("rate_date"))
    points = (r.select("currency", "rate_date", "per_eur", F.lit(False).alias("is_target"))
               .unionByName(targets.select("currency", "rate_date", F.lit(None).cast("double").alias("per_eur"),
                                           F.lit(True).alias("is_target"))))
    # One window per currency over a table fixed by the calendar.
    before = Window.partitionBy("currency").orderBy("rate_date", "is_target").rowsBetween(Window.unboundedPreceding, 0)
    # The later neighbour is the earlier one in reverse order; a running frame
    # keeps both passes linear (an unbounded-following frame is quadratic).
    after = Window.partitionBy("currency").orderBy(F.col("rate_date").desc(), "is_target").rowsBetween(
        Window.unboundedPreceding, 0)
    known = F.when(F.col("per_eur").isNotNull(), F.struct("rate_date", "per_eur"))
    located = points.select(
        "currency", "rate_date", "is_target",
        F.last(known, ignorenulls=True).over(before).alias("prev"),
        F.last(known, ignorenulls=True).over(after).alias("next"))
    p_d, p_r = F.col("prev.rate_date"), F.col("prev.per_eur")
    n_d, n_r = F.col("next.rate_date"), F.col("next.per_eur")
    span = F.datediff(n_d, p_d)
    value = (F.when(p_d == F.col("rate_date"), p_r)
              .when(n_d == F.col("rate_date"), n_r)
              .when(p_d.isNotNull() & n_d.isNotNull(),
                    p_r + (n_r - p_r) * F.datediff(F.col("rate_date"), p_d) / span))
    return (located.filter(F.col("is_target"))
                   .select(F.col("rate_date").alias("rate_day"), "currency", value.alias("per_eur"))
                   .filter(F.col("per_eur").isNotNull())
                   .dropDuplicates(["rate_day", "currency"]))


def convert_currency_interpolated(awards: DataFrame, rates: DataFrame, year_col: str = "grant_year") -> DataFrame:
    """Add ``usd``: the amount at 1 January of the grant year, each rate
    interpolated linearly in time when that day has none.  Years outside
    1900..2100, days outside a series and unknown currencies give null;
    USD amounts are copied."""
    jan = january_rates(rates)
    cur_side = jan.select(F.col("rate_day").alias("_cd"), F.col("currency").alias("_cc"),
                          F.col("per_eur").alias("_cur_rate"))
    usd_side = jan.filter(F.col("currency") == "USD").select(F.col("rate_day").alias("_ud"),
                                                            F.col("per_eur").alias("_usd_rate"))
    year = F.col(year_col)
    keyed = (awards.withColumn("_code", currency_code())
                   .withColumn("_day", F.when(year.between(1900, 2100) & (F.col("_code") != "USD"),
                                              F.make_date(year, F.lit(1), F.lit(1)))))
    keyed = keyed.withColumn("_cur_day", F.when(F.col("_code") != "EUR", F.col("_day")))
    # One row per currency and 1 January inside its series: at most the
    # currencies times the years the whole table spans.
    span = rates.agg(F.count_distinct("currency").alias("c"),
                     (F.year(F.max("rate_date")) - F.year(F.min("rate_date")) + 1).alias("y")).first()
    bound = (span["c"] or 0) * (span["y"] or 0)
    joined = join_dimension(keyed, cur_side, (F.col("_cur_day") == F.col("_cd")) & (F.col("_code") == F.col("_cc")),
                            row_bound=bound)
    joined = join_dimension(joined, usd_side, F.col("_day") == F.col("_ud"), row_bound=bound)
    cur_rate = F.when(F.col("_code") == "EUR", F.lit(1.0)).otherwise(F.col("_cur_rate"))
    amount = F.col("award_amount")
    usd = (F.when(F.col("_code") == "USD", amount)
            .when(F.col("_day").isNotNull(), amount / cur_rate * F.col("_usd_rate")))
    return joined.withColumn("usd", usd).drop("_code", "_day", "_cur_day", "_cd", "_cc", "_cur_rate", "_ud",
                                              "_usd_rate")
