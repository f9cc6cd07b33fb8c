"""Per-run and historical exchange rate lookups, and currency conversion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    isnan,
    lead,
    least,
    lit,
    map_from_arrays,
    regexp_extract,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from fareloom.functions.money import round_to_cents
from fareloom.scale.lookup import join_lookup
from fareloom.scale.ordered import with_running_max
from fareloom.settings import FALLBACK_RATES, HOME_CURRENCY

# A ticker is a currency code plus this suffix; its close is the USD value of one unit.
TICKER_SUFFIX = f"{HOME_CURRENCY}=X"


def _is_valid_close(close: Column) -> Column:
    # Spark orders NaN above every number, so it must be excluded explicitly.
    return (close > 0) & ~isnan(close)


def resolve_fx_rates(
    runs: DataFrame,
    quotes: DataFrame,
    fallback_rates: Mapping[str, float] = FALLBACK_RATES,
) -> DataFrame:
    """Return one rate per run and currency, with its source: live, fallback or fixed.

    A run uses a single quote date for all currencies: the latest on or before the run date. A
    currency without a valid close on that date uses its fallback rate, not an older quote.
    """
    valid_close = when(_is_valid_close(col("close")), col("close"))
    close_columns = [
        F.max(when(col("ticker") == code + TICKER_SUFFIX, valid_close)).alias(code)
        for code in fallback_rates
    ]

    def build_sort_key(date_column: str, tiebreaker: int) -> Column:
        return (unix_date(date_column) * 2 + tiebreaker).alias("moment")

    daily_quotes = quotes.groupBy("quote_date").agg(
        struct("quote_date", *close_columns).alias("sheet")
    )
    timeline = daily_quotes.select(
        build_sort_key("quote_date", 0), "sheet"
    ).unionByName(
        runs.select(build_sort_key("run_date", 1), "run_id"), allowMissingColumns=True
    )
    runs_with_quotes = with_running_max(
        timeline, "sheet", col("sheet"), [], "moment"
    ).dropna(subset="run_id")

    def build_rate_struct(code: str, rate: Column, source: Column) -> Column:
        currency = lit(code).alias("currency")
        return struct(currency, rate.alias("rate"), source.alias("rate_source"))

    rates = [build_rate_struct(HOME_CURRENCY, lit(1.0), lit("fixed"))]
    for code, fallback_rate in fallback_rates.items():
        live_rate = col("sheet")[code]
        source = when(live_rate.isNull(), "fallback").otherwise("live")
        rates.append(
            build_rate_struct(
                code, coalesce(live_rate, lit(float(fallback_rate))), source
            )
        )
    return runs_with_quotes.select(
        "run_id", "sheet.quote_date", inline(array(*rates))
    ).select("run_id", "currency", "quote_date", "rate", "rate_source")


def convert_to_usd(
    offers: DataFrame,
    run_rates: DataFrame | None = None,
    fallback_rates: Mapping[str, float] = FALLBACK_RATES,
) -> DataFrame:
    """Add ``rate`` and ``price_usd`` to priced offers.

    ``run_rates`` comes from ``resolve_fx_rates``. Offers whose run is missing from it, or all
    offers if it is ``None``, use the fallback rates. A currency without any rate is converted at
    1.0 and flagged as ``rate_missing``.
    """
    default_rates = {**fallback_rates, HOME_CURRENCY: 1.0}
    default_rate = try_element_at(
        map_from_arrays(
            lit(list(default_rates)), lit([float(r) for r in default_rates.values()])
        ),
        col("source_currency"),
    )
    if run_rates is None:
        offers = offers.withColumn("rate", default_rate)
    else:
        lookup = run_rates.select(
            "run_id", col("currency").alias("source_currency"), "rate"
        )
        offers = join_lookup(
            offers, lookup, ["run_id", "source_currency"], row_key=["request_id"]
        )
        offers = offers.withColumn("rate", coalesce("rate", default_rate))
    return (
        offers.withColumn("rate_missing", col("rate").isNull())
        .fillna({"rate": 1.0})
        .withColumn("price_usd", col("amount") * col("rate"))
        .withColumn("price_usd", round_to_cents("price_usd"))
    )


def forward_fill_daily_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill each currency's valid closes to every ``rate_date`` up to the latest quote."""
    code = regexp_extract("ticker", rf"\A([A-Z]{{3}}){TICKER_SUFFIX}\z", 1)
    valid_closes = quotes.filter(_is_valid_close(col("close")) & (code != "")).select(
        code.alias("source_currency"), "quote_date", col("close").alias("rate")
    )
    currency_window = Window.partitionBy("source_currency").orderBy("quote_date")
    return (
        valid_closes.withColumn(
            "valid_to", date_sub(lead("quote_date").over(currency_window), 1)
        )
        .withColumn("valid_to", coalesce("valid_to", _latest_quote_date(quotes)))
        .select(
            "source_currency",
            explode(sequence("quote_date", "valid_to")).alias("rate_date"),
            "rate",
        )
    )


def with_historical_rate(fares: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the ``rate`` of ``source_currency`` as of ``fetch_date``, with no staleness limit.

    Forward-filling the quotes to one row per day turns the as-of join into an equi-join.
    """
    dated_fares = fares.withColumn(
        "rate_date", least("fetch_date", _latest_quote_date(quotes))
    )
    is_home_currency = col("source_currency") == HOME_CURRENCY
    return (
        join_lookup(
            dated_fares,
            forward_fill_daily_rates(quotes),
            ["source_currency", "rate_date"],
        )
        .withColumn("rate", when(is_home_currency, 1.0).otherwise(col("rate")))
        .drop("rate_date")
    )


def _latest_quote_date(quotes: DataFrame) -> Column:
    return quotes.agg(F.max("quote_date")).scalar()
