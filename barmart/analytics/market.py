"""Cross-sectional analytics: daily market summaries, sector aggregates, momentum and event studies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    get,
    lit,
    ln,
    max_by,
    month,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    year,
    zip_with,
)

from barmart.functions.arrays import array_sum
from barmart.functions.measures import (
    daily_return,
    month_start,
    coalesce_unknown,
    rounded_daily_return,
)
from barmart.functions.rounding import round_half_away
from barmart.functions.windows import global_expanding_window, lag_by_ticker
from barmart.operators.bars import with_returns
from barmart.operators.joins import lookup_join
from barmart.operators.ranking import exact_median, with_group_position, top_per_key
from barmart.operators.series import pack_series
from barmart.schemas import BAR_KEY, MARKET_INDEX
from barmart.scratch import materialize

# Bin edges, in percent, for comparing return distributions.
DRIFT_BIN_EDGES = (-5, -2, -1, 0, 1, 2, 5)


def top_movers(
    bars: DataFrame, top_n: int = 10, index: str = MARKET_INDEX
) -> DataFrame:
    """Rank each day's ``top_n`` biggest ``gainers``, biggest ``losers`` and most ``active`` tickers."""
    returns = bars.filter((col("open") > 0) & (col("ticker") != index)).select(
        *BAR_KEY, rounded_daily_return().alias("daily_return"), "volume"
    )
    direction = when(col("daily_return") > 0, "gainers").when(
        col("daily_return") < 0, "losers"
    )
    candidates = returns.withColumn("board", explode(array(direction, lit("active"))))
    rank_metric = when(col("board") == "active", col("volume")).otherwise(
        F.abs("daily_return")
    )
    candidates = candidates.filter(col("board").isNotNull()).withColumn(
        "size", rank_metric
    )
    ranked = top_per_key(candidates, ("date", "board"), [desc("size"), "ticker"], top_n)
    return ranked.select("date", "board", "place", "ticker", "daily_return", "volume")


def market_breadth(bars: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """Compute daily advancer, decliner and unchanged counts, up and down volume, and the advance-decline line."""
    changes = bars.filter(col("ticker") != index).withColumn(
        "change", col("close") - lag_by_ticker("close")
    )
    is_advancer = col("change") > 0
    is_decliner = col("change") < 0
    daily_breadth = (
        changes.filter(col("change").isNotNull())
        .groupBy("date")
        .agg(
            count_if(is_advancer).alias("advancers"),
            count_if(is_decliner).alias("decliners"),
            count_if(col("change") == 0).alias("unchanged"),
            F.sum(when(is_advancer, col("volume")).otherwise(0.0)).alias("up_volume"),
            F.sum(when(is_decliner, col("volume")).otherwise(0.0)).alias("down_volume"),
        )
    )
    return daily_breadth.withColumn(
        "ad_line",
        F.sum(col("advancers") - col("decliners")).over(global_expanding_window()),
    )


def sector_rollup(
    bars: DataFrame, listings: DataFrame, index: str = MARKET_INDEX
) -> DataFrame:
    """Aggregate monthly traded value and returns at the venue-sector, venue, sector and market levels.

    Bars are pre-aggregated to one row per ticker and month. Only those rows are joined and expanded per grouping
    set, and their row count equals the distinct ticker count.
    """
    traded_value = col("close") * col("volume")
    intraday_return = when(col("open") > 0, daily_return())
    monthly = (
        bars.filter(col("ticker") != index)
        .groupBy("ticker", month_start().alias("month"))
        .agg(
            count("*").alias("bars"),
            F.sum(traded_value).alias("value"),
            count(intraday_return).alias("moves"),
            F.sum(intraday_return).alias("move_total"),
            F.sum(intraday_return * traded_value).alias("weighted_total"),
            F.sum(when(intraday_return.isNotNull(), traded_value)).alias("weight"),
        )
    )
    dimensions = ("venue", "sector")
    enriched = monthly.join(listings.select("ticker", *dimensions), "ticker", "left")
    enriched = enriched.withColumns(
        {name: coalesce_unknown(name) for name in dimensions}
    )
    grouping_sets = [
        ("month", *dimensions),
        ("month", "venue"),
        ("month", "sector"),
        ("month",),
    ]
    totals = enriched.groupingSets(grouping_sets, "month", *dimensions).agg(
        count("*").alias("tickers"),
        F.sum("bars").alias("bar_count"),
        F.sum("value").alias("traded_value"),
        try_divide(F.sum("move_total"), F.sum("moves")).alias("avg_return"),
        try_divide(F.sum("weighted_total"), F.sum("weight")).alias("weighted_return"),
    )
    level_name = concat_ws(
        "_", *[when(col(name).isNotNull(), name) for name in dimensions]
    )
    return totals.select(
        "month",
        when(level_name == "", "market").otherwise(level_name).alias("level"),
        *[coalesce(name, lit("all")).alias(name) for name in dimensions],
        *totals.drop("month", *dimensions).columns,
    )


def distribution_drift(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each sector's intraday returns."""
    bin_no = sum((col("move") >= edge).cast("int") for edge in DRIFT_BIN_EDGES)
    bin_cols = [f"bin_{i}" for i in range(len(DRIFT_BIN_EDGES) + 1)]
    binned = (
        bars.filter(col("open") != 0)
        .withColumn("move", rounded_daily_return())
        .withColumn("bin_no", bin_no)
    )
    ticker_histograms = binned.groupBy("ticker", month_start().alias("month")).agg(
        count("*").alias("observations"),
        *[count_if(col("bin_no") == i).alias(name) for i, name in enumerate(bin_cols)],
    )
    # Laplace (add-one) smoothing keeps the logarithms finite.
    proportions = [
        (F.sum(name) + 1) / (F.sum("observations") + len(bin_cols)) for name in bin_cols
    ]
    monthly = (
        ticker_histograms.join(listings.select("ticker", "sector"), "ticker", "left")
        .groupBy(coalesce_unknown("sector").alias("sector"), "month")
        .agg(
            F.sum("observations").alias("observations"),
            array(*proportions).alias("shares"),
        )
    )
    sector_window = Window.partitionBy("sector").orderBy("month")
    monthly = monthly.withColumn(
        "before", F.lag(struct("month", "shares")).over(sector_window)
    )
    psi_terms = zip_with(
        "shares", "before.shares", lambda curr, prev: (curr - prev) * ln(curr / prev)
    )
    psi = when(add_months("before.month", 1) == col("month"), array_sum(psi_terms))
    return monthly.select("sector", "month", "observations", psi.alias("psi"))


def momentum_quintiles(bars: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """Compute monthly returns per momentum quintile, ranking tickers by their return from seven to two months ago."""
    monthly_closes = (
        bars.filter(col("ticker") != index)
        .groupBy("ticker", month_start().alias("month"))
        .agg(max_by("close", "date").alias("close"))
        .withColumn("month_no", year("month") * 12 + month("month"))
    )
    month_window = Window.partitionBy("ticker").orderBy("month_no")
    lagged_close = {
        lag: F.max("close").over(month_window.rangeBetween(-lag, -lag))
        for lag in (1, 2, 7)
    }
    signals = monthly_closes.select(
        "month",
        "ticker",
        (lagged_close[2] / lagged_close[7] - 1).alias("signal"),
        (col("close") / lagged_close[1] - 1).alias("outcome"),
    )
    signals = signals.dropna().withColumn(
        "rounded_signal", round_half_away(col("signal"), 10)
    )
    ranked = with_group_position(signals, ["month"], ["rounded_signal", "ticker"])
    quintile = (floor(5 * (col("position") - 1) / col("group_size")) + 1).cast("int")
    return ranked.groupBy("month", quintile.alias("quintile")).agg(
        count("*").alias("tickers"),
        avg("signal").alias("avg_signal"),
        avg("outcome").alias("avg_return"),
    )


def dividend_event_study(
    bars: DataFrame,
    corporate_actions: DataFrame,
    max_offset: int = 5,
    max_delay_days: int = 7,
    index: str = MARKET_INDEX,
) -> DataFrame:
    """Compute the mean and exact median excess return over ``index`` within ``max_offset`` bars of ex-dividend dates.

    Offset 0 is the ticker's first bar on or up to ``max_delay_days`` after the ex-date.
    """
    market_returns = with_returns(bars.filter(col("ticker") == index)).select(
        "date", col("simple_return").alias("market")
    )
    joined = lookup_join(
        with_returns(bars), materialize(market_returns), "date", "left"
    )
    series = pack_series(
        joined.withColumn("excesses", col("simple_return") - col("market")), "excesses"
    )
    dividends = corporate_actions.filter(
        (col("action_type") == "dividend") & (col("amount") > 0)
    )
    ex_dates = dividends.groupBy("ticker").agg(collect_set("ex_date").alias("ex_dates"))

    def find_event_index(ex_date: Column) -> Column:
        positions = [
            array_position("date", date_add(ex_date, delay))
            for delay in range(max_delay_days + 1)
        ]
        return get(array_remove(array(*positions), 0), 0).cast("int") - 1

    def get_event_window(event_index: Column) -> Column:
        return transform(
            sequence(event_index - max_offset, event_index + max_offset),
            lambda i: get("excesses", i),
        )

    event_windows = transform(transform("ex_dates", find_event_index), get_event_window)
    observations = materialize(
        series.join(ex_dates, "ticker")
        .select(explode(event_windows).alias("window"))
        .select(posexplode("window").alias("step", "excess"))
        .filter(col("excess").isNotNull())
    )
    return (
        with_group_position(observations, ["step"], ["excess"])
        .groupBy((col("step") - max_offset).alias("bar_offset"))
        .agg(
            count("*").alias("observations"),
            avg("excess").alias("mean_excess"),
            exact_median("excess").alias("median_excess"),
        )
    )
