"""Research tables over daily equity bars: labels, splits, scaled features, regimes,
factor exposures, risk statistics and the feature table for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import running, safe_div, series_window
from tidemark.operators import indicators, metrics, signals
from tidemark.operators.joins import append_later_rows, asof_join
from tidemark.operators.recurrences import with_recurrences
from tidemark.session import scratch_path
from tidemark.sources.daily_bars import BAR_COLUMNS, load_daily_bars
from tidemark.sources.tables import read_table

FEATURE_COLUMNS = ["close", "ret", "log_ret", "ret_std20", "rsi", "macd_line", "atr", "adx", "upper", "lower",
                   "obv", "mfi"]


def next_bar_label_rows(bars: DataFrame) -> DataFrame:
    """next_ret = next close / close - 1 and label = next_ret > 0, for bars that have a next bar."""
    w = series_window(["symbol"])
    nxt = F.lead("close", 1).over(w)
    out = bars.withColumn("next_ret", nxt / F.col("close") - 1)
    return (out.filter(F.col("next_ret").isNotNull())
               .withColumn("label", F.when(F.col("next_ret") > 0, 1).otherwise(0).cast("int")))


def next_bar_labels(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar return and up/down label for every bar that has a next bar."""
    return next_bar_label_rows(load_daily_bars(spark, root)).select("symbol", "ts", "next_ret", "label")


def split_roles(labelled: DataFrame, folds: int = 5, train_share: float = 0.8) -> DataFrame:
    """(symbol, ts, scheme, role): chronological split and expanding time folds.

    chrono: the first floor(0.8 n) rows train, the rest test.  fold i of 5:
    with t = floor(n / 6), rows (n - (5 - i) t, n - (4 - i) t] test and all
    earlier rows train.  Rows outside a fold get no role in it.
    """
    whole = Window.partitionBy("symbol")
    w = series_window(["symbol"])
    base = (labelled.withColumn("_rn", F.row_number().over(w))
                    .withColumn("_n", F.count(F.lit(1)).over(whole)))
    n, rn = F.col("_n"), F.col("_rn")
    t = F.floor(n / (folds + 1))
    roles = [F.struct(F.lit("chrono").alias("scheme"),
                      F.when(rn <= F.floor(n * train_share), "train").otherwise("test").alias("role"))]
    for i in range(folds):
        lo = n - (folds - i) * t
        hi = n - (folds - 1 - i) * t
        role = F.when((rn > lo) & (rn <= hi), "test").when(rn <= lo, "train")
        roles.append(F.struct(F.lit(f"fold{i}").alias("scheme"), role.alias("role")))
    out = base.withColumn("_r", F.explode(F.array(*roles)))
    return (out.filter(F.col("_r.role").isNotNull())
               .select(*[c for c in labelled.columns], F.col("_r.scheme").alias("scheme"),
                       F.col("_r.role").alias("role")))


def time_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train/test roles: chronological 80/20 and five expanding time folds per symbol."""
    labelled = next_bar_label_rows(load_daily_bars(spark, root)).select("symbol", "ts")
    return split_roles(labelled).select("symbol", "ts", "scheme", "role")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Min-max and z-score scaling of close and volume per symbol, fitted on chrono train rows only."""
    labelled = next_bar_label_rows(load_daily_bars(spark, root))
    chrono = split_roles(labelled).filter(F.col("scheme") == "chrono")
    whole = Window.partitionBy("symbol")
    train = F.col("role") == "train"
    out = chrono
    for c in ["close", "volume"]:
        x = F.when(train, F.col(c).cast("double"))
        out = (out.withColumn(f"_{c}_min", F.min(x).over(whole))
                  .withColumn(f"_{c}_max", F.max(x).over(whole))
                  .withColumn(f"_{c}_mean", F.avg(x).over(whole))
                  .withColumn(f"_{c}_std", F.stddev_pop(x).over(whole)))
    def mm(c):
        return safe_div(F.col(c).cast("double") - F.col(f"_{c}_min"), F.col(f"_{c}_max") - F.col(f"_{c}_min"))
    def z(c):
        return safe_div(F.col(c).cast("double") - F.col(f"_{c}_mean"), F.col(f"_{c}_std"))
    return out.select("symbol", "ts", mm("close").alias("close_mm"), z("close").alias("close_z"),
                      mm("volume").alias("volume_mm"), z("volume").alias("volume_z"))


def sequence_rows(bars: DataFrame, n: int = 60, price: str = "close") -> DataFrame:
    """seq = the n closes just before each bar (oldest first), target = its close."""
    w = series_window(["symbol"])
    prior = F.collect_list(price).over(w.rowsBetween(-n, -1))
    out = bars.withColumn("seq", prior)
    return out.filter(F.size("seq") == n).withColumnRenamed(price, "target")


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """60-bar look-back sequences of prior closes with the bar's own close as target."""
    return sequence_rows(load_daily_bars(spark, root)).select("symbol", "ts", "seq", "target")


def with_bar_windows(bars: DataFrame, n: int = 10) -> DataFrame:
    """Add ``seq``: the n bars before each bar, or fewer, oldest first, each as [open, high, low, close, volume]."""
    values = F.array(*[F.col(c).cast("double") for c in ["open", "high", "low", "close", "volume"]])
    return bars.withColumn("seq", F.collect_list(values).over(series_window(["symbol"]).rowsBetween(-n, -1)))


def direction_sequence_rows(bars: DataFrame, n: int = 10) -> DataFrame:
    """Windows of the n bars before each labelled bar, with the bar's direction label and chronological role.

    The labelled bar itself is a gap: it isn't in its window, so a
    prediction can be made while that bar is still open.  Roles are dealt
    over all labelled bars, then those with a shorter history are left out.
    """
    return split_roles(next_bar_label_rows(with_bar_windows(bars, n)), folds=0).filter(F.size("seq") == n)


def direction_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training set of the direction sequence model, written by role: ten-bar windows, a gap bar, its label."""
    from tidemark.sources.sinks import publish
    rows = direction_sequence_rows(load_daily_bars(spark, root)).select("symbol", "ts", "seq", "label", "role")
    return publish(spark, rows, "direction_sequences", partition_by=["role"])


def feature_rows(bars: DataFrame) -> DataFrame:
    """All regime-preset indicators on the full history (before any row is dropped)."""
    out = indicators.with_returns(bars)
    out = indicators.with_rolling_volatility(out)
    out = indicators.with_bollinger(out)
    out = indicators.with_volume_indicators(out)
    return with_recurrences(out)


PRESETS = {
    "basic": ["close", "sma20", "sma50", "rsi_simple", "macd_hist", "price_std20", "ret"],
    "technical": ["close", "sma20", "sma50", "rsi", "macd_line", "atr", "upper", "lower", "obv", "adx", "ret"],
    "multi_asset": ["close", "sma20", "sma50", "rsi", "macd_line", "atr", "upper", "lower", "obv", "adx", "ret",
                    "price_to_sma50", "momentum10"],
    "regime": FEATURE_COLUMNS,
}


def preset_features(bars: DataFrame, preset: str = "regime") -> DataFrame:
    """A named indicator preset per bar, computed on the full history, then only complete rows kept.

    Presets: basic (SMA 20/50, simple RSI, MACD histogram, price deviation,
    return), technical (SMA 20/50, Wilder RSI, MACD line, ATR, Bollinger
    bands, OBV, ADX, return), multi_asset (technical plus price-to-SMA50 and
    10-bar momentum) and regime (the model-training set).
    """
    cols = PRESETS[preset]
    out = feature_rows(bars)
    out = indicators.with_trend_features(out)
    out = out.withColumn("rsi_simple", indicators.rsi_simple("close", 14, series_window(["symbol"])))
    return out.select("symbol", "ts", *cols).dropna(subset=cols)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The regime feature preset per bar, keeping only rows where every feature is defined."""
    from tidemark.sources.sinks import publish
    feats = feature_rows(load_daily_bars(spark, root)).select("symbol", "ts", *FEATURE_COLUMNS)
    return publish(spark, feats.dropna(subset=FEATURE_COLUMNS), "feature_table")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Persist the feature table for model training, partitioned by symbol; reruns replace it."""
    features.write.mode("overwrite").partitionBy("symbol").parquet(path)


def regime_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend regime (SMA50 above SMA200) and strong-trend flag (ADX above 25) per bar."""
    bars = with_recurrences(load_daily_bars(spark, root))
    out = indicators.with_trend_features(bars)
    return out.select("symbol", "ts",
                      F.when(F.col("sma50") > F.col("sma200"), 1).otherwise(0).cast("int").alias("trend_regime"),
                      F.coalesce(F.col("adx") > 25, F.lit(False)).alias("strong_trend"))


def regime_score_rows(bars: DataFrame) -> DataFrame:
    out = feature_rows(bars)
    out = indicators.with_regime_band(out)
    basic, confirmed = signals.regime_scores(F.col("regime"), F.col("rsi"), F.col("macd_line"), F.col("adx"),
                                             F.col("mfi"), F.col("squeeze_rank"))
    return out.withColumn("score_basic", basic).withColumn("score_confirmed", confirmed)


def regime_score(spark: SparkSession, root: str) -> DataFrame:
    """Plain and confirmed regime scores per bar from RSI, MACD, ADX, MFI and squeeze rank."""
    return regime_score_rows(load_daily_bars(spark, root)).select(
        "symbol", "ts", "regime", "score_basic", "score_confirmed")


def strategy_performance(spark: SparkSession, root: str, periods: int = 252) -> DataFrame:
    """Returns of the 20/50 trend position and their total return, Sharpe, Sortino, drawdown, Calmar."""
    bars = indicators.with_returns(load_daily_bars(spark, root))
    pos = signals.ma_trend_signal(bars, name="position")
    w = series_window(["symbol"])
    s = pos.withColumn("s", F.lag("position", 1).over(w) * F.col("ret")).filter(F.col("s").isNotNull())
    curve = s.withColumn("equity", F.product(1 + F.col("s")).over(running(w)))
    stats = metrics.curve_stats(curve, ["symbol"], "s", "equity", periods=periods, rf=0.0)
    # total return of a strategy curve is measured from 1, not from its first point.
    totals = curve.groupBy("symbol").agg((F.max_by("equity", "ts") - 1).alias("_total"),
                                         F.count("s").alias("_n"))
    annual = F.pow(1 + F.col("_total"), F.lit(float(periods)) / F.col("_n")) - 1
    return (stats.join(totals, "symbol")
                 .select("symbol", F.col("_total").alias("total_return"), "sharpe", "sortino", "max_drawdown",
                         safe_div(annual, F.abs(F.col("max_drawdown"))).alias("calmar")))


def var_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Historical 95% VaR (5th percentile, signed) and expected shortfall of daily returns per symbol."""
    rets = indicators.with_returns(load_daily_bars(spark, root))
    return metrics.historical_var(rets, ["symbol"]).select("symbol", "n", "var", "es")


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Annualised sample covariance and correlation for every pair a <= b over common dates."""
    rets = indicators.with_returns(load_daily_bars(spark, root))
    pairs = metrics.pairwise_moments(rets.select("symbol", "ts", "ret"))
    mu = metrics.annual_means(rets).withColumnRenamed("symbol", "a").withColumnRenamed("mu", "mu_a")
    return pairs.join(mu, "a", "left").select("a", "b", "n_obs", "cov", "corr", "mu_a")


def align_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's return on every trading date of any symbol; gaps stay NULL.

    The output is the dates x symbols grid itself: each distinct trading date
    is expanded to the instrument universe (one row holding a list the size of
    the universe) and the returns are left-joined onto that grid.
    """
    rets = indicators.with_returns(load_daily_bars(spark, root)).select("symbol", "ts", "ret")
    universe = rets.agg(F.collect_set("symbol").alias("symbols"))
    dates = rets.select("ts").distinct()
    grid = dates.join(universe, how="inner", on=F.lit(True)).select("ts", F.explode("symbols").alias("symbol"))
    return grid.join(rets, ["ts", "symbol"], "left").select("ts", "symbol", "ret")


def liquidity_impact(spark: SparkSession, root: str) -> DataFrame:
    """Market impact 0.1 x vol x sqrt(quantity / adv) per trade, and the impact-adjusted quantity; both NULL at an adv of 0."""
    rets = indicators.with_returns(load_daily_bars(spark, root))
    profile = rets.groupBy("symbol").agg(F.avg("volume").alias("adv"), F.stddev_samp("ret").alias("vol"))
    profile = profile.filter(F.col("adv").isNotNull() & F.col("vol").isNotNull())
    trades = read_table(spark, root, "trades").select("trade_id", "symbol", "quantity")
    impact = 0.1 * F.col("vol") * F.sqrt(safe_div(F.col("quantity"), F.col("adv")))
    return (trades.join(profile, "symbol")
                  .select("trade_id", "symbol", "adv", "vol", impact.alias("impact"),
                          (F.col("quantity") * (1 - impact)).alias("adjusted_quantity")))


def clean_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fundamentals").dropDuplicates(["symbol", "as_of"])


FUNDAMENTAL_MEASURES = ["trailing_pe", "price_to_book", "dividend_yield", "book_value", "debt_to_equity"]


def with_fundamentals(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Attach the latest snapshot with as_of <= ts; all measures come from that one row."""
    joined = asof_join(bars, fundamentals, ["symbol"], "ts", "as_of", ["as_of", *FUNDAMENTAL_MEASURES])
    return joined.drop("as_of_matched")


def fundamentals_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each daily bar with the latest fundamentals snapshot known on its date, never a later one."""
    bars = load_daily_bars(spark, root).select("symbol", "ts", "close")
    out = with_fundamentals(bars, clean_fundamentals(spark, root))
    return out.select("symbol", "ts", "close", "as_of", *FUNDAMENTAL_MEASURES)


def factor_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Size, value, momentum, volatility and beta exposures per bar, with point-in-time fundamentals."""
    bars = indicators.with_returns(load_daily_bars(spark, root))
    bars = indicators.with_rolling_volatility(bars)
    bars = indicators.with_rolling_beta(bars)
    w = series_window(["symbol"])
    dollar = F.col("close") * F.col("volume")
    bars = (bars.withColumn("size", F.when(F.col("volume") > 0, F.log(dollar)))
                .withColumn("momentum", (F.col("close") / F.lag("close", 252).over(w) - 1)
                            - (F.col("close") / F.lag("close", 20).over(w) - 1)))
    out = with_fundamentals(bars, clean_fundamentals(spark, root))
    value = F.when(F.col("volume") > 0, F.col("book_value") / dollar)
    return out.select("symbol", "ts", "size", value.alias("value"), "momentum",
                      F.col("ret_std20").alias("volatility"), "beta")


FACTORS = ["size", "value", "momentum", "volatility", "beta"]


def factor_scores(exposures: DataFrame, labels: DataFrame) -> DataFrame:
    """How well each factor's order of the symbols foretells the order of their next returns.

    exposures: (symbol, ts, a column per factor); labels: (symbol, ts, next_ret).  Per factor and date, over the symbols
    with finite values: the correlation of both ranks, and the mean next return of the top third less that of the
    bottom third.  Dates with fewer than three symbols, or with one value for all of them, don't count.
    """
    finite = lambda c: F.abs(c) < float("inf")  # NULL and NaN are not: NaN is larger than any number
    long = (exposures.join(labels.select("symbol", "ts", "next_ret"), ["symbol", "ts"])
                     .select("symbol", "ts", "next_ret", F.explode(F.array(*[
                         F.struct(F.lit(f).alias("factor"), F.col(f).alias("x")) for f in FACTORS])).alias("e"))
                     .select("symbol", "ts", "next_ret", "e.*").filter(finite("x") & finite("next_ret")))
    day = Window.partitionBy("factor", "ts")

    def mean_rank(c: str):
        return F.rank().over(day.orderBy(c)) + (F.count(F.lit(1)).over(Window.partitionBy("factor", "ts", c)) - 1) / 2

    # Dates with a single value go before the correlation, which would divide by 0 there.
    varied = [F.min(c).over(day) < F.max(c).over(day) for c in ("x", "next_ret")]
    ranked = long.select("factor", "ts", "next_ret", mean_rank("x").alias("rx"), mean_rank("next_ret").alias("ry"),
                         F.row_number().over(day.orderBy("x", "symbol")).alias("place"), F.count(F.lit(1)).over(day).alias("n"),
                         (varied[0] & varied[1]).alias("varied"))
    third = F.floor(F.col("n") / 3)
    spread = (F.avg(F.when(F.col("place") > F.col("n") - third, F.col("next_ret")))
              - F.avg(F.when(F.col("place") <= third, F.col("next_ret"))))
    days = ranked.filter("n >= 3 and varied").groupBy("factor", "ts").agg(F.corr("rx", "ry").alias("ic"), spread.alias("spread"))
    stats = days.groupBy("factor").agg(F.count(F.lit(1)).alias("days"), F.avg("ic").alias("mean_ic"),
                                       F.stddev_samp("ic").alias("sd"), F.avg("spread").alias("mean_spread"))
    every = exposures.sparkSession.createDataFrame([(f,) for f in FACTORS], "factor string")
    return every.join(stats, "factor", "left").select(
        "factor", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "mean_ic",
        safe_div(F.col("mean_ic"), F.col("sd") / F.sqrt("days")).alias("t_stat"), "mean_spread")


def factor_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Whether size, value, momentum, volatility and beta foretell the next day's returns across equities."""
    return factor_scores(factor_exposures(spark, root), next_bar_labels(spark, root))


def append_new_bars(spark: SparkSession, root: str, split: str = "2023-07-01",
                    batch_start: str = "2023-06-15") -> DataFrame:
    """Merge an overlapping batch into stored bar history, adding only bars later than each symbol's last.

    The stored table lives under the session's checkpoint folder.  The batch
    is merged twice to show that a repeated merge is a no-op.
    """
    clean = load_daily_bars(spark, root).select(*BAR_COLUMNS)
    history = clean.filter(F.col("ts") < split)
    batch = clean.filter(F.col("ts") >= batch_start)
    store = scratch_path(spark, "bar-store")
    history.write.mode("overwrite").parquet(store)
    for _ in range(2):
        stored = spark.read.parquet(store)
        append_later_rows(stored, batch, ["symbol"]).select(*BAR_COLUMNS).write.mode("append").parquet(store)
    return spark.read.parquet(store).select(*BAR_COLUMNS)


def alt_data_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean pixel value of satellite images and mean daily growth of card spend per equity.

    Repeated spend rows count once; days without an amount are left out, so
    growth then spans to the last known day.
    """
    spend = (read_table(spark, root, "card_spend").dropDuplicates(["symbol", "spend_date"]).dropna(subset=["amount"])
             .select("symbol", F.col("spend_date").alias("ts"), F.col("amount").alias("spend")))
    return metrics.alternative_data_features(read_table(spark, root, "satellite_images"), spend)
