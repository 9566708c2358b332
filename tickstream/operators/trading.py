"""What traders read from the tape: order flow, market indices and how a trading
rule would have done.

Trades are reduced to minutes first. Only that step sorts raw trades, within one
symbol's minute; all that runs on over a symbol's history works on its minutes,
whose number depends on the period and not on how often the symbol trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import MS_PER_MINUTE, floor_ms
from tickstream.operators.analytics import ohlcv_1m, trade_order
from tickstream.operators.parallel import materialize

BUY, SELL = 1, -1


def _turn(price, before):
    """The side that a price change shows, null where there is none."""
    return F.when(price > before, F.lit(BUY)).when(price < before, F.lit(SELL))


def order_flow(trades: DataFrame) -> DataFrame:
    """Buyer- and seller-driven trades and volume per symbol and minute, by the
    tick rule: a trade above the symbol's previous price is a buy, one below it a
    sell, and one at the same price goes with the trade before it. Trades before
    the first price change are open, and so are those priced 0 or less, which are
    passed over in comparing.

    The trades that open a minute at one price all have the same side. It follows
    from the minutes before, so it is settled last, for all of them at once.
    """
    minute = Window.partitionBy("symbol", "minute_start")
    in_order = minute.orderBy("ts_ms", "arrival_ms", "topic", "partition", "offset")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    priced = F.when(F.col("price") > 0.0, F.col("price"))
    before = F.last("priced", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (
        trades.withColumn("minute_start", floor_ms("ts_ms", MS_PER_MINUTE))
        .withColumn("priced", priced)
        .withColumn("turn", _turn(F.col("priced"), before))
        .withColumn("side", F.last("turn", ignorenulls=True).over(so_far))
        .withColumn("first_price", F.first("priced", ignorenulls=True).over(whole))
        .withColumn("last_price", F.last("priced", ignorenulls=True).over(whole))
        .withColumn("last_turn", F.last("turn", ignorenulls=True).over(whole))
    )
    kind = F.when(F.col("priced").isNull(), "open").when(F.col("side") == BUY, "buy").when(F.col("side") == SELL, "sell")
    marked = marked.withColumn("kind", F.coalesce(kind, F.lit("leading")))
    sums = []
    for name in ("buy", "sell", "open", "leading"):
        mine = F.col("kind") == name
        sums.append(F.count(F.when(mine, 1)).alias(f"n_{name}"))
        sums.append(F.coalesce(F.sum(F.when(mine, F.col("volume"))), F.lit(0.0)).alias(f"{name}_volume"))
    carried = [F.max(c).alias(c) for c in ("first_price", "last_price", "last_turn")]
    minutes = marked.groupBy("symbol", "minute_start").agg(*sums, *carried)

    earlier = Window.partitionBy("symbol").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn(
        "opening_turn", _turn(F.col("first_price"), F.last("last_price", ignorenulls=True).over(earlier))
    )
    known = F.last(F.coalesce("last_turn", "opening_turn"), ignorenulls=True).over(earlier)
    minutes = minutes.withColumn("leading", F.coalesce(F.col("opening_turn"), known, F.lit(0)))

    def with_leading(own: str, leading: str, side: int):
        return (F.col(own) + F.when(F.col("leading") == side, F.col(leading)).otherwise(0)).alias(own)

    sides = {"buy": BUY, "sell": SELL, "open": 0}
    return minutes.select(
        "symbol",
        "minute_start",
        *[with_leading(f"n_{name}", "n_leading", side) for name, side in sides.items()],
        *[with_leading(f"{name}_volume", "leading_volume", side) for name, side in sides.items()],
    )


def market_index(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One price index per asset class: 100 times the mean, over the class's
    symbols, of the latest price over that at the start. It starts in the first
    minute by whose end every symbol of the class that trades at all has traded,
    and has a value for each minute in which one did. ``n_traded`` counts these.

    Prices of 0 or less don't count. A symbol listed in two classes is in both.
    """
    classes = watchlist.where("asset_class IS NOT NULL").select("symbol", "asset_class").distinct()
    listed = trades.where(F.col("price") > 0.0).join(classes.select("symbol").distinct(), "symbol", "left_semi")
    # Trades are sorted by these keys, and numbers sort faster than symbols.
    by_minute = listed.groupBy(floor_ms("ts_ms", MS_PER_MINUTE).alias("minute_start"), "symbol")
    closes = materialize(by_minute.agg(F.max_by("price", trade_order()).alias("close")).join(classes, "symbol"))
    minutes = closes.groupBy("asset_class", "minute_start").agg(F.count(F.lit(1)).alias("n_traded"))
    members = closes.groupBy("asset_class", "symbol").agg(F.min("minute_start").alias("first"))
    members = members.withColumn("start", F.max("first").over(Window.partitionBy("asset_class")))
    member = Window.partitionBy("asset_class", "symbol")
    latest = F.last("close", ignorenulls=True).over(member.orderBy("minute_start"))
    prices = (
        minutes.join(members, "asset_class")
        .join(closes, ["asset_class", "symbol", "minute_start"], "left")
        .withColumn("latest", latest)
        .withColumn("base", F.max(F.when(F.col("minute_start") == F.col("start"), F.col("latest"))).over(member))
    )
    return (
        prices.where(F.col("minute_start") >= F.col("start"))
        .groupBy("asset_class", "minute_start")
        .agg((F.avg(F.col("latest") / F.col("base")) * 100.0).alias("index_value"), F.max("n_traded").alias("n_traded"))
    )


def strategy_backtest(trades: DataFrame, watchlist: DataFrame, fast: int = 10, slow: int = 60) -> DataFrame:
    """What a moving-average rule would have earned per watchlist symbol.

    The rule looks at one-minute closes above 0. After each it holds the symbol if
    the mean of the last ``fast`` closes exceeds that of the last ``slow``, by more
    than rounding could. ``growth`` is what 1 became, ``hold_growth`` what it had
    become by holding throughout, and ``max_drawdown`` the largest fall from a
    peak, as a share of it.
    """
    listed = trades.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    closes = ohlcv_1m(listed).where(F.col("close") > 0.0).select("symbol", "minute_start", "close")
    in_order = Window.partitionBy("symbol").orderBy("minute_start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def mean(n: int):
        return F.avg("close").over(in_order.rowsBetween(1 - n, 0))

    holds = (F.row_number().over(in_order) >= slow) & (mean(fast) - mean(slow) > mean(slow) * 1e-11)
    steps = closes.withColumn("holds", holds).withColumn("held", F.lag("holds", 1, False).over(in_order))
    step = F.when(F.col("held"), F.col("close") / F.lag("close").over(in_order)).otherwise(1.0)
    values = steps.withColumn("step", step).withColumn("value", F.product("step").over(so_far))
    values = values.withColumn("fall", 1.0 - F.col("value") / F.max("value").over(so_far))
    return values.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_closes"),
        F.count(F.when(F.col("holds") & ~F.col("held"), 1)).alias("n_entries"),
        F.max_by("value", "minute_start").alias("growth"),
        (F.max_by("close", "minute_start") / F.min_by("close", "minute_start")).alias("hold_growth"),
        F.max("fall").alias("max_drawdown"),
    )
