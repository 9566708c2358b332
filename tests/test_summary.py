"""The twelve summary measures on hand-checked trades, exact merging of
partials, and the exact time mean at sizes where a 64-bit sum overflows."""

import random

from pyspark.sql import functions as F

from tickstream.functions import measures as M
from tickstream.operators import summary as S

# Two micro-batches of invented trades: row 3 is out of order, row 5 arrives
# a batch late, row 6 has zero volume and a space in its symbol.
GOLDEN = [
    (10.0, "AAA", 1700000000100, 2.0, 0, 0),
    (0.5, "X:BBB", 1700000000200, 100.0, 1, 0),
    (14.0, "AAA", 1700000000900, 4.0, 2, 0),
    (12.0, "AAA", 1700000000502, 6.0, 3, 0),
    (20.0, "AAA", 1700000001100, 8.0, 4, 1),
    (1.5, "X:BBB", 1700000000801, 300.0, 5, 1),
    (1.25, "C D:1", 1700000001500, 0.0, 6, 1),
]
DDL = "price double, symbol string, ts_ms long, volume double, seq long, batch long"


def test_golden_summary(spark):
    trades = spark.createDataFrame(GOLDEN, DDL)
    got = {r.symbol: r.asDict() for r in S.symbol_summary(trades).collect()}
    aaa = got["AAA"]
    assert aaa["n_trades"] == 4
    assert (aaa["volume_total"], aaa["volume_min"], aaa["volume_max"], aaa["volume_avg"]) == (20.0, 2.0, 8.0, 5.0)
    assert (aaa["price_total"], aaa["price_min"], aaa["price_max"], aaa["price_avg"]) == (308.0, 10.0, 20.0, 14.0)
    assert (aaa["ts_first"], aaa["ts_last"], aaa["ts_avg"]) == (1700000000100, 1700000001100, 1700000000650)
    bbb = got["X:BBB"]
    assert (bbb["n_trades"], bbb["price_total"], bbb["price_avg"], bbb["ts_avg"]) == (2, 500.0, 1.0, 1700000000500)
    cd = got["C D:1"]
    assert (cd["volume_avg"], cd["price_total"], cd["ts_avg"]) == (0.0, 0.0, 1700000001500)


def test_split_merge_equals_direct(spark):
    rng = random.Random(7)
    rows = [
        (round(rng.uniform(-5, 50), 2), rng.choice(["A", "B", "c", "C"]), rng.randint(-10_000, 10_000_000), float(rng.randint(-3, 9)), i, rng.randint(0, 5))
        for i in range(400)
    ]
    trades = spark.createDataFrame(rows, DDL)
    direct = {r.symbol: r for r in M.summarize(trades, ["symbol"]).collect()}
    partials = M.partial_summary(trades, ["symbol", "batch"])
    merged = M.finish_summary(M.merge_summaries(partials, ["symbol"]), ["symbol"])
    for r in merged.collect():
        d = direct[r.symbol]
        assert (r.n_trades, r.ts_first, r.ts_last, r.ts_avg) == (d.n_trades, d.ts_first, d.ts_last, d.ts_avg)
        assert (r.volume_min, r.volume_max, r.price_min, r.price_max) == (d.volume_min, d.volume_max, d.price_min, d.price_max)
        for c in ("volume_total", "price_total", "volume_avg", "price_avg"):
            assert abs(r[c] - d[c]) <= 1e-9 * max(1.0, abs(d[c]))


def test_negative_time_mean_is_floored(spark):
    trades = spark.createDataFrame([(1.0, "N", -3, 1.0, 0, 0), (1.0, "N", -4, 1.0, 1, 0)], DDL)
    assert M.summarize(trades, ["symbol"]).first().ts_avg == -4


def test_time_mean_does_not_overflow(spark):
    trades = (
        spark.range(6_000_000)
        .select(
            F.lit(1.0).alias("price"),
            F.lit("S").alias("symbol"),
            (F.lit(1_700_000_000_000) + F.col("id")).alias("ts_ms"),
            F.lit(1.0).alias("volume"),
        )
    )
    row = M.summarize(trades, ["symbol"]).first()
    assert row.n_trades == 6_000_000
    assert row.ts_avg == 1700002999999


def test_documents_nest_and_flatten(spark):
    trades = spark.createDataFrame(GOLDEN, DDL)
    summary = S.symbol_summary(trades)
    docs = M.nest_document(summary, ["symbol"], F.lit(123))
    assert docs.schema["volume"].dataType.simpleString() == "struct<total:double,min:double,max:double,avg:double>"
    assert docs.schema["timestamp"].dataType.simpleString() == "struct<last:bigint,first:bigint,avg:bigint>"
    back = M.flatten_document(docs).select("symbol", *M.SUMMARY_COLUMNS)
    assert sorted(back.collect()) == sorted(summary.select("symbol", *M.SUMMARY_COLUMNS).collect())


def test_arrival_order_stats(spark):
    rows = [(p, s, t, v, seq, b) for (p, s, t, v, seq, b) in GOLDEN]
    trades = spark.createDataFrame(rows, DDL).select(
        "*",
        (F.col("seq") * 1000).alias("arrival_ms"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
    )
    got = {r.symbol: r for r in S.arrival_order_stats(trades).collect()}
    assert got["AAA"].ts_last_arrived == 1700000001100
    assert got["AAA"].first_volume_over_n == 0.5
    assert got["X:BBB"].ts_last_arrived == 1700000000801


def test_groupings_add_up(spark, sf001):
    """Grouping by key, or by day, neither drops nor repeats a trade."""
    from tickstream.plans import archive_jobs, summary_jobs

    def total(df):
        return df.groupBy().sum("n_trades").first()[0]

    assert total(summary_jobs.symbol_summary_by_key(spark, sf001)) == total(summary_jobs.symbol_summary(spark, sf001))
    assert total(archive_jobs.archive_symbol_daily(spark, sf001)) == total(archive_jobs.archive_symbol_summary(spark, sf001))
