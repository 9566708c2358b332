"""Encoded records decode back to the same trades, and symbol variants
match a direct Python normalization."""

import unicodedata

from pyspark.sql import functions as F

from tickstream.functions.decode import with_trade_decoded
from tickstream.operators import archive as AR
from tickstream.operators import records as R
from tickstream.plans import quality_jobs, record_jobs
from tickstream.sources import tables as T

KEY = ["topic", "partition", "offset"]


def test_trade_encode_round_trip(spark, sf001):
    encoded = record_jobs.trade_encode(spark, sf001)
    back = with_trade_decoded(encoded, value_col="out_value").select(
        *KEY, "out_key", "price", "symbol", "ts_ms", "volume", "reason"
    )
    original = R.valid_trades(T.trade_records(spark, sf001)).select(*KEY, "price", "symbol", "ts_ms", "volume")
    assert back.where(F.col("reason").isNotNull()).count() == 0
    assert back.where(F.col("out_key") != F.col("symbol")).count() == 0
    assert back.count() == original.count()
    cols = [*KEY, "price", "symbol", "ts_ms", "volume"]
    assert back.select(*cols).exceptAll(original.select(*cols)).count() == 0
    assert encoded.where(~F.col("out_value").startswith('{"p":')).count() == 0


def test_symbol_variants_brute_force(spark, sf001):
    got = {r.norm: (r.variants, r.n_trades) for r in quality_jobs.symbol_variants(spark, sf001).collect()}
    topic = R.valid_trades(T.trade_records(spark, sf001)).select("symbol")
    archive = AR.archive_trades(T.archive_lines(spark, sf001)).select("symbol")
    counts = {}
    for r in topic.unionByName(archive).groupBy("symbol").count().collect():
        counts[r.symbol] = r["count"]
    groups = {}
    for sym, n in counts.items():
        norm = unicodedata.normalize("NFKC", sym).strip().upper()
        names, total = groups.get(norm, ([], 0))
        groups[norm] = (names + [sym], total + n)
    want = {
        k: (sorted(v, key=lambda s: s.encode("utf-8")), n) for k, (v, n) in groups.items() if len(v) >= 2
    }
    assert got == want
