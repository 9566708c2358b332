"""Plainly written trades decode without a JSON parser, as it would read them."""

import json

from pyspark.sql import functions as F

from tickstream.functions.decode import PLAIN_TRADE_RE, with_trade_decoded
from tickstream.operators.records import record_quarantine

DECODED = ["price", "symbol", "ts_ms", "volume", "reason"]


def test_plain_trades_decode_as_the_json_parser_reads_them(spark):
    numbers = ["0", "1.5", "0.050482081", "1e-05", "2E+3", "12345678901234567.25", "100000000000000000"]
    plain = [f'{{"p":{n},"s":"A:B C","t":1762128017847,"v":{n}}}' for n in numbers]
    others = ['{"p":-0,"s":"A","t":1,"v":1}', '{"p":01,"s":"A","t":1,"v":1}', '{"p":1,"s":"","t":1,"v":1}']
    others += ['{"p":1,"s":"A","t":1.5,"v":1}', '{"p":1,"s":"A\\u0042","t":1,"v":1}', '{"p":1,"s":"A","t":1,"v":1}}']
    df = spark.createDataFrame([(v,) for v in plain + others], "value string")
    assert {r.value for r in df.where(F.col("value").rlike(PLAIN_TRADE_RE)).collect()} == set(plain)
    spaced = df.withColumn("value", F.concat(F.lit(" "), "value"))
    short, long = (with_trade_decoded(d).select(*DECODED).collect() for d in (df, spaced))
    assert short == long
    assert [r.price for r in short[: len(plain)]] == [json.loads(v)["p"] for v in plain]


def test_plain_trades_may_have_conditions_and_letters_of_any_script(spark):
    # All trades are made up for the test.
    plain = [f'{{"p":1.5,"s":"{s}","t":17,"v":2.5{c}}}' for s in ("A:B", "MÜNZ", "株,}") for c in ("", ',"c":["1"]', ',"c":["T","\'x:,}"]')]
    others = [plain[0][:-1] + c + "}" for c in (',"c":[1]', ',"c":["1",]', ',"c":["1""2"]', ',"c":["1"],"p":3')]
    df = spark.createDataFrame([(v,) for v in plain + others], "value string")
    assert {r.value for r in df.where(F.col("value").rlike(PLAIN_TRADE_RE)).collect()} == set(plain)
    short = with_trade_decoded(df).select(*DECODED).collect()
    assert short == with_trade_decoded(df.withColumn("value", F.concat(F.lit(" "), "value"))).select(*DECODED).collect()
    assert [tuple(r) for r in short[: len(plain)]] == [(1.5, json.loads(v)["s"], 17, 2.5, None) for v in plain]


def test_checks_of_unusual_texts_stay_out_of_generated_code(spark):
    texts = spark.range(3).select(F.col("id").cast("string").alias("value"))
    plan = with_trade_decoded(texts)._jdf.queryExecution().executedPlan().toString()
    checking = [line for line in plan.splitlines() if "bad_number" in line]
    assert len(checking) == 1 and "*(" not in checking[0]


def test_quarantine_parses_only_texts_that_can_be_bad(spark):
    # All records are made up for the test.
    values = ['{"p":1,"s":"A","t":1,"v":1}', '{"p":"1","s":"A","t":1,"v":1}', "no trade", None]
    records = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value string")
    bad = record_quarantine(records.withColumn("timestamp", F.timestamp_millis(F.lit(0))))
    assert sorted((r.offset, r.raw, r.reason) for r in bad.collect()) == [(2, "no trade", "unparseable"), (3, None, "unparseable")]
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
