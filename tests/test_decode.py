"""Decoding of trade JSON, feed frames and archive lines on small made-up
inputs, including malformed ones (all rows here are invented for the test)."""

from pyspark.sql import functions as F

from tickstream.functions.decode import with_archive_decoded, with_frame_decoded, with_trade_decoded
from tickstream.functions.timecols import utc_date
from tickstream.operators import archive


def _decode(spark, values, strict=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = with_trade_decoded(df, strict=strict).orderBy("i").collect()
    return [(r.price, r.symbol, r.ts_ms, r.volume, r.reason) for r in rows]


def test_each_text_is_parsed_once_even_below_a_filter(spark):
    records = spark.range(3).select(F.concat(F.lit('{"s":"A","p":'), "id", F.lit("}")).alias("value"))
    plan = with_trade_decoded(records).where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_cast" in line]


def test_text_after_the_object_is_bad(spark):
    good = '{"p":1,"s":"A","t":1,"v":2}'
    values = [good, f" {good} ", f"{good} junk", f'{good}{{"p":1', f"{good},{good}"]
    assert [r[-1] for r in _decode(spark, values)] == [None, None, "unparseable", "unparseable", "unparseable"]
    frame = f'{{"type":"trade","data":[{good}]}}'
    frames_read = spark.createDataFrame([(0, frame), (1, frame + " x")], "i int, value string")
    decoded = with_frame_decoded(frames_read).orderBy("i").collect()
    assert [r.frame_reason for r in decoded] == [None, "unparseable_frame"]


def test_times_beyond_the_calendar_keep_their_row(spark):
    times = spark.createDataFrame([(0,), (1_762_389_618_532_000_000,)], "t long")
    assert [str(r[0]) for r in times.select(utc_date("t")).collect()] == ["1970-01-01", "None"]


def test_trade_json_rules(spark):
    values = [
        '{"p":1.5,"s":"A","t":1,"v":1.0E-5}',
        '{"s":"A","t":1}',
        '{"p":null,"s":"A","t":1,"v":2}',
        '{"p":"1.5","s":"A","t":"1","v":2}',
        '{p:1,s:"A",t:1,v:2}',
        '{"p":1,"s":"A","t":1.0,"v":2}',
        '{"p":1,"s":"A","t":1762389618532.0,"v":2}',
        '{"p":"abc","s":"A","t":1,"v":2}',
        '{"p":1,"t":1,"v":2}',
        '{"p":1,"s":"","t":1,"v":2}',
        '{"p":"NaN","s":"A","t":1,"v":2}',
        '{"p":NaN,"s":"A","t":1,"v":2}',
        '{"p":1,',
        None,
        '{"p":1,"s":"A","t":5.5,"v":2}',
        '{"p":1,"s":"\\u00d6K","t":1,"v":-2,"c":["x","y"]}',
        "[1,2]",
        '{"p":"n/a","s":"A","t":1,"v":"NaN"}',
    ]
    got = _decode(spark, values)
    assert got[0] == (1.5, "A", 1, 1.0e-5, None)
    assert got[1] == (0.0, "A", 1, 0.0, None)
    assert got[2] == (0.0, "A", 1, 2.0, None)
    assert got[3] == (1.5, "A", 1, 2.0, None)
    assert got[4] == (1.0, "A", 1, 2.0, None)
    assert got[5] == (1.0, "A", 1, 2.0, None)
    assert got[6] == (1.0, "A", 1762389618532, 2.0, None)
    assert got[7][4] == "bad_number"
    assert got[8][4] == "missing_symbol"
    assert got[9][4] == "missing_symbol"
    assert got[10][4] == "non_finite"
    assert got[11][4] == "non_finite"
    assert got[12][4] == "unparseable"
    assert got[13][4] == "unparseable"
    assert got[14][4] == "bad_number"
    assert got[15] == (1.0, "ÖK", 1, -2.0, None)
    assert got[16][4] == "unparseable"
    # bad_number is reported before non_finite
    assert got[17][4] == "bad_number"
    for row in got:
        if row[4] is not None:
            assert row[:4] == (None, None, None, None)


def test_strict_rejects_missing_numbers(spark):
    got = _decode(spark, ['{"s":"A","t":1}', '{"p":null,"s":"A","t":1,"v":2}', '{"p":1,"s":"A","t":1,"v":2}'], True)
    assert [r[4] for r in got] == ["missing_number", "missing_number", None]


def test_archive_lines(spark):
    lines = [
        "1.5,A,1,1.0E-5",
        "1.5,A,1,2.0,extra",
        '1.5,"A,B",1,2.0',
        "1.5,,1,2.0",
        "1.5,A,1",
        "price,symbol,timestamp,volume",
        "",
        "   ",
        "NaN,A,1,2",
        "1.5,A,1,",
        "1.5,A B,1.5,2",
    ]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "path string, line_no int, value string")
    got = {r.line_no: (r.price, r.symbol, r.ts_ms, r.volume, r.reason) for r in archive.archive_decode(df).collect()}
    assert got[1] == (1.5, "A", 1, 1.0e-5, None)
    assert got[2] == (1.5, "A", 1, 2.0, None)
    assert got[3] == (1.5, "A,B", 1, 2.0, None)
    assert got[4][4] == "empty_symbol"
    assert got[5][4] == "short_line"
    assert got[6][4] == "bad_number"
    assert 7 not in got and 8 not in got
    assert got[9][4] == "non_finite"
    assert got[10][4] == "bad_number"
    assert got[11][4] == "bad_number"


def test_archive_decoder_column_is_reusable(spark):
    df = spark.createDataFrame([("2.5,Z,7,3",)], "value string")
    row = with_archive_decoded(df).first()
    assert (row.price, row.symbol, row.ts_ms, row.volume) == (2.5, "Z", 7, 3.0)
    env = with_frame_decoded(spark.createDataFrame([('{"data":[{}]}',)], "value string")).first()
    assert env.kept and env.n_elements == 1
