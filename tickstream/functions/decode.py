"""Column-level decoders for trade JSON, feed frames and archive CSV lines.

All decoding is expressed with built-in Spark functions (``from_json``,
``from_csv``, regular expressions and ``try_cast``), so it runs inside the
JVM, fuses with the scan into one whole-stage-codegen stage and never ships
rows to Python.

Decoding rules
--------------
Trade object (a topic record value or a frame element): a JSON object whose
field names may be unquoted; unknown fields are ignored; ``p``, ``v`` and
``t`` may be numbers or quoted numbers. In lenient mode a missing or null
number counts as 0; in strict mode it makes the object bad. ``t`` must be
integral (``5.0`` is 5). The object is bad, with the first reason that
applies, when it

* ``unparseable``     -- is null or not a JSON object,
* ``missing_symbol``  -- has ``s`` missing, null or empty,
* ``bad_number``      -- has ``p``, ``v`` or ``t`` present but not a number,
  or ``t`` not integral,
* ``non_finite``      -- has a NaN or infinite number,
* ``missing_number``  -- (strict mode only) lacks ``p``, ``v`` or ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options shared by every JSON decode: accept unquoted field names and keep
# the malformed text in a corrupt-record column so bad input is flagged
# instead of failing the job.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "columnNameOfCorruptRecord": "_corrupt",
    "mode": "PERMISSIVE",
}

# Numbers are read as text first: a typed decode would turn quoted numbers
# into nulls, and the raw text lets us tell "missing" from "not a number".
TRADE_JSON_DDL = "p string, s string, t string, v string"
FRAME_JSON_DDL = "type string, data array<string>"
ARCHIVE_CSV_DDL = "price string, symbol string, ts_ms string, volume string"
ARCHIVE_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}

# Characters a plain decimal or scientific number may contain (with padding);
# anything else (hex, type suffixes, words) makes the text "not a number".
NUMBER_CHARS = "0123456789.eE+- \t"
# A trade object as producers write it: all four names in order, perhaps a list of
# conditions after them, no white space, no sign and nothing escaped. Its fields lie
# between known quotes and need no JSON parser.
_JSON_NUMBER_RE = r"(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
_PLAIN_CHARS_RE = r"[ !#-\[\]-~\u00A0-\uD7FF\uE000-\uFFFC]"
PLAIN_TRADE_RE = (
    r'\A\{"p":' + _JSON_NUMBER_RE + r',"s":"' + _PLAIN_CHARS_RE + r'++","t":(?:0|[1-9][0-9]{0,17}+),"v":' + _JSON_NUMBER_RE
    + r'(?:,"c":\["[ !#-\[\]-~]*+"(?:,"[ !#-\[\]-~]*+"){0,99}+\])?+\}\z'
)
# Quoted CSV sections, removed before counting the fields of a line.
CSV_QUOTED_RE = r'"([^"]|"")*"'
BLANK_LINE_RE = r"^\s*$"

TRADE_REASONS = ("unparseable", "missing_symbol", "bad_number", "non_finite")
FRAME_REASONS = ("unparseable_frame", "null_element")
ARCHIVE_REASONS = ("short_line", "empty_symbol", "bad_number", "non_finite")


def _unquoted(text: Column) -> Column:
    # The JSON reader re-quotes bare NaN and infinities when it hands a
    # number over as text; drop the quotes so they parse.
    return F.replace(text, F.lit('"'), F.lit(""))


def _only_number_chars(text: Column) -> Column:
    return F.btrim(text, F.lit(NUMBER_CHARS)) == F.lit("")


def _double_status(text: Column) -> tuple[Column, Column]:
    """Return (value, status) for a numeric text; status is one of
    'missing', 'ok', 'bad_number', 'non_finite'. Checks are character
    translations and casts, all code-generated (no regular expressions)."""
    bare = _unquoted(text)
    value = bare.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    status = (
        F.when(text.isNull(), F.lit("missing"))
        .when(value.isNotNull() & finite & _only_number_chars(bare), F.lit("ok"))
        .when(value.isNotNull() & ~finite, F.lit("non_finite"))
        .otherwise(F.lit("bad_number"))
    )
    return value, status


def _integral_status(text: Column) -> tuple[Column, Column]:
    """Return (bigint value, status) for an integral numeric text; a
    fractional or out-of-range value is 'bad_number'. Plain integers take a
    direct cast; other spellings (``5.0``, ``1.7E12``) go through an exact
    decimal."""
    bare = _unquoted(text)
    direct = bare.try_cast("bigint")
    exact = F.when(direct.isNull(), bare.try_cast("decimal(38,18)"))
    as_long = F.coalesce(direct, F.when(exact == F.floor(exact), exact.try_cast("bigint")))
    as_double = bare.try_cast("double")
    status = (
        F.when(text.isNull(), F.lit("missing"))
        .when(as_long.isNotNull() & _only_number_chars(bare), F.lit("ok"))
        .when(F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf"))), F.lit("non_finite"))
        .otherwise(F.lit("bad_number"))
    )
    return as_long, status


def _any_eq(cols: list[Column], value: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(c == F.lit(value), F.lit(False))
    return cond


def _parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name`` through a one-row generator.

    Filters on decoded values are otherwise pushed by the optimizer below
    any repartitioning, all the way to the scan, with the parser inlined at
    every reference. A generator's output is a barrier to that, so each
    value is parsed once, after the rows have been spread over tasks.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(parsed.alias(name)))))


def _decoded_once(df: DataFrame, kept: list[str], *decoded: Column) -> DataFrame:
    """The columns ``kept`` and ``decoded``, the latter behind a generator as in
    :func:`_parse_once`: a filter on them does not check every number again."""
    return df.select(*kept, F.inline(F.array(F.struct(*decoded))))


def _outer_object(raw: Column, fields: str) -> Column:
    """The JSON object that ``raw`` consists of, as member ``whole`` of an outer one.

    The parser stops at the end of an object, whatever follows. So the text is
    parsed as a member of an outer object, of which the next member is only
    found if nothing else stands between them.
    """
    return F.from_json(
        F.concat(F.lit('{"whole":'), raw, F.lit(',"end":1}')),
        f"whole struct<{fields}>, end int, _corrupt string",
        JSON_OPTIONS,
    )


def _whole_object(outer: Column) -> Column:
    """The object within ``outer`` (see :func:`_outer_object`); null if the text was anything else."""
    return F.when(outer["_corrupt"].isNull() & outer["end"].isNotNull(), outer["whole"])


def _parse_whole_object(df: DataFrame, name: str, raw: Column, fields: str) -> DataFrame:
    """Add as ``name`` the JSON object that ``raw`` consists of; null if it is
    anything else."""
    df = _parse_once(df, name, _outer_object(raw, fields))
    return df.withColumn(name, _whole_object(F.col(name)))


def is_plain_trade(raw: Column) -> Column:
    """True for a text that matches :data:`PLAIN_TRADE_RE`, which is a good trade."""
    return F.coalesce(raw.rlike(PLAIN_TRADE_RE), F.lit(False))


def _plain_trade(raw: Column, names: list[str]) -> Column:
    """The typed fields of a plain trade and no reason, as a structure with ``names``."""

    def between(mark: str, quote: int, end: str) -> Column:
        before = F.substring_index(F.substring_index(raw, '"', quote), mark, -1)
        return F.substring_index(before, end, 1)

    values = [
        between(":", 3, ",").try_cast("double"),
        F.substring_index(F.substring_index(raw, '"', 6), '"', -1),
        between(":", 9, ",").try_cast("bigint"),
        F.substring_index(between(":", 11, ","), "}", 1).try_cast("double"),
        F.lit(None).cast("string"),
    ]
    return F.struct(*[v.alias(name) for v, name in zip(values, names, strict=True)])


def _checked_trades(texts: Column, strict: bool, names: list[str]) -> Column:
    """The trade objects in ``texts``, a list: their typed fields and the first reason
    that applies, as structures with ``names``. For a bad trade the fields are null.

    Every step is a lambda of its own, so each value is worked out once."""

    def numbers(parsed: Column) -> Column:
        (p, p_status), (v, v_status) = _double_status(parsed["p"]), _double_status(parsed["v"])
        t, t_status = _integral_status(parsed["t"])
        values = {"p": F.coalesce(p, F.lit(0.0)), "t": F.coalesce(t, F.lit(0).cast("bigint")), "v": F.coalesce(v, F.lit(0.0))}
        return F.struct(
            parsed.isNull().alias("unparseable"), parsed["s"].alias("s"), *[c.alias(k) for k, c in values.items()],
            F.array(p_status, v_status, t_status).alias("statuses"),
        )

    def with_reason(trade: Column) -> Column:
        reason = (
            F.when(trade["unparseable"], F.lit("unparseable"))
            .when(trade["s"].isNull() | (trade["s"] == F.lit("")), F.lit("missing_symbol"))
            .when(F.array_contains(trade["statuses"], "bad_number"), F.lit("bad_number"))
            .when(F.array_contains(trade["statuses"], "non_finite"), F.lit("non_finite"))
        )
        if strict:
            reason = reason.when(F.array_contains(trade["statuses"], "missing"), F.lit("missing_number"))
        return F.struct(trade.alias("trade"), reason.alias("reason"))

    def named(checked: Column) -> Column:
        values = [F.when(checked["reason"].isNull(), checked["trade"][k]) for k in ("p", "s", "t", "v")]
        return F.struct(*[v.alias(name) for v, name in zip([*values, checked["reason"]], names, strict=True)])

    trades = F.transform(texts, lambda text: _outer_object(text, TRADE_JSON_DDL))
    for step in (_whole_object, numbers, with_reason, named):
        trades = F.transform(trades, step)
    return trades


def with_trade_decoded(
    df: DataFrame, value_col: str = "value", strict: bool = False, prefix: str = ""
) -> DataFrame:
    """Add ``price, symbol, ts_ms, volume, reason`` decoded from trade JSON.

    ``reason`` is null for a good trade; for a bad one the four values are
    null. With ``strict=True`` a missing or null number is the reason
    ``missing_number`` instead of 0. ``prefix`` names the added columns.
    """
    raw = F.col(value_col)
    names = [prefix + name for name in ("price", "symbol", "ts_ms", "volume", "reason")]
    flag, trade = f"__{prefix}trade_plain", f"__{prefix}trade"
    # The checks of the few other texts stand in a lambda. As code of the whole stage
    # they would make it too long for the JVM to compile, and slow for every row.
    others = _checked_trades(F.array(raw), strict, names)
    decoded = F.when(F.col(flag), _plain_trade(raw, names)).otherwise(others[0])
    kept = df.columns
    df = df.withColumn(flag, is_plain_trade(raw)).withColumn(trade, decoded)
    return df.select(*kept, F.inline(F.array(trade)))


def with_frame_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the envelope of a feed frame.

    Adds ``type`` (null for a bad frame), ``data`` (the elements as JSON
    text, null elements kept), ``n_elements`` (0 for absent, null or empty
    data; null for a bad frame), ``frame_reason`` (``unparseable_frame`` or
    ``null_element``, null when good) and ``kept`` (good with elements).
    The frame ``type`` never decides whether a frame is kept.
    """
    raw = F.col(value_col)
    df = _parse_whole_object(df, "__frame_json", raw, FRAME_JSON_DDL)
    parsed = F.col("__frame_json")
    unparseable = parsed.isNull()
    has_null = F.coalesce(F.exists(parsed["data"], lambda e: e.isNull()), F.lit(False))
    df = df.withColumn(
        "frame_reason", F.when(unparseable, F.lit("unparseable_frame")).when(has_null, F.lit("null_element"))
    )
    good = F.col("frame_reason").isNull()
    n_elements = F.when(good, F.coalesce(F.size(parsed["data"]), F.lit(0))).cast("int")
    return (
        df.withColumn("type", F.when(good, parsed["type"]))
        .withColumn("data", F.when(good, parsed["data"]))
        .withColumn("n_elements", n_elements)
        .withColumn("kept", good & (F.col("n_elements") > 0))
        .drop("__frame_json")
    )


def with_archive_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``price, symbol, ts_ms, volume, reason`` decoded from a CSV line.

    Fields are ``price,symbol,ts_ms,volume`` with double-quote quoting;
    tokens after the fourth are ignored. ``reason`` is the first of
    ``short_line``, ``empty_symbol``, ``bad_number``, ``non_finite`` that
    applies, null for a good line. Blank lines are not filtered here; see
    :func:`is_blank_line`.
    """
    value = F.col(value_col)
    df = _parse_once(df, "__csv", F.from_csv(value, ARCHIVE_CSV_DDL, ARCHIVE_CSV_OPTIONS))
    parsed = F.col("__csv")
    n_fields = F.size(F.split(F.regexp_replace(value, CSV_QUOTED_RE, ""), ",", -1))
    # An empty numeric field is not a number here (unlike JSON, where a
    # missing number counts as 0).
    price, p_status = _double_status(F.coalesce(parsed["price"], F.lit("")))
    volume, v_status = _double_status(F.coalesce(parsed["volume"], F.lit("")))
    ts_ms, t_status = _integral_status(F.coalesce(parsed["ts_ms"], F.lit("")))
    df = df.select(
        "*",
        p_status.alias("__p_st"), v_status.alias("__v_st"), t_status.alias("__t_st"),
        price.alias("__p_val"), volume.alias("__v_val"), ts_ms.alias("__t_val"),
    )
    statuses = [F.col("__p_st"), F.col("__v_st"), F.col("__t_st")]
    symbol = parsed["symbol"]
    reason = (
        F.when(value.isNull() | (n_fields < 4), F.lit("short_line"))
        .when(symbol.isNull() | (symbol == F.lit("")), F.lit("empty_symbol"))
        .when(_any_eq(statuses, "bad_number"), F.lit("bad_number"))
        .when(_any_eq(statuses, "non_finite"), F.lit("non_finite"))
    )
    df = df.withColumn("reason", reason)
    good = F.col("reason").isNull()
    temps = ["__csv", "__p_st", "__v_st", "__t_st", "__p_val", "__v_val", "__t_val"]
    return _decoded_once(
        df,
        [c for c in df.columns if c != "reason" and c not in temps],
        F.when(good, F.col("__p_val")).alias("price"),
        F.when(good, symbol).alias("symbol"),
        F.when(good, F.col("__t_val")).alias("ts_ms"),
        F.when(good, F.col("__v_val")).alias("volume"),
        F.col("reason"),
    )


def is_blank_line(value: Column) -> Column:
    """True for an empty or white-space-only archive line."""
    return value.rlike(BLANK_LINE_RE)
