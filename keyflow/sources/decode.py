"""Decode topic payloads into typed rows, with a reason for every rejection.

Each decoder returns one row per distinct record position with the typed
fields and a ``reason`` column that is null for valid records.  ``valid`` and
``quarantine`` split that one DataFrame, so the two always cover every
position exactly once.  Card numbers are masked inside the decoder: no
DataFrame downstream of it ever holds a raw card.

Validation rules (a record failing one is rejected with that rule's reason):

* purchases: a JSON object; ``purchaseTime`` is date text with a zone;
  ``customerId``, ``department`` and ``employeeId`` are non-null strings; the
  card has at least four dash groups once trailing dashes are dropped;
  ``quantity`` is an integer and ``price`` a finite number (numbers or numeric
  strings, 0 when absent or null).
* trades: a JSON object; ``shares`` an integer, ``price`` a finite number,
  ``timestamp`` valid date text when present.
* quotes: a JSON object; ``price`` a finite number, ``timestamp`` valid date
  text when present.
* text lines: any non-null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.json_fields import (
    date_text_instant, is_missing, json_type, not_finite_number, not_int32, object_fields)
from keyflow.operators.masking import MASK_PREFIX, card_groups
from keyflow.sources.topics import distinct_records, utf8_text

POSITION = ["partition", "offset"]
# Columns by which outputs choose records; such filters run before copies are removed.
FILTERED = {"reason", "department", "employee_id", "price", "symbol"}
# A number as text; Java's type suffixes and names such as NaN are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Payload fields: wire name, column name and kind.  Kinds:
#   text      any string, kept exactly (null when absent)
#   required  a non-null JSON string
#   card      a non-null string with at least four dash groups; masked
#   integer   a 32-bit whole number or numeric string, 0 when absent or null
#   number    a finite number or numeric string, 0 when absent or null
#   instant   date text with a zone; null allowed when absent or null
#   required_instant  date text with a zone, never absent or null
PURCHASE_SPEC = [
    ("customerId", "customer_id", "required"), ("firstName", "first_name", "text"),
    ("lastName", "last_name", "text"), ("creditCardNumber", "credit_card_number", "card"),
    ("department", "department", "required"), ("employeeId", "employee_id", "required"),
    ("itemPurchased", "item_purchased", "text"), ("quantity", "quantity", "integer"),
    ("price", "price", "number"), ("purchaseTime", "purchase_time", "required_instant"),
    ("zipCode", "zip_code", "text")]
TRADE_SPEC = [
    ("customerId", "customer_id", "text"), ("symbol", "symbol", "text"),
    ("industry", "industry", "text"), ("timestamp", "trade_time", "instant"),
    ("shares", "shares", "integer"), ("price", "price", "number")]
QUOTE_SPEC = [
    ("symbol", "symbol", "text"), ("timestamp", "quote_time", "instant"),
    ("price", "price", "number")]

PURCHASE_COLUMNS = ["partition", "offset", "record_time", "source_key", "customer_id",
                    "first_name", "last_name", "credit_card_number", "department", "employee_id",
                    "item_purchased", "quantity", "price", "purchase_time", "zip_code"]
TRADE_COLUMNS = ["partition", "offset", "record_time", "customer_id", "symbol", "industry",
                 "trade_time", "shares", "price"]
QUOTE_COLUMNS = ["partition", "offset", "record_time", "symbol", "quote_time", "price"]
TEXT_COLUMNS = ["partition", "offset", "record_time", "key", "value"]
QUARANTINE_COLUMNS = ["partition", "offset", "record_time", "reason"]

# Tells equal cards apart from others without holding their numbers.  Card
# numbers are few enough to be guessed from it, so no output may carry it.
CARD_DIGEST = "card_digest"
CARD_COLUMNS = ["partition", "offset", "record_time", "customer_id", "quantity", "price", CARD_DIGEST]

# Validation order within a payload: the first failing rule names the reason.
_RULE_ORDER = ["required_instant", "required", "card", "integer", "number", "instant"]


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    result = None
    for condition, reason in rules:
        result = (F.when(condition, F.lit(reason)) if result is None
                  else result.when(condition, F.lit(reason)))
    return result


def _envelope(feed: DataFrame) -> DataFrame:
    return feed.select(
        "partition", "offset", F.col("timestamp").alias("record_time"),
        utf8_text(F.col("key")).alias("source_key"),
        utf8_text(F.col("value")).alias("_text"))


def decode_payload(feed: DataFrame, spec: list[tuple[str, str, str]],
                   keep: list[str], lateness: str | None = None,
                   event_time: str | None = "record_time") -> DataFrame:
    """Typed payload columns and a ``reason`` for one JSON topic.

    The work is staged so every costly step runs once per record: parse the
    JSON; read each field's type, text and number; derive times and card
    groups; then apply the rules and build the typed columns.
    """
    checked = [w for w, _, kind in spec if kind != "text"]
    text_struct = "struct<" + ", ".join(f"`{w}` string" for w, _, _ in spec) + ">"
    # A field given twice has its last value.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JVM never compiles a method of more bytecode than this, so Spark must not fuse the steps into one.
    feed.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    parsed = (_envelope(feed)
              .withColumn("_v", whole_json(F.col("_text")))
              .withColumn("_s", F.try_variant_get(F.col("_v"), "$", text_struct))
              .withColumn("_p", object_fields(F.col("_v"), checked)))
    first = ["partition", "offset", "record_time", "source_key",
             F.col("_text").isNull().alias("_no_text"), F.col("_v").isNull().alias("_bad_json"),
             F.col("_s").isNull().alias("_no_object")]
    for wire, col, kind in spec:
        text = F.col("_s")[wire]
        if kind in ("integer", "number"):
            first.append(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).alias(f"_n_{col}"))
        else:
            first.append(text.alias(f"_s_{col}"))
        if kind == "text":
            continue
        field = F.col("_p")[wire]
        first += [is_missing(field).alias(f"_m_{col}"), json_type(field).alias(f"_k_{col}")]
    fields = parsed.select(*first)

    second = [F.col(c) for c in fields.columns]
    for _, col, kind in spec:
        if kind in ("instant", "required_instant"):
            second.append(F.when(F.col(f"_k_{col}") == F.lit("STRING"),
                                 date_text_instant(F.col(f"_s_{col}"))).alias(f"_t_{col}"))
        elif kind == "card":
            second.append(card_groups(F.col(f"_s_{col}")).alias(f"_g_{col}"))
    derived = fields.select(*second)

    rules = [(F.col("_no_text"), "null value"), (F.col("_bad_json"), "malformed JSON"),
             (F.col("_no_object"), "JSON is not an object")]
    outputs = {}
    for order_kind in _RULE_ORDER:
        for wire, col, kind in spec:
            if kind != order_kind:
                continue
            missing, kind_col = F.col(f"_m_{col}"), F.col(f"_k_{col}")
            if kind == "required_instant":
                rules += [(missing, f"{wire} missing"),
                          (F.col(f"_t_{col}").isNull(), f"{wire} not in the date layout")]
            elif kind == "required":
                rules += [(missing, f"{wire} missing"),
                          (kind_col != F.lit("STRING"), f"{wire} not a string")]
            elif kind == "card":
                rules += [(missing, "card number missing"),
                          (kind_col != F.lit("STRING"), "card number not a string"),
                          (F.size(F.col(f"_g_{col}")) < 4, "card number has fewer than four groups")]
            elif kind == "integer":
                value = F.col(f"_n_{col}")
                rules.append((~missing & (not_finite_number(value, kind_col) | not_int32(value)),
                              f"{wire} not an integer"))
            elif kind == "number":
                rules.append((~missing & not_finite_number(F.col(f"_n_{col}"), kind_col),
                              f"{wire} not a finite number"))
            elif kind == "instant":
                rules.append((~missing & F.col(f"_t_{col}").isNull(),
                              f"{wire} not in the date layout"))
    for wire, col, kind in spec:
        if kind in ("text", "required"):
            outputs[col] = F.col(f"_s_{col}")
        elif kind == "card":
            outputs[col] = F.when(F.size(F.col(f"_g_{col}")) >= 4, F.concat(
                F.lit(MASK_PREFIX), F.try_element_at(F.col(f"_g_{col}"), F.lit(4))))
            outputs[CARD_DIGEST] = F.sha2(F.array_join(f"_g_{col}", "-"), 256)
        elif kind == "integer":
            value = F.col(f"_n_{col}")
            outputs[col] = F.when(F.col(f"_m_{col}"), F.lit(0)).otherwise(
                F.when(~not_finite_number(value, F.col(f"_k_{col}")) & ~not_int32(value),
                       value.cast("int")))
        elif kind == "number":
            value = F.col(f"_n_{col}")
            outputs[col] = F.when(F.col(f"_m_{col}"), F.lit(0.0)).otherwise(
                F.when(~not_finite_number(value, F.col(f"_k_{col}")), value))
        else:
            outputs[col] = F.col(f"_t_{col}")
    # As the output of a generator a record's values are found once.  A filter on
    # a plain column would be moved down to the scan with all that leads to it.
    values = F.struct(*[outputs[c].alias(c) for c in keep if c in outputs], first_failure(rules).alias("reason"))
    judged = derived.select(*[c for c in keep if c not in outputs], F.explode_outer(F.array(values)).alias("_values"))
    typed = judged.select(*[F.col("_values")[c].alias(c) if c in outputs else F.col(c) for c in keep],
                          F.col("_values")["reason"].alias("reason"))
    return _finish(typed, lateness, event_time)


def whole_json(text: Column) -> Column:
    """``text`` as a VARIANT; null unless it is one JSON value and nothing else.

    The parser stops after the first value, so the text is parsed as the only
    element of an array.  A text that could close the array itself is also
    parsed as a field.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.try_variant_get(items, "$[1]", "variant").isNull() & (~text.contains("]") | field.isNotNull())
    return F.when(single, F.try_variant_get(items, "$[0]", "variant"))


def _finish(df: DataFrame, lateness: str | None = None,
            event_time: str | None = "record_time") -> DataFrame:
    """Drop replayed copies after decoding, so the shuffle carries typed columns only.

    On a stream with an allowed ``lateness`` the ``event_time`` column gets
    its watermark here; later event-time operators share it.  A stream that
    passes ``event_time=None`` removes copies itself: by a payload time once
    invalid rows are gone (:func:`keyflow.sources.topics.distinct_records`), or
    per micro-batch (:func:`keyflow.streaming.positions.once_per_position`).
    """
    if df.isStreaming and event_time is None:
        return df
    return distinct_records(df, time_column=event_time or "record_time", watermark=lateness,
                            filtered=[c for c in df.columns if c in FILTERED])


def decode_purchases(feed: DataFrame, lateness: str | None = None,
                     event_time: str | None = "record_time") -> DataFrame:
    """Typed, masked purchases plus ``reason`` (null when valid)."""
    return decode_payload(feed, PURCHASE_SPEC, PURCHASE_COLUMNS, lateness, event_time)


def decode_card_use(feed: DataFrame) -> DataFrame:
    """What each purchase was worth, who made it and a digest of the card, plus ``reason``."""
    return decode_payload(feed, PURCHASE_SPEC, CARD_COLUMNS)


def decode_trades(feed: DataFrame, lateness: str | None = None,
                  event_time: str | None = "record_time") -> DataFrame:
    """Typed trades plus ``reason`` (null when valid)."""
    return decode_payload(feed, TRADE_SPEC, TRADE_COLUMNS, lateness, event_time)


def decode_quotes(feed: DataFrame, lateness: str | None = None,
                  event_time: str | None = "record_time") -> DataFrame:
    """Typed quotes plus ``reason`` (null when valid)."""
    return decode_payload(feed, QUOTE_SPEC, QUOTE_COLUMNS, lateness, event_time)


def decode_text(feed: DataFrame, lateness: str | None = None,
                event_time: str | None = "record_time") -> DataFrame:
    """Plain text lines plus ``reason``; only a null value is rejected."""
    env = _envelope(feed)
    typed = env.select(
        "partition", "offset", "record_time",
        F.col("source_key").alias("key"), F.col("_text").alias("value"),
        first_failure([(F.col("_text").isNull(), "null value")]).alias("reason"))
    return _finish(typed, lateness, event_time)


def valid(decoded: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Rows without a rejection reason.

    ``on_error="quarantine"`` leaves rejected rows to :func:`quarantine`;
    ``on_error="fail"`` stops the job at the first rejected record, as a
    strict consumer would.
    """
    if on_error == "fail":
        message = F.concat(F.lit("bad record at partition "), F.col("partition").cast("string"),
                           F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "),
                           F.col("reason"))
        decoded = decoded.filter(F.when(F.col("reason").isNotNull(),
                                        F.raise_error(message)).isNull())
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Position, record time and reason of every rejected record; never its payload."""
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
