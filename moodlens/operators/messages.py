"""Request messages: decoding, validation, records, packing and de-duplication.

A request message is a JSON array of records. Each value is parsed once into
Spark's VARIANT type inside the JVM; validity, the reject reason and the
records all come from that one parse. The same operators serve batch tables
and streaming micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDS = ["topic", "partition", "offset"]

# Record text field per topic; other topics use the default.
TEXT_FIELDS = {"post-requests": "snippet", "relay-requests": "text"}
DEFAULT_TEXT_FIELD = "snippet"

# Variant types that count as record text: strings and numbers.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"

# Runs of ASCII and valid multi-byte UTF-8 sequences, as characters of ISO-8859-1; else one byte.
_UTF8_PIECES = (r"(?s)[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
                r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
                r"|\xF4[\x80-\x8F][\x80-\xBF]{2}|.")


def decode_utf8(c: Column, stray: str = "\ufffd") -> Column:
    """Bytes to text; ``stray`` replaces each byte outside a valid UTF-8 sequence, null stays null."""
    pieces = F.regexp_extract_all(F.decode(c, "ISO-8859-1"), F.lit(_UTF8_PIECES), F.lit(0))
    mended = F.transform(pieces, lambda p: F.when((F.length(p) == 1) & (p >= "\x80"), stray.encode().decode("latin-1"))
                         .otherwise(p))
    return (F.when(F.is_valid_utf8(c.cast("string")), c.cast("string"))
            .otherwise(F.encode(F.array_join(mended, ""), "ISO-8859-1").cast("string")))


def parse_complete_json(text: Column) -> Column:
    """The one JSON value a text consists of, as a variant; null for anything less or more.

    The parser itself ignores what follows a value. So the text becomes the
    first of two elements of an array, and the second, a random mark that no
    text can foresee, must come right after it.
    """
    mark = uuid.uuid4().hex
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))), "$", "array<variant>")
    # A lambda's argument is evaluated once, however often its body names it.
    return F.transform(F.array(pair), lambda p: F.when(
        (F.size(p) == 2) & (F.try_variant_get(p[1], "$", "string") == mark), p[0]))[0]


def numbers_as_strings(text: Column) -> Column:
    """A complete JSON text with every number put in quotes, so that its characters survive parsing."""
    # Control characters cannot stand in JSON strings; here they stand for escaped backslashes and quotes.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(plain, '"'), lambda part, i: F.when(  # every other part lies outside strings
        i % 2 == 0, F.regexp_replace(part, "-?[0-9][-+.0-9eE]*", '"$0"')).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def decode_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp, key and value as strings."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("value"))


def dedupe(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    if messages.isStreaming:
        return messages.dropDuplicates(COORDS)  # keeps only the coordinates as state
    # Messages are small but costly to parse and score. A fixed number of parts is not merged by size, which
    # would leave about one part for each core, and cores idle while the last ones end.
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return messages.repartition(parts, *COORDS).dropDuplicates()


def _text_field_of(topic: Column, elem: Column, fields: dict[str, str], default: str,
                   as_type: str) -> Column:
    out = F.try_variant_get(elem, f"$.{default}", as_type)
    for t, f in fields.items():
        if f != default:
            out = F.when(topic == t, F.try_variant_get(elem, f"$.{f}", as_type)).otherwise(out)
    return out


def with_parsed(decoded: DataFrame, fields: dict[str, str] | None = None,
                default: str = DEFAULT_TEXT_FIELD) -> DataFrame:
    """Add ``_elems`` (null unless valid) and ``reason``.

    An element holds a record as variant ``value`` and, if a record of the
    message has a number as text or query, again as ``exact`` with its numbers
    as strings.

    reason, in order: null value; malformed (not one complete JSON text);
    not_array; empty; malformed (an element neither object nor null);
    missing_text (a null element, or its text field missing, null, or not a
    string or number). Valid messages have reason null.
    """
    fields = TEXT_FIELDS if fields is None else fields
    value = F.col("value")
    v = F.col("_v")  # parsed once, below
    elems = F.try_variant_get(v, "$", "array<variant>")
    topic = F.col("topic")

    def bad_element(e):
        return ~(F.is_variant_null(e) | F.try_variant_get(e, "$", "map<string,variant>").isNotNull())

    def missing_text(e):
        f = _text_field_of(topic, e, fields, default, "variant")
        return F.is_variant_null(e) | f.isNull() | ~(F.coalesce(F.schema_of_variant(f) == "STRING", F.lit(False))
                                                      | _is_number(f))

    def has_number(e):
        return (_is_number(_text_field_of(topic, e, fields, default, "variant"))
                | _is_number(F.try_variant_get(e, "$.query", "variant")))

    df = (decoded.withColumn("_v", parse_complete_json(value))
          .withColumn("_e", elems).withColumn("_ok_json", v.isNotNull()).drop("_v"))
    e = F.col("_e")
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(~F.col("_ok_json"), F.lit("malformed"))
              .when(e.isNull(), F.lit("not_array"))
              .when(F.size(e) == 0, F.lit("empty"))
              # An element that is no object has no text either, so good messages are walked through once.
              .when(F.exists(e, missing_text), F.when(F.exists(e, bad_element), F.lit("malformed"))
                    .otherwise(F.lit("missing_text"))))
    exact = F.when(F.col("reason").isNull() & F.exists(e, has_number), F.try_variant_get(
        F.try_parse_json(numbers_as_strings(value)), "$", "array<variant>"))
    judged = df.withColumn("reason", reason).withColumn("_exact", exact)
    # The second parse is a column of its own: inside the lambda it would run again for every record.
    pairs = F.transform(e, lambda r, i: F.struct(r.alias("value"), F.get("_exact", i).alias("exact")))
    # A filter on the reason stays above a generator; below, it would repeat the whole parse in each condition.
    result = F.struct("reason", F.when(F.col("reason").isNull(), pairs).alias("_elems"))
    return judged.select(*decoded.columns, F.inline(F.array(result)))


def split_invalid(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, valid, reason: one row per distinct message."""
    parsed = with_parsed(decode_messages(dedupe(messages)))
    return parsed.select(*COORDS, F.col("reason").isNull().alias("valid"), "reason")


def rejects(messages: DataFrame) -> DataFrame:
    """Invalid distinct messages, decoded, with their reason."""
    parsed = with_parsed(decode_messages(dedupe(messages)))
    return parsed.where(F.col("reason").isNotNull()).select(
        *COORDS, "timestamp", "key", "value", "reason")


def records_of(parsed: DataFrame, fields: dict[str, str] | None = None,
               default: str = DEFAULT_TEXT_FIELD, extra: list[str] | None = None) -> DataFrame:
    """One row per record of each valid parsed message.

    topic, partition, offset, pos (0-based), key, text and query, plus ``extra``
    message columns. Numbers used as text keep the characters of the JSON.
    """
    fields = TEXT_FIELDS if fields is None else fields
    extra = extra or []
    ex = parsed.where(F.col("reason").isNull()).select(
        *COORDS, "key", *extra, F.posexplode("_elems").alias("pos", "_r"))

    def as_text(field) -> Column:
        number = F.col("_r.exact").isNotNull() & _is_number(field("_r.value", "variant"))
        return F.when(number, field("_r.exact", "string")).otherwise(field("_r.value", "string"))

    text = as_text(lambda record, kind: _text_field_of(F.col("topic"), F.col(record), fields, default, kind))
    query = as_text(lambda record, kind: F.try_variant_get(record, "$.query", kind))
    return ex.select(*COORDS, F.col("pos").cast("int").alias("pos"), "key", *extra, text.alias("text"), query.alias("query"))


def explode_records(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid records of the distinct messages of a landed topic table."""
    return records_of(with_parsed(decode_messages(dedupe(messages))), extra=extra)


def pack_records(records: DataFrame, fields: dict[str, str] | None = None,
                 default: str = DEFAULT_TEXT_FIELD) -> DataFrame:
    """One JSON-array message per (topic, partition, offset), records in pos order.

    'post-requests' records become {snippet, query} (query only when not
    null); records of other topics become {<text field>: text}.
    """
    fields = TEXT_FIELDS if fields is None else fields
    grouped = records.groupBy(*COORDS).agg(
        F.first("key").alias("key"),
        F.array_sort(F.collect_list(F.struct("pos", "text", "query"))).alias("_rs"))

    def as_json(topic: Column) -> Column:
        field = F.lit(default)
        for t, f in fields.items():
            field = F.when(topic == t, F.lit(f)).otherwise(field)
        with_query = F.transform("_rs", lambda r: F.to_json(
            F.struct(r["text"].alias("snippet"), r["query"].alias("query"))))
        by_field = F.transform("_rs", lambda r: F.to_json(F.create_map(field, r["text"])))
        items = F.when(field == "snippet", with_query).otherwise(by_field)
        return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))

    return grouped.select(*COORDS, "key", as_json(F.col("topic")).alias("value"))
