"""Parsers for the clickstream and returns feeds. Each file contains one JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import parse_amount, parse_decimal
from cartlake.functions.text import decode_utf8
from cartlake.functions.times import parse_epoch_timestamp, parse_iso_timestamp
from cartlake.sources.feed import REJECT_REASON, Feed, path_matches

CLICKSTREAM_FILES = "clickstream/*.json"
RETURNS_FILES = "returns/*.json"

# The variant type distinguishes JSON numbers from strings, which are interpreted differently.
_EVENT_FIELDS = (
    "event_id string, customer_id string, product_id string, event_type string, "
    "session_id string, timestamp variant, cart_value string"
)
_RETURN_FIELDS = (
    "return_id string, order_id string, customer_id string, return_date string, "
    "refund_amount variant, reason string"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_clickstream(files_df: DataFrame) -> Feed:
    """Parse clickstream events.

    Numeric timestamps are read as epoch seconds and strings as ISO 8601. Invalid ones become null.
    """
    events_df = _explode_records(
        _parse_json_arrays(
            files_df.filter(path_matches(CLICKSTREAM_FILES)), _EVENT_FIELDS
        )
    )
    raw_timestamp = F.col("timestamp")
    event_timestamp = F.when(
        _is_text(raw_timestamp), parse_iso_timestamp(raw_timestamp.cast("string"))
    ).otherwise(parse_epoch_timestamp(raw_timestamp.cast("string")))
    typed_df = events_df.withColumns(
        {"timestamp": event_timestamp, "cart_value": parse_decimal(F.col("cart_value"))}
    )
    return Feed.of(typed_df.withColumnRenamed("timestamp", "event_timestamp"))


def parse_returns(files_df: DataFrame) -> Feed:
    """Parse returns. Refunds are financial data, so one invalid amount rejects the entire file."""
    arrays_df = _parse_json_arrays(
        files_df.filter(path_matches(RETURNS_FILES)), _RETURN_FIELDS
    )
    has_invalid_amount = F.exists(
        "records",
        lambda record: record.refund_amount.cast("string").isNotNull()
        & _parse_refund(record.refund_amount).isNull(),
    )
    reason = F.coalesce(
        REJECT_REASON, F.when(has_invalid_amount, "a refund_amount is not a number")
    )
    returns_df = _explode_records(arrays_df.withColumn(REJECT_REASON, reason))
    return Feed.of(
        returns_df.withColumn("refund_amount", _parse_refund(F.col("refund_amount")))
    )


def _parse_refund(value: Column) -> Column:
    return parse_amount(value.cast("string"), "Rs.")


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _parse_json_arrays(files_df: DataFrame, record_schema: str) -> DataFrame:
    """Parse each file into one row with a ``records`` array and, if malformed, a reject reason.

    ``from_json`` accepts a bare object as an array and ignores content after the first value.
    Wrapping the content in an outer array that must end in null makes both cases errors. A
    malformed file could still close that outer array itself, so a second check appends a sentinel
    and requires it to parse as the second element. The sentinel is the file's own hash, which the
    file cannot contain.
    """
    text = decode_utf8(F.col("file_bytes"))
    sentinel = F.md5("file_bytes")
    with_sentinel = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    is_single_value = (F.get_json_object(with_sentinel, "$[1]") == sentinel).alias(
        "one_value"
    )
    envelope = F.concat(F.lit('{"parts":['), text, F.lit(",null]}"))
    schema = f"parts array<array<struct<{record_schema}>>>, damage string"
    # Wrap from_json in a generator so the optimizer does not repeat the parse for each reference.
    parsed = F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON)))
    return files_df.select("file_path", is_single_value, parsed).selectExpr(
        "file_path",
        "get(parts, 0) AS records",
        f"""if(one_value AND damage IS NULL AND size(parts) = 2 AND get(parts, 1) IS NULL
                  AND forall(get(parts, 0), record -> record IS NOT NULL),
               NULL, 'not one complete JSON array of objects') AS {REJECT_REASON}""",
    )


def _explode_records(arrays_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, keeping a single row per rejected file."""
    explode_expr = f"inline(if({REJECT_REASON} IS NULL, records, array(NULL)))"
    return arrays_df.selectExpr("file_path", explode_expr, REJECT_REASON)
