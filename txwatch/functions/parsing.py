"""Column expressions that decode and validate transfer messages.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas

CORRUPT_FIELD = "_malformed"

# A text is parsed as the first member of an outer object. A second member after it proves that the text
# was one whole value: anything that follows the value spoils the outer object or its second member.
_END = "end"
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}
# Spellings of infinity that the JSON reader takes but the message format does not.
FOREIGN_INFINITIES = ("INF", "+INF", "-INF", "+Infinity")

# A number as JSON writes it.
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Accepted `date` texts: an ISO date-time with optional fraction and a zone
# (Z or +hh:mm / -hh:mm), or a bare ISO date meaning midnight UTC.
DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def message_text(value: Column) -> Column:
    """The record value as UTF-8 text."""
    return value.cast("string")


def _enclosed(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit(f',"{_END}":1}}'))


def _read_as(text: Column, value_type: T.DataType) -> Column:
    """The text as `value` of the given type, with `end` = 1 if it was one whole JSON value."""
    fields = [("value", value_type), (_END, T.IntegerType()), (CORRUPT_FIELD, T.StringType())]
    return F.from_json(_enclosed(text), T.StructType([T.StructField(*f) for f in fields]), _OPTIONS)


def parse_message(text: Column) -> Column:
    """Parse JSON text: `value` has the ten message fields; the rest tells whether the text was well formed.

    Fields of a member with the wrong type come back NULL while the others
    are kept; the marker is set for those records and for malformed text.
    """
    return _read_as(text, schemas.MESSAGE)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else.

    A parse without a marker proves it. Otherwise the object may still be well
    formed with a member of the wrong type, so the text is read once more as a
    plain copy, which has no types to fail. Text with a comma after a closing
    brace could add members to the outer object, so those are counted.
    """

    def whole(read: Column) -> Column:
        return read.getField(CORRUPT_FIELD).isNull() & read.getField(_END).eqNullSafe(F.lit(1))

    members = F.json_object_keys(_enclosed(text))
    return (
        F.when(text.isNull() | ~text.rlike(r"^\s*\{"), F.lit(False))
        .when(text.rlike(r"\}\s*,") & ~members.eqNullSafe(F.array(F.lit("value"), F.lit(_END))), F.lit(False))
        .when(whole(parsed), F.lit(True))
        .otherwise(whole(_read_as(text, T.StringType())))
    )


def as_written(text: Column, field: str, value: Column) -> Column:
    """The parsed text of a member, or its own spelling if it is a bare number (1.50 stays '1.50').

    The parser gives numbers in its own spelling. The number is looked up in the
    text once escaped characters are blotted out, so that no string can hold a quoted name.
    """
    bare = F.regexp_replace(text, r"\\.", "__")
    # Of repeated members the parser takes the last, as the greedy start of the pattern does.
    spelled = F.regexp_extract(bare, rf'(?s).*"{field}"\s*:\s*({NUMBER})', 1)
    same = spelled.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(rf"^{NUMBER}\z") & same, spelled).otherwise(value)


def message_amount(text: Column, amount: Column) -> Column:
    """The parsed amount, or NULL for a text that spells infinity in another way than the format does."""
    foreign = (F.abs(amount) == float("inf")) & F.get_json_object(text, "$.amount").isin(*FOREIGN_INFINITIES)
    return F.when(~F.coalesce(foreign, F.lit(False)), amount)


def event_time(date: Column) -> Column:
    """Parse the `date` text to a UTC timestamp; anything else gives NULL, never an error."""
    return (
        F.when(date.rlike(DATE_TIME_PATTERN), F.try_to_timestamp(date))
        .when(date.rlike(DATE_ONLY_PATTERN), F.try_to_timestamp(F.concat(date, F.lit("T00:00:00Z"))))
    )


def is_valid_amount(amount: Column) -> Column:
    """A finite amount greater than zero (NaN and infinities fail)."""
    return amount.isNotNull() & ~F.isnan(amount) & (amount > 0) & (amount < F.lit(float("inf")))
