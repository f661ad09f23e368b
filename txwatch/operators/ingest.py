"""From raw topic records to validated transfers and per-party legs.

Every operator here is a narrow projection or filter over one scan of the
topic records, so Catalyst fuses them into a single code-generated stage.
The two legs of a transfer come out of one scan through `inline` over a
two-element array rather than a self-union that would read the input twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import parsing

UNPARSEABLE, BAD_TIME, BAD_AMOUNT, VALID = "unparseable", "bad_time", "bad_amount", "valid"
OUTCOMES = (VALID, UNPARSEABLE, BAD_TIME, BAD_AMOUNT)

PARSED_COLUMNS = [f.name for f in schemas.PARSED.fields]
LEG_COLUMNS = [f.name for f in schemas.LEG.fields]
RECENT_COLUMNS = [f.name for f in schemas.RECENT.fields]


def decode_records(records: DataFrame, *others: str) -> DataFrame:
    """Parse every record and classify it; keeps `value`, `timestamp` and `others` of its columns.

    Adds the parsed columns of `parse_messages` plus `outcome`: 'valid',
    'unparseable', 'bad_time' or 'bad_amount' (the first that applies).
    """
    text = parsing.message_text(F.col("value"))
    # The parse is the output of a one-row `inline`, so later filters on parsed fields stay above it:
    # pushing a filter through a plain projection would inline (and so repeat) the JSON parse.
    once = F.inline(F.array(F.struct(text.alias("_text"), parsing.parse_message(text).alias("_m"))))
    parsed = records.select("partition", "offset", "timestamp", "value", *others, once)
    is_object = parsing.is_json_object(F.col("_text"), F.col("_m"))
    member = {f: F.col("_m").getField("value").getField(f) for f in schemas.MESSAGE_FIELDS}
    member = {f: m if f == "amount" else parsing.as_written(F.col("_text"), f, m) for f, m in member.items()}
    member["amount"] = parsing.message_amount(F.col("_text"), member["amount"])
    fields = [F.when(is_object, m).alias(f) for f, m in member.items()]
    out = parsed.select(
        "partition", "offset", "timestamp", "value", *others, is_object.alias("_is_object"), *fields,
    ).withColumn("kafka_ts", F.col("timestamp")).withColumn("event_time", parsing.event_time(F.col("date")))
    outcome = (
        F.when(~F.col("_is_object"), F.lit(UNPARSEABLE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
        .when(~parsing.is_valid_amount(F.col("amount")), F.lit(BAD_AMOUNT))
        .otherwise(F.lit(VALID))
    )
    return out.withColumn("outcome", outcome).drop("_is_object")


def parse_messages(records: DataFrame) -> DataFrame:
    """One row per record: the ten message fields, record time and parsed event time."""
    return decode_records(records).select(*PARSED_COLUMNS)


def valid_transfers(records: DataFrame, *others: str) -> DataFrame:
    """Parsed records with an event time and a finite positive amount, and `others` of the record's columns."""
    decoded = decode_records(records, *others)
    return decoded.filter(F.col("outcome") == VALID).select(*PARSED_COLUMNS, *others)


def rejected_messages(records: DataFrame) -> DataFrame:
    """Every record that is not a valid transfer, with the first reason it fails."""
    decoded = decode_records(records)
    return decoded.filter(F.col("outcome") != VALID).select(
        "partition", "offset", "timestamp", "value", F.col("outcome").alias("reason"),
    )


def message_quality_report(records: DataFrame) -> DataFrame:
    """Record counts per validation outcome, always all four outcomes."""
    decoded = decode_records(records).select("outcome")
    counts = decoded.agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES))
    return counts.unpivot([], list(OUTCOMES), "outcome", "records")


def _leg(user: str, direction: str, counterparty: str) -> Column:
    return F.struct(
        F.col(user).alias("user_id"),
        F.lit(direction).alias("direction"),
        F.col(counterparty).alias("counterparty"),
        F.col("amount"), F.col("event_time"), F.col("tx_id"),
        F.col("send_entity"), F.col("receive_entity"), F.col("tx_type"), F.col("kafka_ts"),
    )


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Two legs per transfer, in one pass: 'sent' for the sender, 'received' for the receiver.

    Entities are not swapped; NULL ids stay NULL; duplicates are kept.
    """
    legs = F.array(_leg("send_id", "sent", "receive_id"), _leg("receive_id", "received", "send_id"))
    return transfers.select(F.inline(legs))


def recent_legs(legs: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The recent-transactions projection: leg columns without kafka_ts, then ingested_at.

    In batch, ingested_at is the record time; a stream passes its batch clock.
    """
    stamp = F.col("kafka_ts") if ingested_at is None else ingested_at
    return legs.select(*[c for c in LEG_COLUMNS if c != "kafka_ts"], stamp.alias("ingested_at"))


def self_transfers(transfers: DataFrame) -> DataFrame:
    """Valid transfers whose sender and receiver are the same exact id."""
    return transfers.filter(
        F.col("send_id").isNotNull() & (F.col("send_id") == F.col("receive_id"))
    ).select("partition", "offset", "tx_id", F.col("send_id").alias("user_id"), "amount", "event_time")


def duplicate_tx_ids(transfers: DataFrame) -> DataFrame:
    """Transfer ids held by two or more valid transfers.

    `identical` compares the ten message fields null-safely through the
    count of distinct field tuples, which partial aggregation computes
    without gathering all copies of an id in one place.
    """
    fields = F.struct(*[F.col(f) for f in schemas.MESSAGE_FIELDS])
    return (
        transfers.filter(F.col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.to_json(fields, {"ignoreNullFields": "false"})).alias("_versions"),
            F.min("kafka_ts").alias("first_seen"),
            F.max("kafka_ts").alias("last_seen"),
        )
        .filter(F.col("copies") > 1)
        .select("tx_id", "copies", (F.col("_versions") == 1).alias("identical"), "first_seen", "last_seen")
    )


def unknown_accounts(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Leg users with no row in the account master, with their legs, volume and first time.

    Legs are pre-aggregated per user before the anti join, so the join sees
    one row per user however many legs a hot account holds.
    """
    per_user = (
        legs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum("amount").alias("volume"),
            F.min("event_time").alias("first_seen"),
        )
    )
    known = accounts.select("user_id").filter(F.col("user_id").isNotNull())
    return per_user.join(known, "user_id", "left_anti")
