"""Message quality: invalid messages, redeliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.functions.text import decode_utf8, epoch_millis_of_timestamp, integer_text
from motionlake.schemas import RECORD_FIELDS


def invalid_messages(parsed: DataFrame, feed: str) -> DataFrame:
    """Messages that cannot become a silver record, with the reason:
    'unparsed' when every record field is null, else 'missing_key'.
    ``parsed`` carries ``feed_offset``, ``value`` and the record fields."""
    nothing = F.lit(True)
    for f in RECORD_FIELDS:
        nothing = nothing & F.col(f).isNull()
    invalid = F.col("subject_id").isNull() | F.col("record_id").isNull()
    return parsed.where(invalid).select(
        F.lit(feed).alias("feed"),
        "feed_offset",
        F.when(nothing, "unparsed").otherwise("missing_key").alias("reason"),
        decode_utf8(F.col("value")).alias("value_text"),
    )


def redeliveries(messages: DataFrame, valid: DataFrame, feed: str) -> DataFrame:
    """Valid messages whose bytes repeat an earlier message of the same feed,
    with the offset of the first copy.

    Equal bytes parse equally, so only the first copies need the parser:
    ``valid`` (parsed, valid messages) gives the first offset per SHA-256
    digest and length of the bytes, a partial aggregate; every raw message is
    then matched to it by digest alone.  Shuffles move 40 bytes per message,
    never the payload, and a hot digest group is left to adaptive skew-join
    splitting."""
    first = (
        valid.select("feed_offset", F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("len"))
        .groupBy("digest", "len")
        .agg(F.min("feed_offset").alias("original_offset"))
    )
    keyed = messages.select("feed_offset", F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("len"))
    return (
        keyed.join(first, ["digest", "len"])
        .where(F.col("feed_offset") > F.col("original_offset"))
        .select(F.lit(feed).alias("feed"), "feed_offset", "original_offset")
    )


def arrival_lag(valid: DataFrame, feed: str) -> DataFrame:
    """Send time minus the record's own time, in milliseconds, for messages
    whose ``record_added_on`` is an integer text."""
    added = integer_text(F.col("record_added_on"))
    sent = epoch_millis_of_timestamp(F.col("feed_ts"))
    return valid.where(added.isNotNull()).select(
        F.lit(feed).alias("feed"),
        "feed_offset",
        "subject_id",
        "record_id",
        F.try_subtract(sent, added).alias("lag_ms"),
    )
