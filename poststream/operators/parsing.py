"""Split the message log into parsed messages and dead letters.

Every message gets the same three columns from one decoding pass: ``valid``, the dead-letter
``reason`` and the parsed ``payload`` (a variant). Parsed and dead letters are exact complements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poststream.functions import payload as P


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``text``, ``valid``, ``reason``, ``kind`` and ``payload`` to each message.

    ``reason`` is ``invalid_utf8`` or ``invalid_json`` for dead letters and null otherwise;
    ``payload`` is the parsed value (a JSON null parses to a variant null), ``kind`` the kind of
    the top-level value (object, array, string, number, boolean or null).
    """
    if {"valid", "reason", "kind", "payload"}.issubset(messages.columns):
        return messages
    decoded = messages.withColumn("text", P.payload_text(F.col("value")))
    # Each text is parsed in a step of its own. As plain columns the parsers would be copied into every later
    # filter and field, and run again for each.
    parsed = F.struct(P.wrapped_value(F.col("text")).alias("_wrapped"), P.is_listed_value(F.col("text")).alias("_listed"))
    decoded = decoded.select("*", F.inline(F.array(parsed))).withColumn("valid", F.col("_listed") & F.col("_wrapped").isNotNull())
    decoded = decoded.withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit("invalid_utf8"))
        .when(~F.col("valid"), F.lit("invalid_json")),
    )
    return decoded.withColumn(
        "payload", F.when(F.col("valid"), F.variant_get("_wrapped", "$.v", "variant"))
    ).withColumn("kind", F.when(F.col("valid"), P.top_level_kind(F.col("text")))).drop("_wrapped", "_listed")


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is UTF-8 holding one strict JSON value, with their kind."""
    return decode_messages(messages).filter(F.col("valid"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """The complement of :func:`parsed_messages`, with the reason and the payload untouched."""
    return (
        decode_messages(messages)
        .filter(~F.col("valid"))
        .select(
            "message_id",
            "reason",
            F.date_trunc("minute", "publish_time").alias("window_start"),
            F.col("text").alias("payload"),
            F.col("value").alias("payload_bytes"),
        )
    )
