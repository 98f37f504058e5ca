"""Declared schemas of every table the engine reads or writes.

Inputs are always read with these schemas, never inferred, so a file with a
drifting type fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESIDENTS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("is_missing", T.IntegerType()),
        T.StructField("death_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("origin_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MOVE_HISTORY = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("move_in_date", T.DateType()),
        T.StructField("move_out_date", T.DateType()),
        T.StructField("muni_code", T.StringType()),
        T.StructField("street_code", T.StringType()),
        T.StructField("last_arrival_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

REGISTRATIONS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("is_registered", T.BooleanType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("element_id", T.StringType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

SEND_RECEIPTS = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("element_id", T.StringType()),
        T.StructField("message_uuid", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MUNICIPALITIES = T.StructType(
    [
        T.StructField("muni_code", T.StringType()),
        T.StructField("muni_name", T.StringType()),
        T.StructField("is_domestic", T.BooleanType()),
        T.StructField("region", T.StringType()),
    ]
)

SENDER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("id_type", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

ACTION = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("action_code", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

LETTER_TEMPLATES = T.StructType(
    [
        T.StructField("template_id", T.LongType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("body_text", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("sender", SENDER),
        T.StructField("actions", T.ArrayType(ACTION)),
        T.StructField("valid_from", T.DateType()),
    ]
)

RECEIVERS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)

DAILY_RECEIVERS = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)

AUDIT_EVENTS = T.StructType(
    [
        T.StructField("process_name", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
    ]
)

#: Flat outbox row: one composed message per letter.
OUTBOX = T.StructType(
    [
        T.StructField("message_uuid", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("sender_id", T.StringType()),
        T.StructField("sender_id_type", T.StringType()),
        T.StructField("sender_label", T.StringType()),
        T.StructField("recipient_id", T.StringType()),
        T.StructField("recipient_id_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("encoding_format", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("action_labels", T.ArrayType(T.StringType())),
        T.StructField("action_codes", T.ArrayType(T.StringType())),
        T.StructField("action_urls", T.ArrayType(T.StringType())),
    ]
)

#: One row per message handed to a transport, with its answer.
HANDOVERS = T.StructType(
    [
        T.StructField("message_uuid", T.StringType()),
        T.StructField("element_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("error_kind", T.StringType()),
    ]
)

PDF_TEMPLATES = T.StructType(
    [
        T.StructField("template_id", T.LongType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("valid_from", T.DateType()),
    ]
)

TABLES = {
    "residents": RESIDENTS,
    "move_history": MOVE_HISTORY,
    "registrations": REGISTRATIONS,
    "ledger": LEDGER,
    "send_receipts": SEND_RECEIPTS,
    "municipalities": MUNICIPALITIES,
    "letter_templates": LETTER_TEMPLATES,
    "pdf_templates": PDF_TEMPLATES,
}
