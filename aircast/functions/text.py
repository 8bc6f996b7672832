"""Parsing, masking, hashing and message expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A UK mobile in E.164 form, optionally spaced: '+', 2 digits, 4, 3, then the 3 to hide.
PHONE_PATTERN = r"(\+[0-9]{2} ?[0-9]{4} ?[0-9]{3})[0-9]{3}"
# Fixed health advice that ends every alert message.
ADVICE = "Sensitive groups should limit time outdoors."
# Message template filled with ward, band, label and forecast date.
MESSAGE_TEMPLATE = "Air quality alert for %s: DAQI band %s (%s) forecast for %s. " + ADVICE


def plain_decimal(text: Column) -> Column:
    """Double from decimal text after trimming spaces; NULL for '', 'NaN', 'n/a' and junk."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def strict_date(text: Column) -> Column:
    """Date when the text is a real calendar day written yyyy-MM-dd, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp(text: Column) -> Column:
    """UTC timestamp when the text is exactly yyyy-MM-dd HH:mm:ss, else NULL."""
    return F.when(text.rlike(ISO_DATETIME),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def digits_int(text: Column) -> Column:
    """Int when the text, trimmed of spaces, is only digits ('4', ' 5'); else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def mask_phone(phone: Column) -> Column:
    """Hide the last three digits of every E.164 match; other non-NULL text becomes '***'."""
    return (F.when(phone.isNull(), F.lit(None).cast("string"))
            .when(phone.rlike(PHONE_PATTERN), F.regexp_replace(phone, PHONE_PATTERN, "$1***"))
            .otherwise(F.lit("***")))


def alert_key(subscription_id: Column, ward_id: Column, forecast_date: Column,
              band: Column) -> Column:
    """Lower-case hex SHA-256 of subscription, ward, yyyy-MM-dd date and band joined by '|'."""
    return F.sha2(F.concat_ws("|", subscription_id, ward_id,
                              F.date_format(forecast_date, "yyyy-MM-dd"),
                              band.cast("string")), 256)


def alert_body(ward_id: Column, band: Column, label: Column, forecast_date: Column) -> Column:
    """Alert text; NULL when any part is NULL."""
    date_text = F.date_format(forecast_date, "yyyy-MM-dd")
    return F.when(ward_id.isNotNull() & band.isNotNull() & label.isNotNull()
                  & date_text.isNotNull(),
                  F.format_string(MESSAGE_TEMPLATE, ward_id, band.cast("string"), label,
                                  date_text))


def render_message(body: Column, language: Column) -> Column:
    """Prefix '[BN] ' for Bengali speakers only; NULL, empty and other codes stay as is."""
    return F.when(language == F.lit("bn"), F.concat(F.lit("[BN] "), body)).otherwise(body)


def model_names(ward_id: Column, family: Column) -> dict[str, Column]:
    """Tracked names: run '<ward>__<Family>', model 'ward_<id>_<family>', champion 'ward_<id>_champion'."""
    return {
        "run_name": F.concat(ward_id, F.lit("__"), family),
        "model_name": F.lower(F.concat(F.lit("ward_"), ward_id, F.lit("_"), family)),
        "champion_name": F.lower(F.concat(F.lit("ward_"), ward_id, F.lit("_champion"))),
    }
