"""Column expressions for message text: masking, normalization and tokenization.

All of them are native Spark expressions (Java regular expressions, where
``\\w`` and ``\\d`` are ASCII-only), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masking rules, applied in this order by ``normalize``: pattern, replacement token.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+"
URL_PATTERN = r"https?\S+|\w+\.[A-Za-z]{2,4}\S*"
CURRENCY_PATTERN = r"[£$€₹]"
NUMBER_PATTERN = r"\d+(\.\d+)?"

EMAIL_TOKEN = "normalizedEmail"
URL_TOKEN = "normalizedURL"
CURRENCY_TOKEN = "normalizedCurrency"
NUMBER_TOKEN = "normalizedNumbers"

# Tokens are separated by runs of white space and by each of , . ( ) "
TOKEN_SEPARATOR = r"\s+|[,.()\"]"


def mask_emails(text: Column) -> Column:
    return F.regexp_replace(text, EMAIL_PATTERN, EMAIL_TOKEN)


def mask_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL_PATTERN, URL_TOKEN)


def mask_currency(text: Column) -> Column:
    return F.regexp_replace(text, CURRENCY_PATTERN, CURRENCY_TOKEN)


def mask_numbers(text: Column) -> Column:
    return F.regexp_replace(text, NUMBER_PATTERN, NUMBER_TOKEN)


def normalize(text: Column) -> Column:
    """Mask e-mails, URLs, currency signs and numbers in that order, then lower-case."""
    return F.lower(mask_numbers(mask_currency(mask_urls(mask_emails(text)))))


def tokenize(text: Column) -> Column:
    """Split at white space and simple punctuation, dropping empty pieces."""
    return F.filter(F.split(text, TOKEN_SEPARATOR, -1), lambda t: t != F.lit(""))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and carriage returns too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
