"""Map export columns to roles and normalize exports to the standard schemas.

Normalized subscriptions have ``subscription_id, account_id, start_date, end_date, mrr``.
Normalized churn has ``churn_date`` and at most one join key to subscriptions: ``subscription_id``
if the export has it, otherwise ``account_id`` if present.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    lower,
    raise_error,
    regexp_replace,
    to_date,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import StringType

from tidegauge.errors import InputError
from tidegauge.functions.numbers import MONEY_TYPE, parse_amount
from tidegauge.functions.text import NON_SLUG_PATTERN

# Column names used by billing systems, keyed by file stem and role, in order of preference.
_ACCOUNT_COLUMN_CANDIDATES = ("account_id", "customer_id", "account", "tenant_id")
COLUMN_CANDIDATES = {
    "subscription": {
        "subscription": ("subscription_id", "id", "sub_id"),
        "account": _ACCOUNT_COLUMN_CANDIDATES,
        "start": ("start_date", "subscription_start", "created_at", "signup_date"),
        "amount": (
            "mrr",
            "mrr_amount",
            "monthly_recurring_revenue",
            "monthly_fee",
            "price",
        ),
        "end": ("end_date",),
    },
    "churn": {
        "subscription": ("subscription_id", "sub_id"),
        "account": _ACCOUNT_COLUMN_CANDIDATES,
        "date": ("churn_date", "cancelled_at", "canceled_at", "event_date", "date"),
    },
}
REQUIRED_ROLES = {
    "subscription": ("subscription", "account", "start", "amount"),
    "churn": ("date",),
}
FILE_STEMS = tuple(COLUMN_CANDIDATES)

SUBSCRIPTION_SCHEMA = f"subscription_id string, account_id string, start_date date, end_date date, mrr {MONEY_TYPE}"

INVALID_DATE_MESSAGE = "Unreadable date"

# Missing-value markers written by spreadsheets and data tools; compared in lowercase.
NULL_TOKENS = ("", "n/a", "#n/a", "na", "<na>", "nan", "nat", "none", "null")

# A plain cast would also parse a bare number, such as a spreadsheet date serial, as a year.
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d?(?:-\d\d?(?:[ T].*)?)?\z"
# Tried after ISO dates. Slash-separated dates starting with one or two digits are month-first.
_FALLBACK_DATE_FORMATS = (
    "yyyy/M/d",
    "M/d/yyyy",
    "yyyyMMdd",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "d-MMM-yyyy",
)
_TIME_OF_DAY_PATTERN = r"[ T]\d{1,2}:\d\d.*"


def normalize_header(header: str) -> str:
    """Normalize a header for candidate matching: `` MRR (USD) `` becomes ``mrr_usd``."""
    return re.sub(NON_SLUG_PATTERN, "_", header.lower()).strip("_")


def normalize_headers(headers: Sequence[str], stem: str) -> list[str]:
    """Normalize an export's headers, raising ``InputError`` if the result has duplicates."""
    column_names = [normalize_header(header) for header in headers]
    duplicates = [name for name, count in Counter(column_names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"The {stem} table has more than one column named {duplicates[0]!r}."
        )
    return column_names


def format_missing_role_message(stem: str, role: str) -> str:
    """Build an error message listing the accepted column names for a missing role."""
    return f"The {stem} table has no {role} column (tried {', '.join(COLUMN_CANDIDATES[stem][role])})."


def resolve_roles(column_names: Sequence[str], stem: str) -> dict[str, str]:
    """Map each role to its first candidate in ``column_names``; raise if a required role has none."""
    role_columns = {}
    for role, candidates in COLUMN_CANDIDATES[stem].items():
        matches = [name for name in candidates if name in column_names]
        if matches:
            role_columns[role] = matches[0]
        elif role in REQUIRED_ROLES[stem]:
            raise InputError(
                f"{format_missing_role_message(stem, role)} It has {', '.join(column_names)}."
            )
    return role_columns


def normalize_subscriptions(
    df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert a subscription export to the standard schema. Non-numeric amounts become 0."""
    df, role_columns = _resolve(df, "subscription")
    end_date = (
        _parse_date_column(df, role_columns["end"])
        if "end" in role_columns
        else lit(None).cast("date")
    )
    return df.select(
        col(role_columns["subscription"]).alias("subscription_id"),
        col(role_columns["account"]).alias("account_id"),
        _parse_date_column(df, role_columns["start"]).alias("start_date"),
        end_date.alias("end_date"),
        parse_amount(role_columns["amount"]).alias("mrr"),
        *extra_columns,
    )


def normalize_churn(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Convert a churn export to the standard schema."""
    df, role_columns = _resolve(df, "churn")
    key_roles = [role for role in ("subscription", "account") if role in role_columns]
    join_key = [col(role_columns[role]).alias(f"{role}_id") for role in key_roles[:1]]
    return df.select(
        *join_key,
        _parse_date_column(df, role_columns["date"]).alias("churn_date"),
        *extra_columns,
    )


def _resolve(df: DataFrame, stem: str) -> tuple[DataFrame, dict[str, str]]:
    column_names = normalize_headers(df.columns, stem)
    renamed_df = df if column_names == df.columns else df.toDF(*column_names)
    return renamed_df, resolve_roles(column_names, stem)


def _parse_date_column(df: DataFrame, column_name: str) -> Column:
    """Parse a column as dates. ``NULL_TOKENS`` become null; other unparseable text raises."""
    if not isinstance(df.schema[column_name].dataType, StringType):
        return to_date(column_name)
    text = trim(column_name)
    date_text = regexp_replace(text, _TIME_OF_DAY_PATTERN, "")
    fallback_dates = [
        try_to_date(date_text, date_format) for date_format in _FALLBACK_DATE_FORMATS
    ]
    parse_error = raise_error(
        format_string(f"{INVALID_DATE_MESSAGE} '%s' in column {column_name}.", text)
    )
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return when(
        ~lower(text).isin(*NULL_TOKENS),
        coalesce(iso_date, *fallback_dates, parse_error),
    )
