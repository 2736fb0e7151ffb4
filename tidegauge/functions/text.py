"""String normalization for user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

from tidegauge.functions.columns import ColumnOrName

NON_SLUG_PATTERN = "[^a-z0-9]+"


def slug(text: ColumnOrName) -> Column:
    """Lowercase text and join its ASCII alphanumeric tokens with single underscores."""
    return btrim(regexp_replace(lower(text), NON_SLUG_PATTERN, "_"), lit("_"))


def normalize_category(text: ColumnOrName) -> Column:
    """Trim and lowercase a category for comparison."""
    return lower(trim(text))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; return null if the result is empty."""
    trimmed = regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)
    return nullif(trimmed, lit(""))


def title_case(name: ColumnOrName) -> Column:
    """Convert snake_case to words, capitalizing each run of letters: seats_30d -> Seats 30D."""
    tokens = regexp_extract_all(translate(name, "_", " "), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")
