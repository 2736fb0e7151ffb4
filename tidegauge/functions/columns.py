"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, expr, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def lookup(
    key: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``. Entries may be columns."""
    decode_args = (lit(item) for pair in mapping.items() for item in pair)
    return call_function("decode", key, *decode_args, lit(default))


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per variant, adding the variant's fields as columns."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({name}) AS {name}") for name in quote_identifiers(names)]


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names as SQL identifiers, escaping embedded backticks."""
    return ["`{}`".format(name.replace("`", "``")) for name in names]
