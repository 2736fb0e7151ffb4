"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "uses",
    "size",
    "node",
    "kept",
    "count",
    "_salt",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random words that are very unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéß", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and long texts, and duplicate ids and rows (ids from 9000)."""
    rng = random.Random(9)
    duplicate_text = random_text(rng, 90)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\v\f "),
        (9003, "x"),
        (9004, "\x00 日本語 😀  ▁ end\r\n"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 70)),
        (9006, random_text(rng, 70)),
        (9007, "\n".join(random_text(rng, 100) for _ in range(200))),
        (None, random_text(rng, 60)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, plus columns with conflicting names."""
    docs = create_df(
        spark, f"doc_id bigint, text string{extra_schema}", rows
    ).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of rows, converting lists to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
