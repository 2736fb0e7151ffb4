"""Replacing personal data by keyed surrogates, in built-in functions only.

Mentions are found by the patterns of ``entities`` and reduced to entities: a kind and a canonical
value, such as a telephone number's digits. Each entity gets one surrogate for the whole corpus,
drawn from a keyed hash and poured back into the layout and case of every mention. A surrogate keeps
the script, vowels, consonants and digits of its original, a telephone's zone and a surname's
gendered ending; an address stays valid, and card and account numbers get right check digits.

A surrogate that is an original, or that another entity has, is drawn again. Given names cannot
collide: they move one step along a keyed cycle through the names of their script and gender.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    first,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.functions.columns import lookup
from tidegauge.llm import entities
from tidegauge.llm.distributed import count_by_key, salted_join, union_all
from tidegauge.llm.documents import digest, sanitize_text

# After this many draws the format is taken to be crowded, and a surrogate may be longer.
EXACT_FORMAT_ATTEMPTS = 6
MAX_ATTEMPTS = 40

_MENTION_PATTERN = f"{entities.WORD_START}(?:{entities.STRUCTURED_PII_PATTERN}|{entities.PERSON_PATTERN}){entities.WORD_END}"
_NUMERIC_KINDS = ("card", "phone", "ssn")
_HEX_ALPHABETS = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))
_SPANS_TYPE = "array<struct<start:bigint, stop:bigint, kind:string>>"


def replace_personal_data(docs: DataFrame, secret: str | None = None) -> DataFrame:
    """One row per input row: ``doc_id``, the new ``text``, ``n_entities`` and ``surrogate_spans``.

    The spans ``[start, stop)`` count characters of the new text from 0. No original is returned.
    Once a person is named in full or by title, each part of the name is replaced all through that
    text. The same ``secret`` gives the same surrogates, unless a collision forces another draw;
    without one, the key is a digest of the texts with personal data, which only their holder knows.

    Other texts, null ones too, come back unchanged and are never shuffled. Ids may be null or
    repeated. If a format has no free value left, the job stops rather than merge two entities.
    """
    personal = sanitize_text().rlike(
        entities.PII_PREFILTER_PATTERN
    ) & sanitize_text().rlike(_MENTION_PATTERN)
    rows = materialize(_split_at_mentions(docs.filter(personal)), "mentions")
    if secret is None:
        hashes = (
            xxhash64(lit(n), "mentions", "gaps").cast("decimal(38)") for n in (0, 1)
        )
        secret = rows.agg(concat_ws(":", *map(F.sum, hashes))).first()[0]

    mentions = rows.select(
        "row",
        posexplode(zip_with("mentions", "gaps", lambda a, b: struct(a, length(b)))),
    )
    mentions = mentions.select("row", "pos", "col.*").toDF(
        "row", "place", "mention", "gap"
    )
    mentions = _with_entities(mentions.filter(col("mention").isNotNull()))
    distinct = count_by_key(
        mentions, "entity", *(first(n).alias(n) for n in ("kind", "value"))
    )
    table = _assign_surrogates(
        materialize(distinct, "entities"), sha2(lit(secret), 256)
    )

    size = length("new")
    stop = F.sum(col("gap") + size).over(Window.partitionBy("row").orderBy("place"))
    span = struct((col("stop") - size).alias("start"), "stop", "kind").alias("span")
    edits = (
        salted_join(mentions, table, "entity", ["row"])
        .select("row", "place", "gap", "kind", _apply_mention_format().alias("new"))
        .withColumn("stop", stop)
        .groupBy("row")
        .agg(sort_array(collect_list(struct(span, "new"))).alias("edits"))
    )
    pieces = zip_with("gaps", "edits.new", lambda gap, new: concat_ws("", gap, new))
    no_spans = array().cast(_SPANS_TYPE)
    changed = rows.join(edits, "row", "left")
    changed = changed.select(
        "doc_id", array_join(pieces, ""), coalesce("edits.span", no_spans)
    )
    unchanged = docs.filter(~personal).select("doc_id", "text", no_spans.alias("spans"))
    return unchanged.union(changed).select(
        "doc_id",
        "text",
        F.size("spans").cast("bigint").alias("n_entities"),
        col("spans").alias("surrogate_spans"),
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Each text, under a ``row`` number, as its ``mentions`` and the ``gaps`` around them."""
    person = entities.WORD_START + entities.PERSON_PATTERN + entities.WORD_END
    people = array_join(regexp_extract_all("text", lit(person), 0), " ")
    names = regexp_extract_all(people, lit(entities.NAME_WORD_PATTERN), 0)
    names = array_except(names, lit(list(entities.TITLES)))
    choices = concat_ws("|", lit(entities.STRUCTURED_PII_PATTERN), names)
    pattern = concat(
        lit(f"{entities.WORD_START}(?:"), choices, lit(f"){entities.WORD_END}")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "pattern", pattern
    )
    return texts.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_extract_all("text", "pattern", 0).alias("mentions"),
        split("text", col("pattern")).alias("gaps"),
    )


def _with_entities(mentions: DataFrame) -> DataFrame:
    """Each mention's ``kind``, its canonical ``value``, and the ``entity`` that both name."""
    mention = col("mention")
    kind = _case_when(
        [
            (mention.rlike(f"^(?:{form})$"), name)
            for name, form in entities.FORMAT_PATTERNS.items()
        ]
        + [(_name_pool(lower(mention)).isNotNull(), "given_name")]
        + [(mention.rlike(f"^{entities.NAME_WORD_PATTERN}$"), "surname")]
    ).otherwise("secret")
    digits = regexp_replace(mention, r"\D", "")
    # A number of ten digits without a country code is North American.
    national = (
        (col("kind") == "phone") & ~mention.startswith("+") & (length(digits) == 10)
    )
    value = (
        when(national, concat(lit("1"), digits))
        .when(col("kind").isin(*_NUMERIC_KINDS), digits)
        .otherwise(lower(F.replace(mention, lit(" "))))
    )
    named = mentions.withColumn("kind", kind).withColumn("value", value)
    return named.withColumn("entity", digest(concat_ws(":", "kind", "value")))


def _assign_surrogates(distinct: DataFrame, key: Column) -> DataFrame:
    """``entity``, ``uses`` and a ``surrogate`` that no other entity has or is."""
    is_given = col("kind") == "given_name"
    assigned = [
        distinct.filter(is_given).withColumn("surrogate", _next_given_name(key))
    ]
    pending = distinct.filter(~is_given)
    taken = distinct.select(col("value").alias("surrogate"))
    for draw in range(MAX_ATTEMPTS):
        seed = sha2(concat_ws(":", key, lit(draw), "kind", "value"), 256)
        drawn = pending.withColumn("seed", seed).withColumn(
            "surrogate", _generate_candidate(draw)
        )
        winners = (
            materialize(drawn.drop("seed"), "surrogate-draws")
            .filter(_name_pool(col("surrogate")).isNull())
            .groupBy("surrogate")
            .agg(F.min(struct(*distinct.columns)).alias("winner"))
            .join(taken, "surrogate", "left_anti")
        )
        assigned.append(
            materialize(winners.select("winner.*", "surrogate"), "surrogate-winners")
        )
        taken = taken.union(assigned[-1].select("surrogate"))
        pending = materialize(
            pending.join(assigned[-1], "entity", "left_anti"), "entities"
        )
        if pending.isEmpty():
            table = union_all(assigned).select("entity", "uses", "surrogate")
            return materialize(table, "surrogates")
    raise InputError(
        f"No free surrogate is left for an entity of the kind {pending.first().kind}."
    )


def _case_when(cases: list[tuple[Column, object]]) -> Column:
    return reduce(lambda chain, case: chain.when(*case), cases, F)


def _name_pool(name: Column) -> Column:
    """The given names of this one's script and gender; null if it is no given name."""
    pools = (split(lit(names), r"\s+") for names in entities.GIVEN_NAMES.values())
    return _case_when([(array_contains(pool, name), pool) for pool in pools])


def _next_given_name(key: Column) -> Column:
    keyed = transform(
        _name_pool(col("value")),
        lambda name: struct(
            sha2(concat(key, name), 256).alias("order"), name.alias("name")
        ),
    )
    cycle = sort_array(keyed)["name"]
    return get(cycle, (array_position(cycle, col("value")) % F.size(cycle)).cast("int"))


def _generate_candidate(draw: int) -> Column:
    """A surrogate of the entity's kind and format, from the random ``seed``."""
    value = col("value")
    extra = max(0, draw + 1 - EXACT_FORMAT_ATTEMPTS)
    longer = concat(repeat(substring(value, 1, 2), extra), value)
    wider = regexp_replace(value, r":\w+", ":0a0a") if extra else value
    card = _randomize_chars(
        left(value, length(value) - 1), head=r"\d", alphabets=_HEX_ALPHABETS
    )
    candidates = {
        "email": _randomize_chars(longer, tail=r"\.\p{L}+"),
        "ip": _generate_ipv4_address(any_width=extra > 0),
        "ipv6": _randomize_chars(wider, head=r"\w{4}", alphabets=_HEX_ALPHABETS),
        "mac": _randomize_chars(value, alphabets=_HEX_ALPHABETS),
        "iban": _generate_iban(),
        "card": concat(card, _luhn_digit(card)),
        "phone": _randomize_chars(value, head=r"[17]|\d\d", alphabets=_HEX_ALPHABETS),
        "access_key": _randomize_chars(value, head="akia"),
        "surname": _randomize_chars(
            longer, tail=f"(?<=..)(?:{entities.GENDERED_ENDINGS})"
        ),
    }
    secret = when(
        value.rlike("^[0-9a-f]+$"), _randomize_chars(value, alphabets=_HEX_ALPHABETS)
    )
    return lookup("kind", candidates, secret.otherwise(_randomize_chars(value)))


def _random_index(place: Column, count: Column) -> Column:
    return pmod(xxhash64("seed", place), count).cast("int")


def _randomize_chars(
    value: Column, head: str = "", tail: str = "", alphabets=entities.ALPHABETS
) -> Column:
    """Each letter and digit replaced by one of its sort, but for the patterns at head and tail."""

    def replace(char: Column, place: Column) -> Column:
        alphabet = _case_when(
            [(char.rlike(sort), letters) for sort, letters in alphabets]
        )
        alphabet = alphabet.otherwise(char)
        return substring(alphabet, _random_index(place, length(alphabet)) + 1, 1)

    parts = f"^({head})(.+?)({tail}|)$"
    before, middle, after = (regexp_extract(value, parts, group) for group in (1, 2, 3))
    return concat(before, array_join(transform(split(middle, ""), replace), ""), after)


def _generate_ipv4_address(any_width: bool) -> Column:
    def replace(octet: Column, place: Column) -> Column:
        if any_width:
            return _random_index(place, lit(256)).cast("string")
        low = lookup(length(octet), {1: 0, 2: 10}, 100)
        return (
            low + _random_index(place, lookup(length(octet), {1: 10, 2: 90}, 156))
        ).cast("string")

    return array_join(transform(split("value", r"\."), replace), ".")


def _generate_iban() -> Column:
    """An IBAN with the same country and letters, other digits, and the check digits for them."""

    def shifted_in(rest: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (rest * when(number > 9, 100).otherwise(10) + number) % 97

    country = substring("value", 1, 2)
    account = _randomize_chars(substr("value", lit(5)), alphabets=_HEX_ALPHABETS[:1])
    remainder = aggregate(split(concat(account, country), ""), lit(0), shifted_in)
    return format_string("%s%02d%s", country, 98 - remainder * 100 % 97, account)


def _luhn_digit(digits: Column) -> Column:
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, place: digit.cast("int") * (2 - place % 2),
    )
    total = aggregate(
        terms, lit(0), lambda rest, n: rest + when(n > 9, n - 9).otherwise(n)
    )
    return pmod(-total, lit(10)).cast("string")


def _apply_mention_format() -> Column:
    """The ``surrogate`` in the layout and the case of the ``mention``."""
    mention = col("mention")
    surrogate = col("surrogate")
    digits = regexp_replace(surrogate, r"\D", "")

    def digit(char: Column, place: Column) -> Column:
        from_end = regexp_count(substr(mention, place + 1), lit(r"\d"))
        return when(char.rlike(r"\d"), substring(digits, -from_end, 1)).otherwise(char)

    def letter(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    chars = split(mention, "")
    numeric = when(col("kind").isin(*_NUMERIC_KINDS, "iban"), transform(chars, digit))
    return array_join(
        numeric.otherwise(zip_with(chars, split(surrogate, ""), letter)), ""
    )
