"""Find the ticket and subscriber rows of one person although fields are misspelt or missing.

Rows with the same name, e-mail, tax id and phone are one profile, so that a customer with very
many rows is compared once. Two profiles are compared if they share a telling value: one that at
most ``TELLING`` profiles have. A placeholder such as ``n@o.com`` in a third of all rows tells
nothing and brings no profiles together, and the work grows with the number of profiles.

How much an equal, close or different field says is learned from the rows. Pairs whose other
fields agree show how often the field agrees within a person; pairs taken at random show how often
it does between strangers. The logarithms of these ratios add up to the odds that a pair is one
person. No row needs to be labelled.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold_accents, java_trim
from quarry.operators.graph import connected_components
from quarry.session import checkpoint_dir

FIELDS = ["name", "email", "tax_id", "phone"]
KEYS = ["source", "file_name", "line_no"]
#: The most profiles that share a value which still points to a person, and edits between close values.
TELLING, CLOSE_EDITS = 100, 2
#: The probability from which two profiles are linked.
LEAST_PROBABILITY = 0.9
#: Agreement of a field within a person, and how many pairs this first guess counts for.
LEVELS = {"equal": 0.8, "close": 0.1, "other": 0.1}
GUESS_PAIRS = 10
#: Strangers are paired within groups of about this many profiles.
GROUP = 100_000


def contact_rows(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """The rows of both typed exports with the fields that describe a person, spelled alike."""
    def alike(text: Column) -> Column:
        plain = java_trim(F.upper(fold_accents(text)))
        return F.when(plain != "", plain)

    cpf = F.col("cpf")
    ours = records.select(F.lit("subscriber").alias("source"), "file_name", "line_no", alike(F.col("name")).alias("name"),
                          alike(F.col("email")).alias("email"), "tax_id", F.concat("area_code", "msisdn").alias("phone"))
    theirs = tickets.select(F.lit("ticket").alias("source"), "file_name", "line_no", alike(F.col("nome")).alias("name"),
                            alike(F.col("email")).alias("email"),
                            F.when(F.length(cpf) < 11, F.lpad(cpf, 11, "0")).otherwise(cpf).alias("tax_id"),
                            F.col("telefone").alias("phone"))
    return ours.union(theirs)


def _agreement(field: str) -> Column:
    a, b = F.col(f"_a.{field}"), F.col(f"_b.{field}")
    return (F.when(a == b, "equal").when(F.levenshtein(a, b, CLOSE_EDITS) >= 0, "close")
            .when(a.isNotNull() & b.isNotNull(), "other").otherwise("missing").alias(field))


def _compared(pairs: DataFrame) -> DataFrame:
    """Profiles ``_a`` and ``_b`` by their ids, and how each field agrees."""
    return pairs.select(F.col("_a.id").alias("src"), F.col("_b.id").alias("dst"), *map(_agreement, FIELDS))


def telling_pairs(profiles: DataFrame) -> DataFrame:
    """The pairs of profiles that share a telling value, compared."""
    value = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS]))
    held = profiles.select(F.struct("id", *FIELDS).alias("_a"), value.alias("_v")).where("_v.value IS NOT NULL").select(
        "_a", "_v.field", "_v.value")
    telling = held.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, TELLING)).drop("n")
    held = held.join(telling, ["field", "value"])
    return _compared(held.join(held.withColumnRenamed("_a", "_b"), ["field", "value"]).where("_a.id < _b.id")).distinct()


def stranger_pairs(profiles: DataFrame, count: int) -> DataFrame:
    """Each profile with the next one in the order of their hashed ids, compared."""
    group = F.pmod(F.xxhash64("id"), F.lit(count // GROUP + 1))
    following = F.lead(F.struct("id", *FIELDS)).over(Window.partitionBy(group).orderBy("id"))
    return _compared(profiles.select(F.struct("id", *FIELDS).alias("_a"), following.alias("_b")).where("_b IS NOT NULL"))


def field_weights(pairs: DataFrame, strangers: DataFrame) -> dict[tuple[str, str], float]:
    """The binary logarithm of how much more often each agreement occurs within a person."""
    def counted(table: DataFrame, others: int) -> dict[str, int]:
        def agree(field: str) -> Column:
            return sum(((F.col(f) == "equal").cast("int") for f in FIELDS if f != field), F.lit(0)) >= others
        return table.agg(*[F.count_if((F.col(f) == level) & agree(f)).alias(f"{f} {level}")
                           for f in FIELDS for level in LEVELS]).first().asDict()

    same, apart = counted(pairs, 2), counted(strangers, 0)
    weights = {}
    for f in FIELDS:
        within, between = (sum(c[f"{f} {level}"] for level in LEVELS) for c in (same, apart))
        for level, guess in LEVELS.items():
            m = (same[f"{f} {level}"] + GUESS_PAIRS * guess) / (within + GUESS_PAIRS)
            weights[f, level] = log2(m * (between + 1.5) / (apart[f"{f} {level}"] + 0.5))
    return weights


def link_people(rows: DataFrame) -> DataFrame:
    """Give every row (``source, file_name, line_no`` and the four fields) its person.

    Returns the keys, ``person_id``, equal for all rows of a person, and ``probability``, that of
    the surest link of the row's profile to another spelling, NULL where there is none. Rows without
    any of the fields are persons of their own.
    """
    checkpoint_dir(rows.sparkSession)
    empty = F.coalesce(*FIELDS).isNull()
    own = F.when(empty, F.struct(*KEYS))
    rows = rows.select(*KEYS, *FIELDS, F.sha2(F.to_json(F.struct(*FIELDS, own.alias("row"))), 256).alias("id"))
    profiles = rows.where(~empty).select("id", *FIELDS).distinct().checkpoint()
    count = profiles.count()
    pairs = telling_pairs(profiles).checkpoint()
    weights = field_weights(pairs, stranger_pairs(profiles, count))
    score = sum((F.when(F.col(f) == level, weight).otherwise(0.0) for (f, level), weight in weights.items()), F.lit(0.0))
    # Before anything is compared, a profile is as likely to belong to one given other as to any.
    odds = F.pow(F.lit(2.0), score - log2(max(count, 1)))
    links = (pairs.select("src", "dst", (odds / (1 + odds)).alias("probability"))
             .where(F.col("probability") >= LEAST_PROBABILITY).checkpoint())
    people = connected_components(profiles.select("id"), links.select("src", "dst"))
    surest = links.select(F.explode(F.array("src", "dst")).alias("id"), "probability").groupBy("id").agg(
        F.max("probability").alias("probability"))
    return (rows.select(*KEYS, "id").join(people.join(surest, "id", "left"), "id", "left")
            .select(*KEYS, F.coalesce("component", "id").alias("person_id"), "probability"))
