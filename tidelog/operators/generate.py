"""Repeatable synthetic sales data.

Every value is a function of ``(seed, column, id)`` only: a draw is the first
8 hex digits of ``md5("<seed>:<column>:<id>")`` read as a number.  Unlike
``rand(seed)``, which follows the partition layout, the same seed therefore
gives the same rows on any cluster and any partition count.  Names are built
from invented syllables and words, so no value belongs to a real person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Invented syllables for person names.
SYLLABLES = [
    "ba", "be", "ca", "da", "de", "fa", "ga", "la", "le", "li", "lo", "ma", "me", "mi",
    "na", "ne", "no", "pa", "pe", "qui", "ra", "re", "ri", "sa", "se", "ta", "te", "to",
    "va", "vi", "xa", "za",
]
# Words for invented product names: a quality, a material and an object.
QUALITIES = ["Bright", "Calm", "Compact", "Daily", "Gentle", "Handy", "Light", "Quiet", "Sturdy", "Tiny"]
MATERIALS = ["Bamboo", "Ceramic", "Cotton", "Glass", "Linen", "Oak", "Steel", "Stone", "Wool", "Cork"]
OBJECTS = ["Bottle", "Bowl", "Clock", "Kettle", "Lamp", "Mug", "Planter", "Shelf", "Stool", "Tray"]
# Mail domains reserved for examples and tests.
DOMAINS = ["example.com", "example.org", "example.net", "mail.invalid", "post.test"]
PASSWORD_CHARS = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!#$%&*"


def draw(seed: int, column: str, id_col: Column) -> Column:
    """A non-negative 32-bit draw from ``(seed, column, id)``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, column: str, id_col: Column, low: int, high: int | Column) -> Column:
    """An integer uniform in ``low..high``, bounds included."""
    span = (F.lit(high) if isinstance(high, int) else high) - F.lit(low) + F.lit(1)
    return (F.lit(low) + F.pmod(draw(seed, column, id_col), span)).cast("bigint")


def pick(seed: int, column: str, id_col: Column, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(draw(seed, column, id_col), F.lit(len(words))) + 1).cast("int"))


def _word(seed: int, column: str, id_col: Column, parts: int) -> Column:
    return F.initcap(F.concat(*[pick(seed, f"{column}{i}", id_col, SYLLABLES) for i in range(parts)]))


def with_ids(ids: DataFrame, start_after: Column) -> DataFrame:
    """``ids`` is ``spark.range(1, n + 1)``; ids become ``start_after + 1 .. start_after + n``."""
    return ids.select((F.col("id") + start_after).cast("bigint").alias("id"))


def generate_users(ids: DataFrame, seed: int) -> DataFrame:
    """Users with invented names, an email with one @ and a random password."""
    i = F.col("id")
    first = _word(seed, "first", i, 2)
    last = _word(seed, "last", i, 3)
    email = F.concat(
        F.lower(first), F.lit("."), F.lower(last), uniform_int(seed, "mailno", i, 1, 999).cast("string"),
        F.lit("@"), pick(seed, "domain", i, DOMAINS),
    )
    chars = F.array(*[F.lit(c) for c in PASSWORD_CHARS])
    length = 10 + F.pmod(draw(seed, "pwlen", i), F.lit(7))
    password = F.array_join(
        F.slice(
            F.array(
                *[
                    F.element_at(chars, (F.pmod(draw(seed, f"pw{k}", i), F.lit(len(PASSWORD_CHARS))) + 1).cast("int"))
                    for k in range(16)
                ]
            ),
            1,
            length.cast("int"),
        ),
        "",
    )
    return ids.select("id", F.concat_ws(" ", first, last).alias("name"), email.alias("email"), password.alias("password"))


def generate_products(ids: DataFrame, seed: int) -> DataFrame:
    """Products with invented names and a price in whole cents from 10.00 to 100.00."""
    i = F.col("id")
    name = F.concat_ws(
        " ", pick(seed, "quality", i, QUALITIES), pick(seed, "material", i, MATERIALS), pick(seed, "object", i, OBJECTS)
    )
    cents = F.lit(1000) + F.pmod(draw(seed, "price", i), F.lit(9001))
    return ids.select("id", name.alias("name"), (cents / F.lit(100)).cast("double").alias("price"))


def generate_orders(ids: DataFrame, seed: int, n_users: int | Column, n_products: int | Column) -> DataFrame:
    """Orders whose parents are uniform in ``1..n_users`` and ``1..n_products``."""
    i = F.col("id")
    return ids.select(
        "id",
        uniform_int(seed, "user_id", i, 1, n_users).alias("user_id"),
        uniform_int(seed, "product_id", i, 1, n_products).alias("product_id"),
        uniform_int(seed, "quantity", i, 1, 5).cast("int").alias("quantity"),
    )
