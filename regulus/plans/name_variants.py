"""Customers who may be recorded twice under slightly different spellings.

Names are compared without accents, white space and case.  Two of them are near
if one character inserted, deleted or replaced turns one into the other.  Then
they meet without being compared in pairs: every name is listed once for each of
its characters, without that character.  Names that lost the same place and are
equal now differ by a replacement; a name that equals a shortened one differs by
a deletion.  Each pair meets exactly once, so counts and smallest ids per meeting
place add up to the result.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regulus.operators.skew import split_hot_join
from regulus.session import fresh_location

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def folded(name: str | None) -> str | None:
    """A name without accents, white space and case; None if nothing is left."""
    if name is None:
        return None
    parts = unicodedata.normalize("NFD", name)
    return "".join(c for c in parts if c not in WHITE_SPACE and unicodedata.category(c) != "Mn").lower() or None


@F.pandas_udf(StringType())
def fold_names(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def near_names(names: DataFrame) -> DataFrame:
    """For (folded, copies, first) rows, one per name: how many customers have a near name, and the smallest of them.

    Names without near ones are left out.  Shortened names travel as digests.
    """
    digest = lambda text: F.unhex(F.md5(text))
    name, row = F.col("folded"), ("key", "copies", "first")
    keyed = names.withColumn("key", digest(name))

    def without(place):
        letter = F.substring(name, place, F.lit(1))
        # Of equal neighbours one is enough: without either of them the name is the same.
        repeated = (place > 1) & (letter == F.substring(name, F.greatest(place - 1, F.lit(1)), F.lit(1)))
        shorter = F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))
        return F.struct(place.alias("place"), digest(shorter).alias("rest"), (~repeated).alias("counts"))

    shortened = keyed.select(*row, F.inline(F.transform(F.sequence(F.lit(1), F.length(name)), without)))
    whole = keyed.select(*row, F.lit(0).alias("place"), F.col("key").alias("rest"), F.lit(False).alias("counts"))
    meeting = Window.partitionBy("rest")
    replaced = Window.partitionBy("rest", "place")
    lowest_first = replaced.orderBy("first")
    is_whole = F.col("place") == 0
    met = whole.union(shortened).select(
        "key",
        F.when(is_whole, F.sum(F.when(F.col("counts"), F.col("copies"))).over(meeting)).otherwise(
            F.sum("copies").over(replaced) - F.col("copies")).alias("same_length_or_longer"),
        F.when(is_whole, F.min(F.when(F.col("counts"), F.col("first"))).over(meeting)).otherwise(
            F.when(F.row_number().over(lowest_first) == 1, F.lead("first").over(lowest_first))
            .otherwise(F.min("first").over(replaced))).alias("first_of_them"),
        F.when(F.col("counts"), F.max(F.when(is_whole, F.col("copies"))).over(meeting)).alias("shorter"),
        F.when(F.col("counts"), F.max(F.when(is_whole, F.col("first"))).over(meeting)).alias("first_shorter"))
    near = met.groupBy("key").agg(
        F.sum(F.coalesce("same_length_or_longer", F.lit(0)) + F.coalesce("shorter", F.lit(0))).alias("near_name"),
        F.min(F.least("first_of_them", "first_shorter")).alias("first_near"))
    return keyed.join(near.where("near_name > 0"), "key").select("folded", "near_name", "first_near")


def customer_name_variants(customers: DataFrame) -> DataFrame:
    """Customers with an equal or near name: how many others share it, how many are near, and the smallest other id.

    A customer without a name, or with nothing but accents and white space in it,
    matches nobody.
    """
    rows = customers.select("customer_id", fold_names("name").alias("folded")).where("folded is not null")
    names = rows.groupBy("folded").agg(F.count("*").alias("copies"), F.min("customer_id").alias("first"))
    place = fresh_location(customers.sparkSession, "names")  # read several times, so folded and combined only once
    names.write.parquet(place)
    names = customers.sparkSession.read.schema(names.schema).parquet(place)
    known = names.join(near_names(names), "folded", "left").where("copies > 1 or near_name > 0")
    matched = split_hot_join(rows, known, "folded")
    # The first customer of a name needs the second one; only that row is looked up.
    second = (matched.where(F.col("customer_id") > F.col("first")).groupBy("folded").agg(F.min("customer_id").alias("second"), F.min("first").alias("customer_id")))
    same = F.when(F.col("customer_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return matched.join(second, ["folded", "customer_id"], "left").select(
        "customer_id", (F.col("copies") - 1).alias("same_name"), F.coalesce("near_name", F.lit(0)).cast("bigint").alias("near_name"),
        F.least(same, "first_near").alias("first_match"))
