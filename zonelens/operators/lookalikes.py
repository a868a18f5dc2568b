"""Names that misspell a watched brand or write it with look-alike characters.

A word and a brand that are one edit apart have a common form once at most one character is taken
out of each. Both sides are filed under all such forms and meet by equality, so no
word is compared with every brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.hosts import clean_host, strip_space
from zonelens.functions.idna_names import decode_hosts
from zonelens.operators.brands import fresh_names, watched_terms
from zonelens.operators.joins import broadcast_if_small
from zonelens.operators.normalize import canonicalize_hosts
from zonelens.session import materialize

# Characters that pass for others: digits and Cyrillic letters, and what they stand for.
PASS_FOR = {"0": "o", "1": "l", "3": "e", "5": "s", "а": "a", "е": "e", "о": "o", "р": "p", "с": "c"}


def folded(text: Column) -> Column:
    """``text`` with look-alike characters, then the pair rn, replaced by what they pass for."""
    return F.replace(F.translate(text, "".join(PASS_FOR), "".join(PASS_FOR.values())), F.lit("rn"), F.lit("m"))


def shortened(text: Column) -> Column:
    """The text itself and all texts with one of its characters left out."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), cut))


def one_edit_apart(a: Column, b: Column) -> Column:
    """One character is added, missing or replaced, or two neighbours are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & swapped)


def brand_lookalikes(names: DataFrame, watch: DataFrame) -> DataFrame:
    """Per name, brand and word of the name that resembles the brand: how it does, and when the name was first seen.

    ``names`` has ``name`` (cleaned) and ``first_seen``. Words lie between dots and hyphens. A word in
    the brand's own spelling is none, nor is a name at or under a domain of the brand.
    """
    brands = watched_terms(watch).where("list = 'brand'").select(F.col("term").alias("brand"), "own")
    brands = brands.withColumn("as_brand", folded(F.col("brand"))).withColumn("form", F.explode(shortened(F.col("as_brand"))))
    coded = F.col("name").contains("xn--")
    names = materialize(names.where(~coded).withColumn("spelled", F.col("name")).unionByName(names.where(coded).withColumn("spelled", decode_hosts("name"))), "names")
    words = names.withColumn("word", F.explode(F.array_distinct(F.split("spelled", r"[.\-]")))).where("word <> ''")
    words = words.withColumn("as_word", folded(F.col("word"))).withColumn("form", F.explode(shortened(F.col("as_word"))))
    kind = F.when(F.col("as_word") == F.col("as_brand"), "lookalike").when(one_edit_apart(F.col("as_word"), F.col("as_brand")), "misspelt")
    found = words.join(broadcast_if_small(brands), "form").where("word <> brand").withColumn("kind", kind).where("kind is not null")
    found = materialize(canonicalize_hosts(found.select("name", "brand", "own", "word", "kind", "first_seen").distinct(), "name"), "lookalikes")
    is_own = F.exists("own", lambda d: (F.col("host") == d) | F.col("host").endswith(F.concat(F.lit("."), d)))
    rows = found.where(~is_own).groupBy(F.col("host").alias("name"), "brand", "word")
    return rows.agg(F.min("kind").alias("kind"), F.min("first_seen").alias("first_seen"))


def seen_names(feeds: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct cleaned names of the domain feeds and of stored answers, with the earliest time of each."""
    asked = answers.select(clean_host("name").alias("name"), F.col("observed_at").alias("first_seen")).where(strip_space("name") != "").where("name <> ''")
    return fresh_names(feeds).unionByName(asked).groupBy("name").agg(F.min("first_seen").alias("first_seen"))
