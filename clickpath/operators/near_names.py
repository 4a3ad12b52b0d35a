"""Product names that differ only slightly."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions import stored

#: Share of common parts from which two names count as nearly equal.
MIN_SIMILARITY = 0.6

#: Keeps rounding from raising a bound.
_TINY = 1e-9


def _form(name: str) -> Column:
    """The name in Unicode form NFC and lower case."""

    @F.arrow_udf("string")
    def form(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else unicodedata.normalize("NFC", v).lower() for v in values.to_pylist()], pa.string())

    return form(name)


def _parts(form: Column) -> Column:
    """The distinct runs of three characters; a shorter text is its own only part."""
    runs = F.transform(F.sequence(F.lit(1), F.length(form) - 2), lambda i: F.substring(form, i, F.lit(3)))
    return F.when(F.length(form) < 3, F.array(form)).otherwise(F.array_distinct(runs))


def similar_forms(forms: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All pairs of different texts in the column ``form`` that share enough of their parts.

    Columns: ``form, otherForm, similarity``, each pair once, with the text first that has
    fewer parts.

    The parts of a text are put in order of how rare they are. Two similar texts must then
    share one of their first few parts, at places that leave enough parts to share behind them,
    so texts only meet over their rarest parts and no others are compared.
    """
    parts = forms.select("form", F.explode(_parts(F.col("form"))).alias("part"))
    texts = parts.groupBy("part").agg(F.count("*").alias("texts"))
    ordered = stored(
        parts.join(texts, "part").groupBy("form").agg(F.sort_array(F.collect_list(F.struct("texts", "part"))).getField("part").alias("parts")), "name-parts"
    )
    of_both = min_similarity / (1 + min_similarity)  # what two similar texts share of their parts, counted together

    def heads(least_shared: float) -> DataFrame:
        """Each text under the parts that cannot all be missing from one that shares so much of it."""
        size = F.size("parts")
        first = size - F.ceil(size * least_shared - _TINY).cast("int") + 1
        return ordered.select("form", "parts", size.alias("size"), F.posexplode(F.slice("parts", F.lit(1), first)).alias("place", "part"))

    a, b = heads(2 * of_both).alias("a"), heads(min_similarity).alias("b")
    behind = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    total = F.col("a.size") + F.col("b.size")
    common = F.array_intersect("a.parts", "b.parts")
    similarity = F.size(common) / (total - F.size(common))
    # The cheap conditions come first; texts that share several parts are compared at the first only.
    pairs = a.join(
        b,
        (F.col("a.part") == F.col("b.part"))
        & (behind >= total * of_both - _TINY)
        & (F.struct("a.size", "a.form") < F.struct("b.size", "b.form"))
        & (similarity >= min_similarity)
        & (common[0] == F.col("a.part")),
    )
    return pairs.select(F.col("a.form").alias("form"), F.col("b.form").alias("otherForm"), similarity.alias("similarity"))


def near_equal_product_names(events: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of product names that are nearly equal, with the clicks of each.

    Columns: ``product, otherProduct, similarity, clicks, otherClicks``, each pair once, with
    the name first that comes first in code point order. ``similarity`` is the number of runs of
    three characters that both names hold over the number that either holds, after Unicode
    form NFC and lower case. Names that differ in nothing else have similarity 1.
    """
    clicks = events.where(F.col("product").isNotNull()).groupBy("product").agg(F.count("*").alias("clicks"))
    names = stored(clicks.withColumn("form", _form("product")), "product-names")
    pairs = similar_forms(names.select("form").distinct(), min_similarity)
    one = names.select("form", F.struct("product", "clicks").alias("one"))
    other = names.select(F.col("form").alias("otherForm"), F.struct("product", "clicks").alias("other"))
    across = pairs.join(one, "form").join(other, "otherForm").select("one", "other", "similarity")
    same = one.join(other, F.col("form") == F.col("otherForm")).where("one.product < other.product").select("one", "other", F.lit(1.0).alias("similarity"))
    both = across.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "similarity").unionByName(
        same.select(F.col("one").alias("a"), F.col("other").alias("b"), "similarity")
    )
    return both.select(
        F.col("a.product").alias("product"), F.col("b.product").alias("otherProduct"), "similarity", F.col("a.clicks").alias("clicks"), F.col("b.clicks").alias("otherClicks")
    )
