"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document is the set of its distinct four-word shingles.  One hash function
names the shingles; the smallest ``k`` names are its sketch.  Texts with equal
sets are merged first.  Inverted lists of retained names then bring similar
texts together, the sketch of their union estimates the similarity, and links
are confirmed on the full sets.

Similar texts share most of their sketches, so only the rarest names of each
sketch need a list: passages and phrases that many unrelated documents share
drop out.  In each list every text is first compared with one central text.
Texts that end up in another component than the bulk of a list are then
compared with all members that share enough with anything, so no link between
components is missed.
"""

from __future__ import annotations

import math
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import ascii_lower, read_documents, stored

SHINGLE_WORDS = 4
#: Groups of names that are counted apart to bound what two texts have in common.
GROUPS = 32


def shingle_names(text: Column) -> Column:
    """Sorted 64-bit names of the distinct shingles; fewer than four words form one shingle."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def names(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE_WORDS))))
        return (F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
                .when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(words)))
                .otherwise(F.sort_array(F.array_distinct(windows))))

    # binds the words once: a one-element array whose element is used many times;
    # never null, or Spark would compute the names once more in a null filter at the scan
    return F.coalesce(F.get(F.transform(F.array(words), names), F.lit(0)), F.array().cast("array<bigint>"))


def shared_least(size: Column, k: int, similarity: float) -> Column:
    """Names that the sketches of two similar texts have in common at least.

    Exact where both texts fit their sketches; otherwise 5.5 standard
    deviations below the mean, which a pair misses once in ten million.
    """
    sampled = math.floor(k * similarity - 5.5 * math.sqrt(k * similarity * (1 - similarity)))
    return F.when(size <= k * similarity, F.ceil(size * similarity - 1e-9)).otherwise(
        F.least(F.lit(sampled), F.ceil(size * similarity - 1e-9))).cast("int")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of all linked ids; the component is its smallest id.

    Alternates large-star and small-star steps until every id hangs on the
    smallest one it can reach.  Each step is stored, so a lost executor repeats
    one step at most.
    """
    spark = links.sparkSession
    edges = stored(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = summary
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(spark, small.where("u > v").distinct(), "links")


def confirmed(pairs: DataFrame, texts: DataFrame, k: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    The union's sketch decides first: of its ``k`` smallest names, those in
    both sets estimate the similarity; clearly lower ones are let go.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    names = texts.join(needed, texts["doc_id"] == needed["id"], "left_semi").select(
        "doc_id", shingle_names(F.col("text")).alias("names"))
    both = (pairs.join(names.withColumnsRenamed({"doc_id": "a", "names": "names_a"}), "a")
            .join(names.withColumnsRenamed({"doc_id": "b", "names": "names_b"}), "b"))
    union = F.slice(F.sort_array(F.array_union(F.slice("names_a", 1, k), F.slice("names_b", 1, k))), 1, k)
    estimate = F.size(F.array_intersect(F.array_intersect(union, F.slice("names_a", 1, k)), F.slice("names_b", 1, k)))
    margin = 5.5 * math.sqrt(similarity * (1 - similarity) / k)
    common = F.size(F.array_intersect("names_a", "names_b"))
    return both.where(estimate >= (similarity - margin) * F.size(union)).where(
        100 * common >= round(100 * similarity) * (F.size("names_a") + F.size("names_b") - common)).select("a", "b")


def names_in_common(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, common``: how many shingles each text shares with any other of the given texts.

    Counted apart for each of ``GROUPS`` groups of names.  Two texts have no more
    in common than the smaller counts add up to, which rules out most comparisons
    among texts that were edited apart from one original.
    """
    names = texts.join(ids, texts["doc_id"] == ids["id"], "left_semi").select(
        F.col("doc_id").alias("id"), shingle_names(F.col("text")).alias("names"))
    alone = (names.select("id", F.explode_outer("names").alias("name")).groupBy("name")
             .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
             .groupBy("id").agg(F.collect_list("name").alias("alone")))  # one text's names at most
    shared = names.join(alone, "id", "left").select("id", F.when(F.col("alone").isNull(), F.col("names")).otherwise(
        F.array_except("names", "alone")).alias("names"))
    counts = shared.select("id", F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.size(
        F.filter("names", lambda name: F.pmod(name, F.lit(GROUPS)) == g))).alias("common"))
    # rows may share an id: the largest count of each group holds for all of them
    return counts.groupBy("id").agg(F.array(*(F.max(F.get("common", F.lit(g))) for g in range(GROUPS))).alias("common"))


def near_duplicates(docs: DataFrame, k: int = 128, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id that links of at least ``similarity``
    reach, and ``kept`` marks the row that has it.  Texts without words, null
    ones included, are linked with nothing.  Rows that share an id are one
    document; rows with a null id are kept and belong to no component.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    named = texts.select("doc_id", shingle_names(F.col("text")).alias("names"))
    sets = stored(spark, named.select(
        "doc_id", F.size("names").alias("size"), F.xxhash64("names").alias("h1"),
        F.xxhash64(F.lit(1), "names").alias("h2"), F.slice("names", 1, k).alias("sketch")), "sets")
    # equal sets are one class, which its smallest id stands for
    classes = stored(spark, sets.where("size > 0 and doc_id is not null").groupBy("h1", "h2").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "classes")

    names = classes.select("id", "size", F.explode("sketch").alias("name"))
    frequent = names.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = names.join(frequent, "name").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "name"))).alias("names"),  # k at most
        F.sum("texts").alias("weight"))
    # names that only one text has come first in order of rarity
    alone = F.least("size", F.lit(k)) - F.size("names")
    first = F.least("size", F.lit(k)) - shared_least(F.col("size"), k, similarity) + 1 - alone
    lists = stored(spark, shared.where(first > 0).select(
        "id", "size", "weight", F.posexplode("names").alias("place", "entry"), first.alias("first")).select(
        "id", "size", "weight", "entry.name", (F.col("place") < F.col("first")).alias("rare")), "lists")

    # the text whose names are the most common is closest to all others of its kind
    centre = lists.groupBy("name").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"),
                                       F.max_by("size", F.struct("weight", "id")).alias("centre_size"))
    alike = F.least("size", "other_size") >= similarity * F.greatest("size", "other_size")
    pairs = (lists.join(centre.withColumnRenamed("centre_size", "other_size"), "name").where("id != centre").where(alike)
             .groupBy("id", "centre").agg(F.count("*").alias("lists"))
             .groupBy("id").agg(F.max_by("centre", F.struct("lists", "centre")).alias("centre"))
             .select(F.col("id").alias("a"), F.col("centre").alias("b")))
    links = stored(spark, confirmed(stored(spark, pairs, "pairs"), texts, k, similarity), "confirmed")

    found = components(links)
    placed = stored(spark, lists.where("rare").join(found, "id", "left").select(
        "name", "id", "size", F.coalesce("component", "id").alias("component")), "placed")
    bulk = placed.groupBy("name", "component").agg(F.count("*").alias("n")).groupBy("name").agg(
        F.max_by("component", F.struct("n", "component")).alias("bulk"), F.count("*").alias("components"))
    open_lists = placed.join(bulk.where("components > 1"), "name")
    common = names_in_common(open_lists.select("id").distinct(), texts)
    members = open_lists.join(common.withColumn("total", F.aggregate("common", F.lit(0), add)), "id").where(
        F.col("total") >= similarity * F.col("size"))
    own_lists = members.groupBy("id").agg(F.sort_array(F.collect_set("name")).alias("names"))  # k at most
    members = stored(spark, members.join(own_lists, "id").withColumn(
        "earlier", F.expr("slice(names, 1, int(array_position(names, name)) - 1)")).drop("names"), "open-lists")
    apart = members.where("component != bulk")
    others = members.select("name", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "component", "total", "common", "earlier")))
    # two texts meet in the first list that they share, not in each one
    first_shared = ~F.arrays_overlap("earlier", "other_earlier")
    most = F.aggregate(F.zip_with("common", "other_common", lambda a, b: F.least(a, b)), F.lit(0), add)
    needed = similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-6
    open_pairs = (apart.join(others, "name").where("component != other_component")
                  .where(F.least("total", "other_total") >= needed).where(first_shared).where(most >= needed)  # cheapest first
                  .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
    late = confirmed(stored(spark, open_pairs, "open-pairs"), texts, k, similarity)
    found = components(links.union(late))

    linked = (classes.select("h1", "h2", "id").join(found, "id", "left")
              .select("h1", "h2", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.drop("sketch").join(linked, ["h1", "h2"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and verdict of every document."""
    return near_duplicates(read_documents(spark, data_dir))
