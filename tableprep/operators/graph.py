"""String-similarity edges and connected components, distributed and without all-pairs joins.

Edges between strings at Levenshtein distance exactly 1 come from deletion keys, so the
number of rows is linear in the total length of the strings (each row holds a whole variant):

* substitution: two strings of equal length that become equal after deleting the character at
  the same position i differ in exactly that position, so every member of the group keyed by
  (position, string without it) is at distance 1 from every other. The group is linked as a
  star to its smallest member, which connects it without listing its pairs;
* insertion or deletion: a string s and a string t with t equal to s minus one character.

Components come from alternating star steps, whose rounds grow with the logarithm of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _deletions(strings: DataFrame, col: str, name: str) -> DataFrame:
    """(name, len, pos, variant): each string with the character at each position removed."""
    pos = F.explode(F.sequence(F.lit(1), F.length(col))).alias("pos")
    with_pos = strings.select("*", F.length(col).alias("len"), pos)
    variant = F.concat(F.expr(f"substring({col}, 1, pos - 1)"), F.expr(f"substring({col}, pos + 1)"))
    return with_pos.select(name, "len", "pos", variant.alias("variant"))


def edit_distance_one_edges(strings: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Edges (src, dst) connecting distinct strings of ``col`` at Levenshtein distance 1.

    Every string contributes its deletion variants and itself, keyed by the variant text, and
    one shuffle on that key brings together everything that can be one edit apart: within a
    (variant, position) group all members differ by one substitution and are linked to the
    group's smallest member; a string equal to the variant is linked to every member that
    becomes it by one deletion. A key holds at most (variant length + 1) x alphabet strings,
    so the windows over it are bounded by the text, not by the number of rows.

    ``name`` may be a column with a number for each distinct string. The edges then connect these
    numbers, and only they are shuffled beside the variants.
    """
    name = name or col
    distinct = strings.select(*{col: 0, name: 0}).where(F.col(col).isNotNull()).distinct()
    dels = _deletions(distinct, col, name)
    whole = distinct.select(name, F.length(col).alias("len"), F.lit(0).alias("pos"), F.col(col).alias("variant"))
    keyed = dels.unionByName(whole)
    is_whole = F.col("pos") == 0
    by_variant = Window.partitionBy("variant")
    by_group = Window.partitionBy("variant", "len", "pos")
    hubs = keyed.select(
        name, is_whole.alias("__whole"),
        F.max(F.when(is_whole, F.col(name))).over(by_variant).alias("__equal"),
        F.min(name).over(by_group).alias("__sub"))
    substitution = hubs.where(~F.col("__whole") & (F.col(name) != F.col("__sub"))).select(
        F.col(name).alias("src"), F.col("__sub").alias("dst"))
    deletion = hubs.where(~F.col("__whole") & F.col("__equal").isNotNull()).select(
        F.col(name).alias("src"), F.col("__equal").alias("dst"))
    return substitution.unionByName(deletion).distinct()


def _signature(edges: DataFrame) -> tuple:
    """A row count and an order-free hash of the edges: equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.hash("dst", "src"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex of its connected component.

    ``vertices`` has one column ``vertex``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each round takes two steps over the edges. In the first, every vertex hands its larger
    neighbours to the smallest vertex that it knows; in the second, its smaller ones. Components
    shrink to stars around their smallest vertex in a number of rounds that grows with the
    logarithm of their size, and the loop ends when a round changes no edge. A vertex with very
    many neighbours only meets them in joins, whose large partitions adaptive execution splits.
    Each round's edges are checkpointed to the cluster's checkpoint folder.
    """
    own = edges.where(F.col("src") != F.col("dst"))
    stars = own.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before, now = None, _signature(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
        larger = both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("least"))
        handed = larger.join(least, "src").where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        stars = handed.unionByName(least.select("src", F.col("least").alias("dst"))).distinct().checkpoint()
        before, now = now, _signature(stars)
    return (vertices.select("vertex").join(stars.select(F.col("src").alias("vertex"), F.col("dst").alias("component")), "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
