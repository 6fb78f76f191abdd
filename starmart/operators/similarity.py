"""Match texts within edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.operators.graphs import connected_components
from starmart.operators.skew import (
    lookup,
    lookup_each,
    shuffle_partition_count,
    with_group_aggregates,
)
from starmart.workspace import prepare_for_reuse

HOLDERS_PER_TILE = 250


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the unique ``id`` pairs ``a``, ``b`` whose distinct ``text`` values are one edit apart.

    Two texts differ by a substitution iff deleting the same position makes them equal, and by an
    insertion iff a deletion from one gives the other. Each text is therefore hashed in full and
    with each position deleted, and matching digests need no further verification. The cost per
    text is quadratic in its length, which suits short strings such as names and titles.
    """
    variants = texts.selectExpr(
        "id", "text", "explode(sequence(0, length(text))) AS cut"
    )
    deletion_sql = "concat(left(text, cut - 1), substr(text, cut + 1))"
    digests = prepare_for_reuse(
        variants.selectExpr("id", "cut", f"unhex(sha2({deletion_sql}, 256)) AS digest")
    )
    originals = digests.where("cut = 0").selectExpr("id AS a", "digest")
    deletions = digests.where("cut > 0").withColumnRenamed("id", "b")

    insertion_pairs = originals.join(deletions, "digest").select("a", "b").distinct()
    substitution_pairs = deletions.withColumnRenamed("b", "a").join(
        deletions, ["cut", "digest"]
    )
    return insertion_pairs.unionByName(
        substitution_pairs.where("a < b").select("a", "b")
    )


def cluster_similar_texts(df: DataFrame) -> DataFrame:
    """Label each unique ``id`` with ``group``, the smallest id transitively linked by similar texts.

    Unlike a list of pairs, the result has one row per id regardless of how many share a ``text``.
    """
    df = prepare_for_reuse(
        with_group_aggregates(prepare_for_reuse(df), ["text"], first=F.min("id"))
    )
    components = connected_components(one_edit_pairs(df.where("id = first")))
    clustered = lookup(df, components.toDF("first", "group"), ["first"])
    return clustered.withColumn("group", F.coalesce("group", "first")).drop("first")


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` of unique ``id`` values whose ``text`` is at ``distance`` 0 or 1.

    Matching runs on distinct texts. The matches are then expanded to id pairs in tiles of bounded
    size, which spreads a very common text across many tasks. The output is still quadratic in the
    number of ids sharing a text; ``cluster_similar_texts`` avoids this.
    """
    df = prepare_for_reuse(df)
    text_counts = df.groupBy("text").agg(F.min("id").alias("first"), row_count("size"))
    texts = prepare_for_reuse(
        text_counts.select(F.struct("first", "size").alias("id"), "text")
    )
    fuzzy_matches = one_edit_pairs(texts).withColumn("distance", F.lit(1))
    exact_matches = texts.where("id.size > 1").selectExpr(
        "id AS a", "id AS b", "0 AS distance"
    )
    matches = prepare_for_reuse(fuzzy_matches.unionByName(exact_matches))

    def tile_count_sql(column: str) -> str:
        return f"ceil({column}.size / {HOLDERS_PER_TILE})"

    num_partitions = shuffle_partition_count(df)
    tile_pairs = (
        matches.selectExpr(
            "*", f"explode(sequence(0, {tile_count_sql('a')} - 1)) AS tile_a"
        )
        .repartition(num_partitions, "a", "b", "tile_a")
        .selectExpr("*", f"explode(sequence(0, {tile_count_sql('b')} - 1)) AS tile_b")
        .selectExpr(
            "struct(a.first, tile_a AS tile) AS a",
            "struct(b.first, tile_b AS tile) AS b",
            "distance",
        )
    )
    tile_key = F.expr(
        f"struct(held.first, pmod(xxhash64(id), {tile_count_sql('held')}) AS tile)"
    )
    ids_by_tile = prepare_for_reuse(
        lookup(df, texts.withColumnRenamed("id", "held"), ["text"])
        .groupBy(tile_key.alias("tile"))
        .agg(F.collect_list("id").alias("ids"))
    )
    return (
        lookup_each(
            tile_pairs, {side: ids_by_tile.toDF(side, f"ids_{side}") for side in "ab"}
        )
        .repartition(num_partitions, "a", "b")
        .selectExpr("explode(ids_a) AS id_a", "ids_b", "distance")
        .selectExpr("id_a", "explode(ids_b) AS id_b", "distance")
        .where("distance = 1 OR id_a < id_b")
        .selectExpr("least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "distance")
    )
