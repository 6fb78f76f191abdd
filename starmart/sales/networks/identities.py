"""Entity resolution for dealers and branches that may be stored under more than one ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import sum_or_zero, sums
from starmart.functions.text import normalize_name
from starmart.operators.dimensions import deduplicate_members
from starmart.operators.graphs import connected_components
from starmart.operators.similarity import cluster_similar_texts, find_similar_pairs
from starmart.operators.skew import with_group_aggregates
from starmart.sales.data import raw_sales, read_table
from starmart.sales.model import DEALER
from starmart.workspace import materialize, prepare_for_reuse

WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def _read_normalized_dealer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stored dealer's ``id`` and name (``text``), normalizing ASCII case and spaces."""
    dealers = deduplicate_members(read_table(spark, data_dir, "stored_dealers"), DEALER)
    names = dealers.select(
        F.col("dealer_id").alias("id"), normalize_name("dealer_name").alias("text")
    )
    return names.dropna()


def similar_dealer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored dealers whose names are within an edit distance of one.

    ASCII case and spaces are ignored. Duplicate dealer rows are deduplicated to the first key.
    """
    pairs = find_similar_pairs(_read_normalized_dealer_names(spark, data_dir))
    return pairs.toDF("dealer_id_a", "dealer_id_b", "distance")


def similar_dealer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers with similar names for review, using the smallest dealer ID as group ID.

    Each dealer appears once, so the output stays small even if thousands share a placeholder name.
    """
    dealers = prepare_for_reuse(
        cluster_similar_texts(_read_normalized_dealer_names(spark, data_dir))
    )
    with_group_size = with_group_aggregates(dealers, ["group"], group_size=F.count("*"))
    return with_group_size.where("group_size > 1").selectExpr(
        "id AS dealer_id", "`group` AS group_id", "group_size"
    )


def branch_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branch IDs transitively linked by shared names, adding cluster size and revenue.

    Names are compared ignoring ASCII case and whitespace. Each ID is linked to the smallest ID
    with the same name, which connects them all with one edge each.
    """
    branch_name_totals = materialize(
        raw_sales(spark, data_dir)
        .where("trim(branch_id) != ''")
        .groupBy("branch_id", "branch_name")
        .agg(*sums("revenue"))
        .withColumn("branch_name", normalize_name("branch_name", WHITESPACE_CHARS))
    )
    edges = with_group_aggregates(
        branch_name_totals.where("branch_name IS NOT NULL"),
        ["branch_name"],
        b=F.min("branch_id"),
    )
    components = connected_components(edges.selectExpr("branch_id AS a", "b"))
    branches = prepare_for_reuse(
        branch_name_totals.groupBy("branch_id")
        .agg(*sums("revenue"))
        .join(components.withColumnRenamed("node", "branch_id"), "branch_id", "left")
        .selectExpr(
            "branch_id", "coalesce(component, branch_id) AS cluster_id", "revenue"
        )
    )
    return with_group_aggregates(
        branches,
        ["cluster_id"],
        cluster_size=F.count("*"),
        cluster_revenue=sum_or_zero("revenue"),
    ).drop("revenue")
