"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the labels and the
benchmark. All stages except the last preserve their input columns. Handling of null texts, missing
ids and duplicate rows is defined by the underlying operators; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.duplicates import drop_near_duplicates
from starmart.llm.jobs import read_table, load_training_labels, build_training_pieces
from starmart.llm.quality import rank_quality
from starmart.llm.sanitising import sanitise
from starmart.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return rank_quality(docs, load_training_labels(spark, sf_dir, "quality")).kept(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, and recompute ``n_chars`` if present."""
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 2,048 tokens and return the pieces with their ids."""
    return build_training_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
