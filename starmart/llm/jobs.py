"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Jobs that train a model hold
out a fifth of the documents, chosen by a checksum of the id, and flag them for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.duplicates import find_duplicate_classes
from starmart.llm.identifiers import CONTACT_AND_PAYMENT_PATTERNS
from starmart.llm.language_model import fit_language_model
from starmart.llm.languages import fit_language_identifier
from starmart.llm.neighbours import OneBitIndex
from starmart.llm.packing import pack_documents
from starmart.llm.passages import find_repeated_passages
from starmart.llm.quality import rank_quality
from starmart.llm.sanitising import find_personal_data
from starmart.llm.toxicity import fit_toxicity

QUALITY_CUTOFF = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(fold: int = 0) -> Column:
    """Return whether ``doc_id`` is in ``fold``, one of five folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scores: DataFrame, cutoff: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents containing at least 80% of each benchmark item's five-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and bits per byte, with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(fold=1)
    scores = fit_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its class of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), 0.5, "evidence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more that repeat an earlier document, exactly or with edits."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifiers and sensitive terms: counts and offsets, never values."""
    kinds = [identifier.kind for identifier in CONTACT_AND_PAYMENT_PATTERNS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1; scores of 0.3 or more are classified as good."""
    docs = read_table(spark, data_dir, "documents")
    ranking = rank_quality(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        ranking.scores(QUALITY_CUTOFF), QUALITY_CUTOFF, "strength"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, with a confidence from 0 to 1."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.where(~is_held_out())).predict(docs)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's token ids and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
