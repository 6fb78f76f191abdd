"""Information-theoretic sanitisation (Sanchez and Batet, 2016) using only Spark built-ins.

Masking an address is not enough if the surrounding words re-identify its owner. Each identifier
found in the corpus is a protected entity ``e`` with information content ``-log P(e)``, and a term
``t`` discloses the fraction ``PMI(e; t) / -log P(e)`` of it: 0 if the two are independent, 1 if the
term only occurs with the entity. Probabilities are document frequencies divided by the corpus size.

Only documents that contain an identifier are materialised and joined; no other text is shuffled. A
term co-occurs with an entity if a document contains both, at any distance. The co-occurrence count
cannot exceed the entity's document frequency, so terms too frequent to reach a threshold even at
that upper bound are pruned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import select_texts, clean_text_column
from starmart.llm.expressions import (
    WORD_CHARACTERS,
    find_regex_spans,
    replace_spans,
    extract_words,
)
from starmart.llm.identifiers import (
    CONTACT_AND_PAYMENT_PATTERNS,
    IdentifierPattern,
    find_identifiers,
)
from starmart.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifiers to protect and the disclosure thresholds for redacting related terms.

    Attributes:
        identifiers: Patterns that match the protected entities.
        generalise_from: Minimum disclosure to replace a term with its class, such as ``[NAME]``.
        remove_from: Minimum disclosure to remove a term without leaving a placeholder.
        least_texts: Minimum number of distinct texts in which a term and an entity must co-occur.
            Duplicate texts do not count as additional evidence.
        everywhere: Whether to also redact a revealing term in documents that do not contain its
            entity. By default, those documents are left unchanged.
    """

    identifiers: Sequence[IdentifierPattern] = CONTACT_AND_PAYMENT_PATTERNS
    generalise_from: float = 0.8
    remove_from: float = 0.95
    least_texts: int = 2
    everywhere: bool = False


def _hash_entity(span: Column) -> Column:
    return F.xxhash64(span["kind"], F.lower(span["value"]))


def _explode_entities() -> Column:
    return F.explode(F.array_distinct(F.transform("spans", _hash_entity))).alias(
        "entity"
    )


def _explode_terms() -> Column:
    return F.explode(F.array_distinct(extract_words(F.col("row.text")))).alias("term")


def _explode_unmasked_terms() -> Column:
    """Explode the distinct terms that remain after masking a row's identifiers."""
    text = F.col("row.text")
    masked = F.when(
        F.size("spans") > 0, replace_spans(text, F.col("spans"), lambda _: F.lit(" "))
    )
    return F.explode(F.array_distinct(extract_words(masked.otherwise(text)))).alias(
        "term"
    )


def _score_disclosures(
    scanned_docs: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the (``entity``, ``term``, ``disclosure``) rows that meet either policy threshold."""
    threshold = min(policy.generalise_from, policy.remove_from)
    information_content = F.log(scanned_docs.count() / F.col("holders"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("together") / F.col("users")), information_content
    )
    max_doc_frequency = F.ceil(
        F.col("holders") * F.exp((1 - threshold) * information_content)
    )

    # Materialise the aggregates before joining, or Spark cannot split skewed entity and term keys.
    keyed_docs = pii_docs.withColumn("text_key", F.xxhash64("row.text"))
    text_entities = materialize(
        keyed_docs.select("text_key", _explode_entities())
        .groupBy("text_key", "entity")
        .agg(F.count("*").alias("copies"))
    )
    entity_counts = materialize(
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("holders"), F.count("*").alias("texts"))
        .where(F.col("texts") >= policy.least_texts)
        .select("entity", "holders", max_doc_frequency.alias("most_users"))
    )
    text_entities = materialize(text_entities.join(entity_counts, "entity"))
    term_counts = materialize(
        scanned_docs.select(_explode_terms())
        .groupBy("term")
        .agg(F.count("*").alias("users"))
        .where(F.col("users") >= policy.least_texts)
    )
    candidate_terms = (
        keyed_docs.join(
            text_entities.groupBy("text_key").agg(F.max("most_users").alias("limit")),
            "text_key",
        )
        .dropDuplicates(["text_key"])
        .select("text_key", "limit", _explode_terms())
        .join(term_counts, "term")
        .where(F.col("users") <= F.col("limit"))
    )
    return (
        candidate_terms.join(text_entities, "text_key")
        .where(F.col("users") <= F.col("most_users"))
        .groupBy("entity", "term", "holders", "users")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .where(F.col("texts") >= policy.least_texts)
        .select("entity", "term", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def _find_revealing_terms(pii_docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Return the terms in each row that disclose an entity in the same row.

    The join key for ``disclosures`` is the term. Joining on entity would match every row containing
    a common address with all terms that disclose it anywhere, which is quadratic in corpus size.
    """
    disclosed_entities = materialize(disclosures.select("entity").distinct())
    row_entities = pii_docs.select("row_key", _explode_entities()).join(
        disclosed_entities, "entity"
    )
    row_entities = materialize(row_entities.distinct())
    row_terms = pii_docs.join(row_entities, "row_key", "left_semi").select(
        "row_key", _explode_unmasked_terms()
    )
    return row_terms.join(disclosures, "term").join(
        row_entities, ["row_key", "entity"], "left_semi"
    )


def _with_term_spans(
    rows: DataFrame, risks: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Append to ``spans`` every occurrence of the terms that ``risks`` lists for the row."""
    should_remove = F.col("disclosure") >= policy.remove_from
    term_patterns = (
        risks.groupBy("row_key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("row_key")
        .agg(
            F.listagg(F.when(~should_remove, F.col("term")), "|").alias(GENERALISED),
            F.listagg(F.when(should_remove, F.col("term")), "|").alias(REMOVED),
        )
    )

    def find_term_spans(kind: str) -> Column:
        prefix = f"(?<![{WORD_CHARACTERS}])(?iu:"
        suffix = f")(?![{WORD_CHARACTERS}])"
        return find_regex_spans(
            F.col("row.text"), F.concat(F.lit(prefix), kind, F.lit(suffix)), kind
        )

    spans = F.concat("spans", find_term_spans(GENERALISED), find_term_spans(REMOVED))
    return rows.join(term_patterns, "row_key", "left").select(
        "row", spans.alias("spans")
    )


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each input row as a ``row`` struct with its identifier and term ``spans``."""
    scanned_docs = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        find_identifiers(clean_text_column(), policy.identifiers).alias("spans"),
    )
    pii_docs = materialize(scanned_docs.where(F.size("spans") > 0))
    disclosures = materialize(_score_disclosures(scanned_docs, pii_docs, policy))
    if policy.everywhere:
        max_disclosures = disclosures.groupBy("term").agg(
            F.max("disclosure").alias("disclosure")
        )
        risks = scanned_docs.select("row_key", _explode_unmasked_terms()).join(
            max_disclosures, "term"
        )
        return _with_term_spans(scanned_docs, risks, policy)
    clean_docs = scanned_docs.where(F.size("spans") == 0).select(
        "row", F.array().alias("spans")
    )
    return _with_term_spans(
        pii_docs, _find_revealing_terms(pii_docs, disclosures), policy
    ).unionByName(clean_docs)


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``value``) for every row.

    Spans are ordered by kind (the policy's identifiers, then ``generalised`` and ``removed`` terms)
    and then by start. Null and empty texts have no spans. Duplicate rows and rows with a null id
    each produce an output row. An entity present in every document has zero information content,
    so no term discloses it.
    """
    return _with_spans(select_texts(docs), policy).select("row.doc_id", "spans")


def _span_replacement(span: Column) -> Column:
    return (
        F.when(span["kind"] == REMOVED, "")
        .when(
            span["kind"] != GENERALISED,
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        .when(span["value"].rlike(r"\p{N}"), "[NUMBER]")
        .when(span["value"].rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the spans that ``find_personal_data`` detects, preserving all rows and columns.

    Each identifier is replaced with a placeholder for its kind, such as ``[EMAIL]``. Texts without
    spans, including null texts, are unchanged.
    """
    text = F.col("row.text")
    redacted = F.when(
        F.size("spans") > 0, replace_spans(text, F.col("spans"), _span_replacement)
    )
    row = F.col("row").withField("text", redacted.otherwise(text))
    return _with_spans(docs, policy).select(F.inline(F.array(row)))
