"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An
SVM that only separates two closely related languages can focus on the features that distinguish
them. Each SVM is trained in its own task, and prediction requires no shuffle.
"""

import itertools
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import chunk_texts
from starmart.llm.corpus import select_texts
from starmart.llm.logistic import sigmoid
from starmart.llm.words import to_code_points, translate
from starmart.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_SNIPPET_LENGTHS = (8, 12, 16, 24, 32, 48, 96)
_FAMILY_LEVEL_KEY = ""


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def extract_char_ngrams(texts: Sequence[str]) -> list[np.ndarray]:
    """Return each text's hashed feature indices for character 2- to 4-grams, one row per length.

    Non-letters are treated as spaces. All-space n-grams map to index 0, which has no weight.
    """
    code_points, offsets = to_code_points(
        [f" {text}{' ' * (_MAX_NGRAM_LENGTH - 2)}" for text in texts]
    )
    letters = translate(code_points, _normalize_letter)
    count = len(letters) - _MAX_NGRAM_LENGTH + 1
    multiplier = np.uint32(0x9E3779B1)
    ngrams = np.empty((_MAX_NGRAM_LENGTH - 1, count), np.uint16)
    hashes = letters[:count] * multiplier
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + letters[shift : shift + count]
        ) * multiplier
        ngrams[shift - 1] = hashes >> np.uint32(32 - _FEATURE_BITS)
    return [
        ngrams[:, start : end - _MAX_NGRAM_LENGTH + 1]
        for start, end in itertools.pairwise(offsets)
    ]


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    penalty: float = 1.0,
    epochs: int = 6,
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Each example is a pair of feature indices and values, with values negated for the negative class.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) or 1.0 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            unclipped = (
                duals[i]
                + (1 - float(weights.take(features) @ values)) / squared_norms[i]
            )
            dual = min(max(unclipped, 0.0), penalty)
            if dual != duals[i]:
                weights[features] += (dual - duals[i]) * values
                duals[i] = dual
    return weights


def _train_pairwise_svm(rows: pa.Table) -> pa.Table:
    """Fit one SVM on full texts, augmented with random snippets so it handles short texts."""
    rows = rows.sort_by("ticket")
    rng = np.random.default_rng(0)
    examples = []
    for text, sign in zip(rows["text"], rows["sign"].to_pylist()):
        text = text.as_py()
        starts = rng.integers(np.maximum(len(text) - np.array(_SNIPPET_LENGTHS), 1))
        snippets = [
            text[start : start + size] for start, size in zip(starts, _SNIPPET_LENGTHS)
        ]
        for ngrams in extract_char_ngrams([text, *snippets]):
            features, counts = np.unique(ngrams[ngrams > 0], return_counts=True)
            examples.append(
                (features, (sign * counts / ngrams.size**0.5).astype(np.float32))
            )
    return pa.table(
        {"machine": rows["machine"][:1], "weights": [fit_svm(examples).tobytes()]}
    )


@dataclass(frozen=True)
class OneVsOneGroup:
    """A set of classes (``rivals``) with one SVM per pair, numbered from ``first_machine``."""

    rivals: tuple[str, ...]
    first_machine: int

    def matches(self) -> list[tuple[int, str, str]]:
        """Return the SVM id, positive class and negative class for each pair."""
        pairs = itertools.combinations(self.rivals, 2)
        return [
            (svm_id, *pair) for svm_id, pair in enumerate(pairs, self.first_machine)
        ]

    def play(self, ngrams: np.ndarray, weights: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum margin."""
        margins = {label: [np.inf] for label in self.rivals}
        for svm_id, positive, negative in self.matches():
            margin = float(weights[svm_id].take(ngrams).sum()) / ngrams.size**0.5
            margins[positive].append(margin)
            margins[negative].append(-margin)
        best_label = max(
            margins, key=lambda x: (sum(m > 0 for m in margins[x]), min(margins[x]))
        )
        return best_label, float(sigmoid(3 * min(margins[best_label])))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: one-vs-one groups across and within families, and their SVM weights."""

    tournaments: Mapping[str, OneVsOneGroup]
    weights: Broadcast

    def _verdict(self, text: str, ngrams: np.ndarray) -> tuple[str, str | None, float]:
        if not self.tournaments or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        family, family_confidence = self.tournaments[_FAMILY_LEVEL_KEY].play(
            ngrams, self.weights.value
        )
        language, language_confidence = self.tournaments[family].play(
            ngrams, self.weights.value
        )
        return language, family, family_confidence * language_confidence

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``family`` and a ``score`` from 0 to 1 for every row.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if there was
        no training data. Tied votes are broken by larger minimum margin, then by name.
        """
        fields = [
            ("lang_pred", pa.string()),
            ("family", pa.string()),
            ("score", pa.float64()),
        ]

        @F.arrow_udf("struct<lang_pred: string, family: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            predictions = []
            for chunk in chunk_texts(texts):
                predictions += map(self._verdict, chunk, extract_char_ngrams(chunk))
            return pa.array(predictions, pa.struct(fields))

        classified = select_texts(docs).select(
            "doc_id", identify("text").alias("verdict")
        )
        return classified.select("doc_id", "verdict.*")


def _limit_per_group(
    rows: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy("place", "ticket")
    )
    return rows.withColumn("place", rank).where(F.col("place") <= limit)


def _lookup_by_language(values: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(x for lang, value in values.items() for x in (F.lit(lang), value))
    )[F.col("lang")]


def _sample_training_texts(
    docs: DataFrame, max_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and up to ``max_per_language`` sampled texts each, ranked by ``place``."""
    rows = select_texts(docs, F.col("lang").cast("string"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    rows = rows.select(
        "lang", "text", sample_key.alias("ticket"), F.lit(0).alias("place")
    )
    counts = dict(rows.groupBy("lang").agg(F.approx_count_distinct("ticket")).collect())
    if not counts:
        return [], rows
    # Pre-filter to rows likely to be sampled, so the shuffle stays small even for common languages.
    threshold = _lookup_by_language(
        {lang: F.lit((2 * max_per_language + 50) / n) for lang, n in counts.items()}
    )
    candidates = rows.where(F.col("ticket") <= threshold).distinct()
    return sorted(counts), materialize(
        _limit_per_group(candidates, ["lang"], max_per_language)
    )


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = 1_000,
) -> LanguageIdentifier:
    """Train on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Each SVM uses at most ``examples_per_side`` texts per class (language or family). A family's
    texts are sampled evenly across its languages.
    """
    spark = docs.sparkSession
    languages, texts = _sample_training_texts(docs, examples_per_side)
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in languages:
        langs_by_family.setdefault(
            family_by_lang.get(lang, f"{lang} alone"), []
        ).append(lang)

    groups, assignments, num_svms = {}, [], 0
    for name, labels in (
        {_FAMILY_LEVEL_KEY: sorted(langs_by_family), **langs_by_family}
        if langs_by_family
        else {}
    ).items():
        groups[name] = OneVsOneGroup(tuple(labels), num_svms)
        for svm_id, *pair in groups[name].matches():
            num_svms += 1
            for label, sign in zip(pair, (1, -1)):
                class_langs = (
                    langs_by_family[label] if name == _FAMILY_LEVEL_KEY else [label]
                )
                assignments += [
                    {"lang": lang, "machine": svm_id, "sign": sign}
                    for lang in class_langs
                ]

    weights = np.zeros((num_svms, 1 << _FEATURE_BITS), np.float32)
    if num_svms:
        examples = texts.join(
            spark.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
        )
        examples = _limit_per_group(examples, ["machine", "sign"], examples_per_side)
        by_svm = examples.repartition(num_svms, "machine").groupBy("machine")
        trained = by_svm.applyInArrow(
            _train_pairwise_svm, "machine long, weights binary"
        )
        for row in trained.collect():
            weights[row.machine] = np.frombuffer(row.weights, np.float32)
    return LanguageIdentifier(groups, spark.sparkContext.broadcast(weights))
