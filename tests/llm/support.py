"""Helpers for building small corpora. All test texts, addresses and numbers are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_key",
    "score",
    "label",
    "shard",
    "spans",
    "class_id",
    "count",
)
PYTHON_PLAN_PATTERN = r"Python|Pandas|Arrow|ExistingRDD"


def make_documents(spark, texts: Iterable[str | None]):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark, rows: Iterable[tuple[int | None, str | None]]):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    rows = table(spark, "doc_id BIGINT, text STRING", rows).coalesce(2)
    return rows.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_labels(spark, labels: Iterable[tuple[int | None, int | None]]):
    return table(spark, "doc_id BIGINT, label INT", labels).coalesce(1)


class TextGenerator:
    """Generates random text from a vocabulary with Zipf-like word frequencies."""

    def __init__(
        self, seed: int, alphabet: str = string.ascii_lowercase, size: int = 3000
    ):
        self.pick = random.Random(seed)
        lengths = (
            2 + min(rank // 8, self.pick.randrange(3, 8)) for rank in range(size)
        )
        self.vocabulary = [
            "".join(self.pick.choices(alphabet, k=length)) for length in lengths
        ]
        self.weights = [1 / (rank + 5) for rank in range(size)]

    def words(self, num_words: int) -> list[str]:
        return self.pick.choices(self.vocabulary, self.weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
        words = text.split()
        for _ in range(num_edits):
            position = self.pick.randrange(len(words))
            num_deleted, num_inserted = self.pick.choice([(1, 1), (1, 0), (0, 1)])
            words[position : position + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_counts(text: str | None, width: int = 5) -> Counter:
    words = tokenize_words(text)
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
