"""Test containment search against a brute-force comparison of all document-item pairs."""

import math
import re

import pytest

from starmart.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    PYTHON_PLAN_PATTERN,
    TextGenerator,
    make_documents,
    tokenize_words,
    shingle_counts,
    make_documents_with_ids,
)
from tests.support import bag, get_physical_plan, table


def make_benchmark(spark, texts):
    return table(spark, "item_id BIGINT, text STRING", enumerate(texts)).coalesce(1)


def brute_force(texts, items, threshold):
    for item_id, item in enumerate(items):
        width = min(len(tokenize_words(item)), 5)
        item_shingles = shingle_counts(item, width).keys()
        for doc_id, text in enumerate(texts if width >= 3 else []):
            overlap = len(item_shingles & shingle_counts(text, width).keys())
            if overlap / len(item_shingles) >= threshold:
                yield doc_id, item_id, overlap / len(item_shingles), overlap, len(
                    item_shingles
                )


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(threshold=0.4, broadcast_rows=0)]
)
def test_matches_brute_force_across_item_lengths(large, search):
    generator = TextGenerator(1)
    template = "Which of the following statements is true"
    items = [generator.text(size) for size in (1, 3, 4, 5, 6, 14, 37, 70, 400)]
    items += [
        *(f"{template} {generator.text(12)}" for _ in range(3)),
        items[6],
        None,
        "",
        "?!",
    ]
    texts = [
        None,
        "",
        template,
        f"{generator.text(9000)}\n{items[5].upper().replace(' ', ', ')}.",
    ]
    for item in items[:12]:
        words = item.split()
        prefixes = [
            " ".join(words[: round(ratio * len(words))])
            for ratio in (1, 0.86, 0.8, 0.5)
        ]
        texts += [
            f"{generator.text(30)} {part} é"
            for part in (*prefixes, generator.edited(item, 1))
        ]

    matches_df = find_contamination(
        make_documents(large, texts), make_benchmark(large, items), search
    )
    assert not re.search(PYTHON_PLAN_PATTERN, get_physical_plan(matches_df))
    assert bag(matches_df) == bag(brute_force(texts, items, search.threshold))


def test_plan_is_exact_for_small_partitions_and_bounds_false_negatives_for_large():
    assert ContainmentSearch().plan_for(1) == (1, 0)
    assert ContainmentSearch().plan_for(16) == (16, 4)
    assert ContainmentSearch(threshold=0.1).plan_for(2**20)[0] > 32
    length, max_misses = ContainmentSearch().plan_for(2**20)
    tail = range(max_misses + 1, length + 1)
    assert (
        0
        < sum(math.comb(length, n) * 0.2**n * 0.8 ** (length - n) for n in tail)
        <= 1e-9
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = "one two three four five six"
    rows = [
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (2, None),
        (3, item),
    ]
    docs_df = make_documents_with_ids(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [item]))
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df.select("doc_id", "text")) == bag(
        row for row in rows if row[1] != item
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    texts = ["one two three four five six"]
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, texts)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, texts), make_benchmark(spark, [])
        ).count()
        == 1
    )
