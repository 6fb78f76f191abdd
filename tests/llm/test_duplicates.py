"""Test signatures against weighted Jaccard similarity and duplicate classes against brute force."""

import itertools
from collections import Counter

import numpy as np
import pytest

from starmart.llm.bag_minhash import Bags, WeightedJaccard
from starmart.llm.duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tests.llm.support import (
    TextGenerator,
    make_documents,
    shingle_counts,
    make_documents_with_ids,
)
from tests.support import bag


@pytest.mark.parametrize(
    ("one", "other"),
    [([1, 1, 1], [1, 1, 2]), ([3], [4]), ([1000, 5, 37], [700, 90, 37])],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    trials, size = 40, len(one)
    elements = (
        np.arange(trials * size, dtype=np.uint64)
        .reshape(trials, size)
        .repeat(2, axis=0)
    )
    bags = Bags(
        elements.ravel(), np.tile(one + other, trials), np.arange(2 * trials + 1) * size
    )
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()

    signatures = bags.signatures(512)
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        jaccard, abs=0.012
    )
    assert WeightedJaccard(bags).similarities(0, np.array([1, 2])).tolist() == [
        jaccard,
        0,
    ]


def test_signatures_are_independent_of_batching():
    texts = [
        TextGenerator(seed).text(size) for seed, size in enumerate((2, 0, 3000, 40))
    ]
    unbatched = [Bags.of_shingles([text], 5).signatures(64)[0] for text in texts]
    assert np.array_equal(Bags.of_shingles(texts, 5).signatures(64), unbatched)


def brute_force(texts: list[str]) -> list[tuple[int, int]]:
    bags, classes = list(map(shingle_counts, texts)), list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(bags), 2):
        if (
            classes[i] != classes[j]
            and (left & right).total() / (left | right).total() >= 0.8
        ):
            min_id, max_id = sorted((classes[i], classes[j]))
            classes = [
                min_id if class_id == max_id else class_id for class_id in classes
            ]
    return list(enumerate(classes))


@pytest.mark.parametrize(
    ("session", "block_bytes"), [("spark", 1 << 20), ("large", 6000)]
)
def test_duplicate_classes_match_brute_force_across_block_sizes(
    request, session, block_bytes
):
    generator = TextGenerator(2)
    base_text = generator.text(120)
    edit_chain = [generator.text(120)]
    phrase = generator.text(20) + " "
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(generator.edited(base_text, 1 + n % 4) for n in range(70)),
        *[edit_chain[3]] * 40,
    ]
    texts += [
        *(phrase * repeats for repeats in (2, 9, 10, 300)),
        *(generator.text(50) for _ in range(9)),
    ]
    generator.pick.shuffle(texts)

    docs_df = make_documents(request.getfixturevalue(session), texts)
    expected = brute_force(texts)
    assert bag(
        find_duplicate_classes(docs_df, SimilarityConfig(block_bytes=block_bytes))
    ) == bag(expected)
    assert 30 < len(Counter(class_id for _, class_id in expected)) < 80


def test_keeps_one_row_per_duplicate_class_on_edge_cases(spark):
    long_text = TextGenerator(3).text(60_000)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "Hi there"),
        (6, "hi"),
        (7, long_text),
        (9, "z"),
        (None, "hi"),
    ]
    duplicates = [
        (2, " "),
        (5, "HI, there!"),
        (6, "hi"),
        (8, long_text + " more"),
        (9, "a"),
        (10, "?!"),
    ]
    docs_df = make_documents_with_ids(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(expected)


def test_empty_input_has_no_duplicate_classes(spark):
    assert find_duplicate_classes(make_documents(spark, [])).count() == 0
