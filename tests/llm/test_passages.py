"""Test chaining against an O(n^2) reference, and passage search on injected and exact repeats."""

import itertools
import random
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import parcels, passages
from starmart.llm.chaining import (
    Match,
    align,
    build_chains,
    edit_distance,
    find_aligned_segments,
)
from starmart.llm.corpus import Shards, select_texts
from starmart.llm.passages import (
    PassageSearch,
    cut_repeated_passages,
    find_repeated_passages,
)
from starmart.llm.surroundings import FINGERPRINT_DTYPE, PathSearch
from tests.llm.support import (
    TextGenerator,
    make_documents,
    tokenize_words,
    make_documents_with_ids,
)
from tests.support import bag, table


def test_first_chain_is_optimal_and_chains_partition_the_matches():
    def gap_penalty(left: Match, right: Match) -> float:
        gaps = right.here - left.here_end, right.there - left.there_end
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    rng = random.Random(0)
    for _ in range(100):
        positions = (rng.choices(range(90), k=2) for _ in range(40))
        matches = sorted(Match(*position, rng.randint(1, 9)) for position in positions)
        best_scores: list[float] = []
        for match in matches:
            gains = (
                score - gap_penalty(prev, match)
                for prev, score in zip(matches, best_scores)
            )
            best_scores.append(match.length + max([0, *gains]))
        chains = list(build_chains(matches, gap_cost=0.25))
        penalties = itertools.starmap(gap_penalty, itertools.pairwise(chains[0]))
        assert sum(match.length for match in chains[0]) - sum(penalties) == max(
            best_scores
        )
        assert sorted(itertools.chain(*chains)) == matches


def test_alignment_extends_across_edits_on_both_sides_of_seed():
    source = list(range(60))
    words = [
        -1,
        *source[2:10],
        -2,
        *source[11:40],
        *source[42:50],
        -3,
        *source[50:58],
        -4,
    ]
    aligned = align([Match(words.index(20), 20, 5)], words, source, widest_gap=3)
    ((first, last, identity),) = find_aligned_segments(
        aligned, words, source, 50, 0.8, widest_gap=3
    )
    assert (first.here, first.there, last.here_end, last.there_end) == (1, 2, 56, 58)
    assert identity == 53 / 57 and edit_distance(words[1:56], source[2:58]) == 4
    assert not list(
        find_aligned_segments(aligned, words, source, 50, 0.95, widest_gap=3)
    )


def test_finds_injected_passages_with_offsets_and_no_false_positives(large):
    generator = TextGenerator(5)
    passage = generator.text(150)
    short = generator.text(49)
    word = "tally "
    fuzzy = " ".join(
        "changed" if n % 12 == 6 else x for n, x in enumerate(passage.split())
    )
    injected = [
        passage,
        passage.upper(),
        fuzzy,
        short,
        short,
        word * 400,
        word * 400,
        "",
    ]
    texts = [
        f"🚗 {TextGenerator(n + 9).text(300)}; {body}. {TextGenerator(n + 99).text(40)}"
        for n, body in enumerate(injected)
    ]

    rows = find_repeated_passages(
        make_documents(large, texts), shard_bytes=8000
    ).collect()
    assert {(row.doc_id, row.source_doc_id) for row in rows} == {(1, 0), (2, 0), (6, 5)}
    for row in (row for row in rows if row.source_doc_id == 0):
        assert texts[row.doc_id][row.start : row.end] == injected[row.doc_id]
        assert texts[0][row.source_start : row.source_end] == passage
        assert (row.n_words, row.identity) == (150, 1 if row.doc_id == 1 else 138 / 150)


def test_every_exact_repeat_of_fifty_words_is_covered(spark):
    generator = TextGenerator(6)
    lines = [generator.text(13) for _ in range(30)]
    pool = [
        *map(generator.text, (50, 51, 700)),
        *(" ".join(lines[n : n + 5]) for n in (0, 9)),
    ]
    padded = (
        f"{generator.text(n)} {n} {pool[n % 5]} {n} {generator.text(60 - n)}"
        for n in range(60)
    )
    texts = [*lines, *padded]
    rows = find_repeated_passages(make_documents(spark, texts)).collect()

    seen: set[tuple] = set()
    for doc_id, text in enumerate(texts):
        words, spans = tokenize_words(text), [
            row for row in rows if row.doc_id == doc_id
        ]
        windows = {n: tuple(words[n : n + 50]) for n in range(len(words) - 49)}
        repeated = {
            n + i for n, window in windows.items() if window in seen for i in range(50)
        }
        covered = {
            len(tokenize_words(text[: x.start])) + i
            for x in spans
            for i in range(x.n_words)
        }
        assert repeated <= covered and bool(repeated) == bool(covered)
        seen.update(windows.values())


def test_cut_keeps_first_occurrence_with_nulls_and_duplicate_ids(spark):
    text = TextGenerator(7).text(40_000)
    rows = [
        (1, text),
        (1, text),
        (2, f"<{text}>"),
        (3, None),
        (4, "a b"),
        (4, ""),
        (None, text),
    ]
    expected = [(1, text), (2, "<>"), (3, ""), (4, "a b")]
    assert bag(cut_repeated_passages(make_documents_with_ids(spark, rows))) == bag(
        expected
    )
    assert find_repeated_passages(make_documents(spark, [])).count() == 0


def wrap_in_unique_context(bodies: list[list[str]]) -> list[str]:
    """Join each word list into a text with a unique first and last word."""
    return [
        " ".join([f"before{n}", *body, f"after{n}"]) for n, body in enumerate(bodies)
    ]


def test_earlier_excerpts_do_not_hide_a_passage(spark):
    bodies, expected = [], []
    for case in range(12):
        exact, source = [f"a{case}x{n}" for n in range(51)], [
            f"b{case}x{n}" for n in range(60)
        ]
        edited = ["changed" if n in (29, 31) else word for n, word in enumerate(source)]
        bodies += [exact[:45], exact[6:], exact, exact]
        expected.append((len(bodies) - 1, len(bodies) - 2, 51))
        bodies += [source[:30], source[30:], source, edited]
        expected.append((len(bodies) - 1, len(bodies) - 2, 60))
    result = find_repeated_passages(
        make_documents(spark, wrap_in_unique_context(bodies))
    )
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == bag(expected)


def test_finds_evenly_edited_copies_down_to_min_identity(spark):
    bodies, expected = [], []
    for case, (size, period) in enumerate(
        itertools.product((53, 63, 103), (5, 6, 8, 10) * 3)
    ):
        passage, edits = [f"a{case}x{n}" for n in range(size)], range(
            4, size - 2, period
        )
        bodies += [
            passage,
            ["changed" if n in edits else x for n, x in enumerate(passage)],
        ]
        expected.append((2 * case + 1, 2 * case, size, (size - len(edits)) / size))
    result = find_repeated_passages(
        make_documents(spark, wrap_in_unique_context(bodies))
    )
    assert bag(result.select("doc_id", "source_doc_id", "n_words", "identity")) == bag(
        expected
    )


def test_single_word_between_two_edits_counts_as_match():
    source = list(range(50))
    words = [-1 if n % 10 in (4, 6) else n for n in source]
    aligned = align([Match(0, 0, 4)], words, source, widest_gap=10)
    assert [
        x.identity for x in find_aligned_segments(aligned, words, source, 50, 0.8, 10)
    ] == [0.8]


def test_documents_sharing_only_a_common_line_are_not_paired(spark, monkeypatch):
    line, tail = ([f"{name}{n}" for n in range(30)] for name in ("line", "tail"))
    bodies = [[*line, *(f"a{case}x{n}" for n in range(30))] for case in range(250)]
    # The edits break every 4-gram in the tail, so only the common line can seed this passage.
    bodies[100] = line + tail
    bodies[200] = line + [
        "changed" if n % 4 == 3 else word for n, word in enumerate(tail)
    ]
    pairs, original = set(), passages._passages_along

    def record_pairs(anchors, chain_fn, *args):
        if chain_fn is passages._chain_ngrams:
            pairs.update(anchors.select("doc_id", "source_doc_id").distinct().collect())
        return original(anchors, chain_fn, *args)

    monkeypatch.setattr(passages, "_passages_along", record_pairs)
    monkeypatch.setattr(passages, "_TILE_ROWS", 128, raising=False)
    monkeypatch.setattr(passages, "_LEAST_PASS_BYTES", 100_000, raising=False)
    result = find_repeated_passages(
        make_documents(spark, wrap_in_unique_context(bodies)), shard_bytes=50_000
    )
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == bag(
        [(200, 100, 60)]
    )
    assert pairs == {(200, 100)}


@pytest.mark.parametrize(
    "search", [PassageSearch(), PassageSearch(20, 0.9, 4), PassageSearch(90)]
)
@pytest.mark.parametrize("seed_count", [1, 100])
def test_context_filter_keeps_every_pair_that_aligns_to_a_passage(search, seed_count):
    rng = random.Random(1)
    path_search = search.paths
    rows = []
    expected = set()
    limits = search.least_words, search.least_identity, search.widest_gap

    def random_words(count: int) -> list[int]:
        return rng.choices(range(5, 60_000), k=count)

    def perturb(source: list[int]) -> list[int]:
        copy = source[: rng.randrange(1, search.least_words)]
        for _ in range(len(copy) // 10):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randrange(4)] = random_words(
                rng.randrange(4)
            )
        return (copy + random_words(len(source)))[: len(source)]

    for case in range(300):
        before = random_words(path_search.radius)
        after = random_words(path_search.radius - 2)
        source = [*before[::-1], 1, 2, 3, 4, *after]
        copy = [*perturb(before)[::-1], 1, 2, 3, 4, *perturb(after)]
        aligned = align(
            [Match(path_search.radius, path_search.radius, 4)],
            copy,
            source,
            search.widest_gap,
        )
        for first, last, _ in find_aligned_segments(aligned, copy, source, *limits):
            if first.here <= path_search.radius < last.here_end:
                expected.add((2 * case + 1, 2 * case))
        rows += [source, copy]
    ids = np.arange(len(rows))
    pairs = path_search.between(
        ids // 2 % seed_count,
        ids,
        0 * ids,
        ids % 2 == 1,
        np.array(rows, FINGERPRINT_DTYPE),
    )
    pairs = set(zip(*np.hstack(list(pairs)).tolist()))
    assert len(expected) > 30 and expected <= pairs <= set(zip(ids[1::2], ids[::2]))


def test_repeated_word_is_covered_by_shorter_run_without_a_row_per_shift(spark):
    bodies = [["tally"] * size for size in (40, 300, 303, 200)]
    result = find_repeated_passages(
        make_documents(spark, wrap_in_unique_context(bodies))
    )
    expected = {(2, 1, 300): 4, (3, 1, 200): 1}
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == expected

    ngrams = spark.range(300).selectExpr(
        "7L AS seed", "int(id) AS here", "50 AS margin"
    )
    probes, sources = (
        ngrams.selectExpr("*", f"{doc_id}L AS doc_id") for doc_id in (2, 1)
    )
    doc_pairs = spark.sql("SELECT 2L AS doc_id, 1L AS source_doc_id")
    assert passages._anchors_between(doc_pairs, probes, sources).count() == 1


def test_repeated_sentence_has_anchors_only_at_match_boundaries(spark):
    ngrams = spark.range(300).selectExpr("id % 10 AS seed", "int(id) AS here")
    ngrams = ngrams.selectExpr("*", "if(here = 155, 90, 50) AS margin")
    probes, sources = (
        ngrams.selectExpr("*", f"{doc_id}L AS doc_id") for doc_id in (2, 1)
    )
    doc_pairs = spark.sql("SELECT 2L AS doc_id, 1L AS source_doc_id")
    anchors = passages._anchors_between(doc_pairs, probes, sources).toArrow()
    assert len(anchors) == 2 * 59 + 30

    matches = passages._merge_anchors(
        passages._build_diagonal_anchors(anchors, PassageSearch())
    )
    assert np.transpose(matches).tolist() == [
        [
            2,
            1,
            max(-shift, 0),
            max(shift, 0),
            303 - abs(shift),
            90 if -155 <= shift < 145 else 50,
        ]
        for shift in range(-290, 300, 10)
    ]


def test_ngrams_of_already_found_passages_are_not_materialized(spark, monkeypatch):
    row_counts, original = [], passages.settle

    def record_row_count(df):
        materialized = original(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(passages, "settle", record_row_count)
    texts = wrap_in_unique_context([[f"w{n}" for n in range(1000)]] * 10)
    result = find_repeated_passages(make_documents(spark, texts))
    assert bag(result.select("source_doc_id", "n_words")) == {(0, 1000): 9}
    assert max(row_counts) <= len(texts)


def test_batch_extension_of_single_matches_agrees_with_alignment():
    rng, search, texts, rows = random.Random(2), PassageSearch(20, 0.8, 3), [], []
    for case in range(400):
        source = [f"w{n % rng.choice((1, 200, 200, 200))}" for n in range(120)]
        edits = {
            rng.choice([*range(58), *range(62, 120)]) for _ in range(rng.randrange(3))
        }
        copy = ["changed" if n in edits else word for n, word in enumerate(source)]
        starts = rng.randrange(59), rng.randrange(59)
        texts += [
            " ".join(x[n : rng.randint(62, 120)])
            for x, n in zip((copy, source), starts)
        ]
        chain = (
            2 * case,
            2 * case + 1,
            rng.randint(20, 50),
            [58 - starts[0], 58 - starts[1], 4],
        )
        rows.append(dict(zip(passages._CHAIN_SCHEMA.names, chain)))
    pages = [
        {"holder": n, "page": 0, "offset": 0, "text": text}
        for n, text in enumerate(texts)
    ]
    fetched = passages._FetchedWords(pa.Table.from_pylist(pages))

    def align_chains(chains: list[dict]) -> list[dict]:
        return [
            span
            for row in chains
            for span in passages._align_chain(row, fetched, search)
        ]

    single_matches = pa.RecordBatch.from_pylist(rows, passages._CHAIN_SCHEMA)
    exact, edited = passages._extend_exact_matches(single_matches, fetched, search)
    result = exact.to_pylist() + align_chains(edited.to_pylist())
    assert len(exact) > 100 and sorted(
        result, key=lambda x: x["doc_id"]
    ) == align_chains(rows)


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_task_buffers_few_tiles_at_a_time_and_finds_all_pairs(spark, batch_rows):
    tile_sizes = [2, 3, 30, 2, 7, 14, 5] * 6

    class SizeCheckedPathSearch(PathSearch):
        def between(self, seeds, *args):
            assert len(seeds) <= max(tile_sizes) + 2 * batch_rows
            return super().between(seeds, *args)

    session = spark.newSession()
    path_search = SizeCheckedPathSearch(*astuple(PassageSearch().paths))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    tiles = np.repeat(np.arange(len(tile_sizes)) - 20, tile_sizes).tolist()
    rows = [(tile, doc_id, 5, doc_id % 2 == 1) for doc_id, tile in enumerate(tiles)]
    occurrences = table(
        session, "tile BIGINT, doc_id BIGINT, here INT, asks BOOLEAN", rows
    )
    texts = wrap_in_unique_context([[f"w{n}" for n in range(60)]] * len(tiles))
    pages = passages._build_fingerprint_pages(
        select_texts(make_documents(session, texts)), path_search
    )
    pairs = itertools.product(range(1, len(tiles), 2), range(0, len(tiles), 2))
    expected = [
        (doc, src) for doc, src in pairs if src < doc and tiles[doc] == tiles[src]
    ]
    assert bag(passages._partners(occurrences, pages, path_search, 1 << 20)) == bag(
        expected
    )


def test_ngram_bytes_per_task_are_close_to_text_shard_size(spark, monkeypatch):
    def gather_group_sizes(df, extract_fn, layout, shard_count, *_):
        def measure_bytes(ngrams):
            return pa.table({"size": [sum(ngrams[name].nbytes for name in layout)]})

        return parcels.gather_repeats(
            df, extract_fn, layout, shard_count, measure_bytes, "size long"
        )

    monkeypatch.setattr(passages, "gather_repeats", gather_group_sizes)
    texts = select_texts(
        make_documents(spark, [" ".join(map(str, range(10_000, 20_000)))] * 2)
    )
    known_passages = table(
        spark, "doc_id BIGINT, word BIGINT, n_words BIGINT, is_whole BOOLEAN", []
    )
    annotated = passages._annotate_texts(
        texts, passages._find_original_doc_ids(texts), known_passages
    )
    groups = passages._find_shared_ngrams(
        annotated, Shards.sized_for(texts, 20_000), 4, 0
    ).collect()
    assert 20_000 < max(group.size for group in groups) < 40_000


def test_occurrences_are_buffered_a_few_megabytes_at_a_time():
    part = {
        name: np.zeros(10_000, dtype) for name, dtype in passages._NGRAM_LAYOUT.items()
    }
    counts = [len(buffer) for buffer in parcels._buffer_parts(iter([part] * 150))]
    assert sum(counts) == 150
    assert max(counts) * sum(values.nbytes for values in part.values()) < 8 << 20


def test_many_anchors_from_small_input_are_chained_in_small_shards(spark, monkeypatch):
    anchors_per_shard = []
    original = passages._passages_along
    find_anchors = passages._anchors_between
    copies = spark.range(20_000).drop("id")

    def record_shard_size(anchors, chain_fn, texts, shards, search):
        anchors_per_shard.append(anchors.count() / shards.count)
        return original(anchors.distinct(), chain_fn, texts, shards, search)

    monkeypatch.setattr(passages, "_passages_along", record_shard_size)
    monkeypatch.setattr(
        passages,
        "_anchors_between",
        lambda *args: find_anchors(*args).crossJoin(copies),
    )
    passage = [f"w{n}" for n in range(63)]
    edited = ["changed" if n % 5 == 4 else word for n, word in enumerate(passage)]
    result = find_repeated_passages(
        make_documents(spark, wrap_in_unique_context([passage, edited]))
    )
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == bag([(1, 0, 63)])
    assert 20_000 < max(anchors_per_shard) < 100_000


def test_repeated_bigram_is_covered_without_materializing_a_row_per_shift(
    spark, monkeypatch
):
    row_counts, original = [], passages.settle

    def record_row_count(df):
        materialized = original(df)
        if "source_doc_id" in df.columns:
            row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(passages, "settle", record_row_count)
    texts = wrap_in_unique_context([["tick", "tock"] * count for count in (200, 203)])
    result = find_repeated_passages(make_documents(spark, texts))
    expected = [
        (1, 0, 400, len("before1 " + "tick tock " * shift)) for shift in range(4)
    ]
    assert bag(result.select("doc_id", "source_doc_id", "n_words", "start")) == bag(
        expected
    )
    assert max(row_counts) < 50


def test_fingerprint_pages_are_not_reshuffled_on_each_pass(large, monkeypatch):
    shuffles, original = [], passages._partners

    def record_shuffles(occurrences, pages, *args):
        joined = pages.join(
            occurrences.selectExpr("doc_id", "tile AS sheet"), ["doc_id", "sheet"]
        )
        shuffles.append(
            joined._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return original(occurrences, pages, *args)

    monkeypatch.setattr(passages, "_partners", record_shuffles)
    passage = [f"w{n}" for n in range(63)]
    tables_before = large.catalog.listTables()
    edited = ["changed" if n % 5 == 4 else word for n, word in enumerate(passage)]
    texts = wrap_in_unique_context([passage, edited])
    result = find_repeated_passages(make_documents(large, texts), shard_bytes=150)
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == bag([(1, 0, 63)])
    assert shuffles == [1] and large.catalog.listTables() == tables_before


def test_batch_probes_only_ngrams_with_an_earlier_source_in_that_batch(spark):
    texts = select_texts(
        make_documents(
            spark, [f"a{n % 300} b c d" + "." * (n // 300) for n in range(900)]
        )
    )
    known_passages = table(
        spark, "doc_id BIGINT, word BIGINT, n_words BIGINT, is_whole BOOLEAN", []
    )
    annotated = passages._annotate_texts(
        texts, passages._find_original_doc_ids(texts), known_passages
    )
    passes = (
        passages._find_shared_ngrams(annotated, Shards(2), 4, n)
        for n in range(passages._NGRAM_PASSES)
    )
    ngrams = passages.settle(passages.union_all(passes))
    batch_by_doc = dict(annotated.select("doc_id", "batch").collect())
    assert set(batch_by_doc.values()) == {1, 2}
    for batch in (1, 2):
        expected = [
            (n,)
            for n in range(900)
            if batch in map(batch_by_doc.get, (n - 300, n - 600))
        ]
        probes = passages._select_batch_probes(ngrams, batch, PassageSearch())
        assert bag(probes.select("doc_id")) == bag(expected)


@pytest.mark.parametrize(
    "search", [PassageSearch(), PassageSearch(20, 0.9, 4), PassageSearch(90)]
)
def test_context_prefilter_prunes_pairs_without_false_negatives(search):
    path_search = search.paths
    rng = np.random.default_rng(3)
    vocab_sizes = rng.integers(10, 4000, 2000).repeat(2)[:, None]
    fingerprints = rng.integers(0, vocab_sizes, (4000, path_search.width - 1)).astype(
        FINGERPRINT_DTYPE
    )
    pairs = np.arange(4000).reshape(-1, 2).T
    has_path = (
        path_search._reach(fingerprints, *pairs)
        + path_search._reach(fingerprints[:, ::-1], *pairs)
        >= path_search.span
    )
    may_span = path_search._may_span(fingerprints, *pairs)
    assert has_path.sum() > 20 and may_span[has_path].all() and may_span.mean() < 0.7


def test_passages_are_unchanged_when_ids_exceed_broadcast_threshold(large, monkeypatch):
    bodies = [[f"filler{n}"] for n in range(500)]
    expected = []
    for case in range(8):
        passage = [f"a{case}x{n}" for n in range(63)]
        bodies += [
            passage,
            passage,
            ["changed" if n % 5 == 4 else passage[n] for n in range(63)],
        ]
        expected += [
            (501 + 3 * case, 500 + 3 * case, 65),
            (502 + 3 * case, 500 + 3 * case, 63),
        ]
    monkeypatch.setattr(passages, "_BROADCAST_BYTES", 0)
    texts = wrap_in_unique_context(bodies)
    conf_before = large.conf.getAll
    texts[501::3] = texts[500::3]
    result = find_repeated_passages(make_documents(large, texts))
    assert bag(result.select("doc_id", "source_doc_id", "n_words")) == bag(expected)
    assert large.conf.getAll.items() >= conf_before.items()
