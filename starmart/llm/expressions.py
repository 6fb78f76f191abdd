"""Column expressions for words, shingles and character spans, using only Spark built-ins."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"
_STRIDE = 128
_PAGE_SIZE = 2048


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters, digits and combining marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def hash_shingles(text: Column, width: int) -> Column:
    """Return a 64-bit hash of each shingle of ``width`` consecutive words."""

    def hash_ngrams(words: Column) -> Column:
        placeholders = F.array_repeat(F.lit(0), F.size(words) - width + 1)
        return F.transform(
            placeholders,
            lambda _, start: F.xxhash64(*(words[start + i] for i in range(width))),
        )

    return let(extract_words(text), hash_ngrams)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with ``combine``, starting from 0.

    Each full stride is aggregated only once, which limits the cost on long arrays.
    """

    def fold_slice(array: Column, start: Column | int, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(array, start + 1, length), F.lit(0), lambda acc, x: combine(acc, x)
        )

    def scan(array: Column) -> Column:
        stride_starts = F.sequence(F.lit(0), F.size(array), F.lit(_STRIDE))
        return let(
            F.transform(stride_starts, lambda start: fold_slice(array, start, _STRIDE)),
            lambda stride_totals: F.transform(
                array,
                lambda _, i: combine(
                    fold_slice(stride_totals, 0, (i / _STRIDE).cast("int")),
                    fold_slice(array, i - i % _STRIDE, i % _STRIDE + 1),
                ),
            ),
        )

    return let(values, scan)


def find_regex_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Return leftmost, non-overlapping matches as (``kind``, ``start``, ``end``, ``value``).

    Offsets are zero-based and measured in code points; ``end`` is exclusive.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            F.lit(kind).alias("kind"), start, end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(deltas, lambda acc, x: acc + x), make_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring of ``text``.

    The text is split into pages so that each call avoids scanning from the beginning.
    """

    def apply_body(pages: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            first_page = (start / _PAGE_SIZE).cast("int")
            last_page = (end / _PAGE_SIZE).cast("int")
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substring(page_text, start % _PAGE_SIZE + 1, end - start)

        return body(excerpt)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0), apply_body
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. Overlaps resolve to the earliest span, then the longest."""

    def make_edit(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("negated_end"),
            replacement(span).alias("new"),
        )

    def apply_edits(edits: Column, max_ends: Column, excerpt: Callable) -> Column:
        def cursor_before(index: Column) -> Column:
            return F.coalesce(F.get(max_ends, index - 1), F.lit(0))

        def render_edit(edit: Column, index: Column) -> Column:
            cursor = cursor_before(index)
            return F.when(
                cursor <= edit["start"],
                F.concat(excerpt(cursor, edit["start"]), edit["new"]),
            )

        tail = excerpt(cursor_before(F.size(edits)), F.length(text))
        return F.concat_ws("", F.transform(edits, render_edit), tail)

    return let(
        F.sort_array(F.transform(spans, make_edit)),
        lambda edits: let(
            prefix_scan(
                F.transform(edits, lambda edit: -edit["negated_end"]), F.greatest
            ),
            lambda max_ends: with_excerpts(
                text, lambda excerpt: apply_edits(edits, max_ends, excerpt)
            ),
        ),
    )
