"""Test PII detection against reference regexes, and disclosure risk against hand-computed values.

All addresses and numbers in these tests are synthetic.
"""

import random
import re

from starmart.llm import sanitising
from starmart.llm.sanitising import RedactionPolicy, find_personal_data, sanitise
from tests.llm.support import (
    PYTHON_PLAN_PATTERN,
    make_documents,
    make_documents_with_ids,
)
from tests.support import bag, get_physical_plan


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    doubled = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda x: all(float(octet) <= 255 for octet in x.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 16 <= len(digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span(), match[0])
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@@...+- _(é🚗\n10", "a", "b.c", "255", "256", "1.2", "a@b", "0000"]
    fragments += ["4111 1111", "+1 555"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "4111-1111-1111-1111",
        "4111111111111112",
        "1.2.3.4.5.6.7.8",
    ]
    texts += [
        "7" * 3000 + ".1.1.1",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "🚗 0.0.0.0; " * 700,
    ]

    result = find_personal_data(
        make_documents(spark, texts), RedactionPolicy(least_texts=10_000)
    )
    assert not re.search(PYTHON_PLAN_PATTERN, get_physical_plan(result))
    spans = [[tuple(span) for span in row.spans] for row in sorted(result.collect())]
    assert spans == list(map(plain_spans, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        REFERENCE_PII_RULES
    )


def corpus(spark):
    """Build 100 documents where a@b.no occurs in 2, so its information content is log(50).

    "harpist" occurs only in those two and fully discloses the address. "Oslo" occurs in one more
    and discloses 1 + log(2/3) / log(50) = 0.90 of it. "the" occurs in all and discloses nothing.
    """
    texts = [
        "the harpist of Oslo: a@b.no",
        "A@B.no, the Harpist from Oslo",
        "the Oslo ferry",
    ]
    return make_documents(
        spark, [*texts, *["the loner x@y.no"] * 2, *["the rest of us"] * 95]
    )


def test_terms_are_removed_or_generalised_by_disclosure_risk(either):
    assert bag(
        sanitise(corpus(either)).where("doc_id < 6").select("doc_id", "text")
    ) == bag(
        [
            (0, "the  of [NAME]: [EMAIL]"),
            (1, "[EMAIL], the  from [NAME]"),
            (2, "the Oslo ferry"),
            (3, "the loner [EMAIL]"),
            (4, "the loner [EMAIL]"),
            (5, "the rest of us"),
        ]
    )


def test_everywhere_policy_flags_quasi_identifiers_in_all_documents(spark):
    spans_by_doc = dict(
        find_personal_data(corpus(spark), RedactionPolicy(everywhere=True)).collect()
    )
    assert [span[:3] for span in spans_by_doc[0]] == [
        ("email", 21, 27),
        ("generalised", 15, 19),
        ("removed", 4, 11),
    ]
    assert (spans_by_doc[2], spans_by_doc[5]) == ([("generalised", 4, 8, "Oslo")], [])


def test_common_address_joins_each_row_only_to_its_own_terms(large, monkeypatch):
    risk_counts = []
    original = sanitising._with_term_spans

    def record_risk_count(df, risks, policy):
        risk_counts.append(risks.count())
        return original(df, risks, policy)

    monkeypatch.setattr(sanitising, "_with_term_spans", record_risk_count)
    common = [
        f"{prefix} clerk{n} desk@b.no" for n in range(100) for prefix in ("the", "our")
    ]
    rare = [
        "the harpist a@b.no",
        "our harpist a@b.no",
        f"harpist {'the ' * 99}desk@b.no",
    ]
    texts = [*common, *rare, *["the rest of our texts"] * 400]
    spans_by_doc = dict(find_personal_data(make_documents(large, texts)).collect())
    terms = [[span.value for span in spans_by_doc[n][1:]] for n in range(203)]
    assert terms == [
        *([f"clerk{n // 2}"] for n in range(200)),
        ["harpist"],
        ["harpist"],
        [],
    ]
    assert risk_counts == [202]


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    pad = "é" * 5000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "see 10.0.0.1@a.b!", "see [EMAIL]!"),
        (3, "+1 192.168.100.200", "[PHONE]"),
        (3, "+1 192.168.100.200", "[PHONE]"),
        (4, f"{pad} c@d.e\n{pad} f@g.h {pad}", f"{pad} [EMAIL]\n{pad} [EMAIL] {pad}"),
    ]
    docs = make_documents_with_ids(spark, [case[:2] for case in cases])
    masked = sanitise(docs)
    assert masked.dtypes == docs.dtypes
    assert bag(masked.select("doc_id", "text")) == bag(case[::2] for case in cases)
    assert sanitise(make_documents(spark, [])).count() == 0


def test_quasi_identifier_is_flagged_at_any_distance_from_the_address(either):
    filler = "the rest of us " * 400
    messages = [f"Ingrid {filler}{'us ' * n}solveig@b.no" for n in range(3)]
    texts = [*messages, f"Solveig {filler}solveig@b.no", *["the rest of us"] * 96]
    spans_by_doc = dict(find_personal_data(make_documents(either, texts)).collect())
    assert [spans_by_doc[n][1:] for n in range(3)] == [
        [("removed", 0, 6, "Ingrid")]
    ] * 3
    assert spans_by_doc[3][1:] == [
        ("removed", 0, 7, "Solveig"),
        ("removed", 6008, 6015, "solveig"),
    ]
