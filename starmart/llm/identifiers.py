"""Detection of direct identifiers (PII): email and IP addresses, card and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.expressions import find_regex_spans


@dataclass(frozen=True)
class IdentifierPattern:
    """A detection rule for one kind of PII entity.

    Attributes:
        pattern: A Java regular expression that must not match the empty string.
        marker: A substring present in every match; documents without it are skipped.
        is_valid: Validates each match. Invalid matches are dropped without retrying substrings.
    """

    kind: str
    pattern: str
    marker: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    terms = F.transform(F.reverse(_extract_digits(number)), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10)
    return F.size(_extract_digits(number)).between(16, 19) & (checksum == 0)


def _is_phone_number(number: Column) -> Column:
    return F.size(_extract_digits(number)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep the search linear
# and prevent stack overflows on long runs of letters or digits.
CONTACT_AND_PAYMENT_PATTERNS = (
    IdentifierPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    IdentifierPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_has_valid_octets
    ),
    IdentifierPattern(
        "card", r"[0-9](?:[\x20-]?[0-9]){15,}+", is_valid=_is_card_number
    ),
    IdentifierPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", marker="+", is_valid=_is_phone_number
    ),
)


def find_identifiers(text: Column, identifiers: Sequence[IdentifierPattern]) -> Column:
    """Return valid matches in pattern order, then by start. Different kinds may overlap."""

    def find_valid_spans(identifier: IdentifierPattern) -> Column:
        spans = find_regex_spans(text, F.lit(identifier.pattern), identifier.kind)
        valid_spans = F.filter(spans, lambda span: identifier.is_valid(span["value"]))
        return F.when(text.contains(identifier.marker), valid_spans).otherwise(
            F.array()
        )

    return F.concat(*map(find_valid_spans, identifiers))
