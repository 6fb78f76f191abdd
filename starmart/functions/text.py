"""String expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field is either quoted, with inner quotes doubled, or does not start with a quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str, characters: str = " ") -> Column:
    """Trim ``characters`` from both ends; null if the result is empty."""
    return empty_to_null(F.btrim(text, F.lit(characters)))


def normalize_name(name: Column | str, ignored: str = " ") -> Column:
    """Lowercase A-Z and remove ``ignored`` characters for comparison; null if left empty."""
    return empty_to_null(
        F.translate(name, string.ascii_uppercase + ignored, string.ascii_lowercase)
    )


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into unquoted fields; null if a quote is not properly closed."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, unquote)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; null if none is true."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return empty_to_null(F.concat_ws(",", *names))


def normalize_text(text: Column) -> Column:
    """Collapse and trim whitespace and normalize to Unicode NFC; null if the result is empty.

    NFC normalization runs in the JVM, using the ICU library bundled with Spark.
    """
    trimmed = trim_to_null(F.regexp_replace(text, "[ \t\r\n\u00a0]+", " "))
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    composed = F.java_method(normalizer, F.lit("compose"), trimmed, F.lit(False))
    return F.when(F.octet_length(trimmed) > F.length(trimmed), composed).otherwise(
        trimmed
    )
