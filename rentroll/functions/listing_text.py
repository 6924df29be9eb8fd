"""Expressions for parsing numbers and amenities from listing card text, and for formatting values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.layout import DEFAULT_VOCABULARY, CardVocabulary

# Portuguese number format: a dot or no-break space is the thousands separator, and a comma is the decimal separator.
_LOCALE_NUMBER_PATTERN = (
    "(?<![0-9])([0-9]++(?:[.\N{NO-BREAK SPACE}][0-9]{3})*+(?:,[0-9]++)?+)"
)

# Matches a quoted or unquoted tag and its trailing delimiter, anchored at the end of the previous match.
_NEXT_TAG_PATTERN = r"(?s)\G('(?:[^'\\]++|\\.)*+'|(?!')(?:[^,]++|,(?! ))*+), "


def detail_text(detail_col: str) -> Column:
    """Join a card's detail snippets with spaces; null for a null array and an empty string for an empty one."""
    return F.array_join(detail_col, " ")


def price_digits(
    price_col: str, vocabulary: CardVocabulary = DEFAULT_VOCABULARY
) -> Column:
    """Strip all non-digit characters from a price string."""
    return F.regexp_replace(price_col, vocabulary.price_noise, "")


def rooms_digits(
    text: Column, vocabulary: CardVocabulary = DEFAULT_VOCABULARY
) -> Column:
    """Extract the digits of the first room code, such as ``T2``; empty string if there is no match."""
    return F.regexp_extract(text, vocabulary.rooms, 1)


def sqm_digits(text: Column, vocabulary: CardVocabulary = DEFAULT_VOCABULARY) -> Column:
    """Extract the digits immediately before the first floor area unit; empty string if there is no match."""
    return F.regexp_extract(text, vocabulary.sqm, 1)


def amenity_flags(
    text: Column, vocabulary: CardVocabulary = DEFAULT_VOCABULARY
) -> list[Column]:
    """Return the ``has_garage``, ``is_cave`` and ``has_lift`` columns; all null if the text is null."""
    return [
        text.contains(vocabulary.garage).alias("has_garage"),
        text.contains(vocabulary.cave).alias("is_cave"),
        text.contains(vocabulary.lift).alias("has_lift"),
    ]


def parse_integer(digits_col: str) -> Column:
    """Cast a digit string to an integer; null if it is empty or overflows."""
    return F.when(F.col(digits_col) != "", F.col(digits_col).try_cast("int"))


def extract_locale_number(text: Column, unit: str = "") -> Column:
    """Extract the first number directly followed by ``unit``, handling thousands and decimal separators."""
    number_str = F.regexp_extract(text, _LOCALE_NUMBER_PATTERN + unit, 1)
    for separator, replacement in ((".", ""), ("\N{NO-BREAK SPACE}", ""), (",", ".")):
        number_str = F.replace(number_str, F.lit(separator), F.lit(replacement))
    return number_str.try_cast("double")


def wording_pattern(snippet: Column) -> Column:
    """Replace each run of digits in a snippet with ``#``."""
    return F.regexp_replace(snippet, "[0-9]+", "#")


def format_tags(tags_col: str) -> Column:
    """Serialize a tag array to a string like ``[a, b]``. Tags are not quoted, and null tags become ``null``."""
    return F.concat(F.lit("["), F.array_join(tags_col, ", ", "null"), F.lit("]"))


def parse_tags(text_col: str) -> Column:
    """Parse a string like ``[a, 'b, c', NULL]`` into a tag array. Assumes :func:`tags_parse_error` is null for it.

    Inside single quotes, a backslash escapes the next character. Unquoted tags are kept verbatim, except that
    ``NULL`` and ``null`` become null. This is the inverse of :func:`format_tags` unless a tag requires quoting.
    """

    def parse_tag(tag: Column) -> Column:
        unquoted = F.regexp_replace(
            F.substring(tag, 2, F.length(tag) - 2), r"(?s)\\(.)", "$1"
        )
        return F.when(tag.startswith("'"), unquoted).when(
            ~tag.isin("NULL", "null"), tag
        )

    raw_tags = F.regexp_extract_all(
        _terminated_tags(text_col), F.lit(_NEXT_TAG_PATTERN), 1
    )
    return F.when(F.col(text_col) == "[]", F.array()).otherwise(
        F.transform(raw_tags, parse_tag)
    )


def tags_parse_error(text_col: str) -> Column:
    """Return a tag string's parse error, ``no_brackets`` or ``broken_quoting``; null if the input is valid or null."""
    has_brackets = F.col(text_col).startswith("[") & F.col(text_col).endswith("]")
    unparsed = F.regexp_replace(_terminated_tags(text_col), _NEXT_TAG_PATTERN, "")
    return F.when(~has_brackets, "no_brackets").when(unparsed != "", "broken_quoting")


def _terminated_tags(text_col: str) -> Column:
    return F.concat(F.substring(text_col, 2, F.length(text_col) - 2), F.lit(", "))


def format_integer(column: str) -> Column:
    """Round a value half up and format it with thousands separators, like ``1,235``."""
    return F.format_number(F.round(column), 0)
