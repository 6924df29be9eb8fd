"""Expressions for normalizing listing titles and extracting addresses from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãäçéèêëíìîïóòôõöúùûü"
_UNACCENTED = "aaaaaceeeeiiiiooooouuuu"

# Street types and their common abbreviations.
_STREET_TYPE_ABBREVIATIONS = {
    "alameda": ("al",),
    "avenida": ("av", "avda"),
    "beco": (),
    "calcada": ("calc", "cc"),
    "estrada": ("estr",),
    "largo": ("lg", "lgo"),
    "praca": ("pc", "pca"),
    "rua": ("r",),
    "travessa": ("trav", "tv"),
}
_STREET_TYPE_BY_SPELLING = {
    spelling: street_type
    for street_type, abbrevs in _STREET_TYPE_ABBREVIATIONS.items()
    for spelling in (street_type, *abbrevs)
}
_ADDRESS_PATTERN = rf"\b({'|'.join(_STREET_TYPE_BY_SPELLING)})[. ]++([^,]+?)(?:[ ,]++(?:n[.º°o ]*+)?([0-9]++[a-z]?))? ?(?:,|$)"


def plain_title(title_col: str) -> Column:
    """Lowercase a title and collapse and trim its whitespace, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(title_col), r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def extract_street(title_col: str) -> Column:
    """Extract the text between the first "na" or "no" ("in the") and the next comma; empty string if no match."""
    return F.trim(F.regexp_extract(plain_title(title_col), " n[ao] ([^,]*)", 1))


def normalize_title(title_col: str) -> Column:
    """Apply :func:`plain_title` and strip accents, in both composed and decomposed Unicode forms."""
    return F.translate(
        F.regexp_replace(plain_title(title_col), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )


def extract_normalized_street(normalized_title_col: str) -> Column:
    """Extract the street from a normalized title, expanding its type and removing punctuation, "de" and "da"."""
    street_types = F.create_map(
        *[F.lit(word) for pair in _STREET_TYPE_BY_SPELLING.items() for word in pair]
    )
    street_name = F.regexp_replace(
        F.regexp_extract(normalized_title_col, _ADDRESS_PATTERN, 2),
        r"\bd[aeo]s?\b|[^\p{L}0-9]",
        "",
    )
    return F.concat(
        F.try_element_at(
            street_types, F.regexp_extract(normalized_title_col, _ADDRESS_PATTERN, 1)
        ),
        F.lit(" "),
        street_name,
    )


def extract_door_number(normalized_title_col: str) -> Column:
    """Extract the door number after the street in a normalized title; empty string if there is none."""
    return F.regexp_extract(normalized_title_col, _ADDRESS_PATTERN, 3)


def sorted_distinct_words(normalized_title_col: str) -> Column:
    """Return the distinct words of a normalized title, sorted and joined with spaces."""
    return F.array_join(
        F.sort_array(
            F.array_remove(
                F.array_distinct(F.split(normalized_title_col, r"[^\p{L}0-9]+")), ""
            )
        ),
        " ",
    )
