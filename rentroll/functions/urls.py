"""Expressions for building and parsing paginated search URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.layout import DEFAULT_LAYOUT, SiteLayout

_HOST_SEGMENT_INDEX = 2


def build_search_url(base_url_col: str, municipality_col: str, slug_col: str) -> Column:
    """Build the URL of the first page of an area's search, including the trailing slash."""
    return F.concat_ws("/", base_url_col, municipality_col, slug_col, F.lit(""))


def build_page_url(
    parent_url_col: str, page_no_col: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> Column:
    """Build the URL for a given page of a search. Page 1 uses the search URL without a suffix."""
    page_url = F.concat(
        parent_url_col, F.lit(layout.page_prefix), F.col(page_no_col).cast("string")
    )
    return F.when(F.col(page_no_col) == 1, F.col(parent_url_col)).otherwise(page_url)


def strip_page_suffix(url_col: str, layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Remove the page suffix from a URL."""
    return F.regexp_replace(url_col, _page_suffix_pattern(layout), "")


def extract_page_number(url_col: str, layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Extract the page number from a URL's page suffix; null if there is no suffix."""
    digits = F.regexp_extract(url_col, _page_suffix_pattern(layout), 1)
    return F.when(digits != "", digits.try_cast("int"))


def extract_host(url_col: str) -> Column:
    """Extract the host from a URL; empty string if there is none."""
    return F.coalesce(F.get(F.split(url_col, "/"), _HOST_SEGMENT_INDEX), F.lit(""))


def extract_slug(url_col: str, layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Extract the area slug from a search URL; null if the URL has too few segments."""
    return F.get(F.split(url_col, "/"), layout.slug_piece)


def _page_suffix_pattern(layout: SiteLayout) -> str:
    return re.escape(layout.page_prefix) + r"([1-9][0-9]*)\z"
