"""Listing site configuration: URL structure, HTML markup and vocabulary.

The defaults match the layout shared by the captured sites. To support a different site, pass custom
values to the page, ingest and staging functions.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteLayout:
    """Pagination settings and HTML selectors for search result pages."""

    # Pagination: <base_url>/<municipality>/<slug>/ is page 1, and <page 1>pagina-<n> is page n.
    page_size: int = 30
    page_prefix: str = "pagina-"
    slug_piece: int = 5
    max_attempts: int = 3

    # The attribute that identifies a listing card, and the CSS classes of the result page elements.
    card_attribute: str = "data-element-id"
    total_class: str = "breadcrumb-navigation-element-info"
    container_class: str = "items-container"
    link_class: str = "item-link"
    price_classes: tuple[str, ...] = ("item-price", "h2-simulated")
    detail_box_class: str = "item-detail-char"
    detail_class: str = "item-detail"
    tag_box_class: str = "listing-tags-container"
    tag_class: str = "listing-tags"


@dataclass(frozen=True)
class CardVocabulary:
    """Patterns and keywords for parsing rent, size and amenities from a listing card."""

    # Regular expressions for stripping non-digits from a price and for capturing room count and floor area.
    price_noise: str = "[^0-9]+"
    rooms: str = "T([0-9]+)"
    sqm: str = "([0-9]+) m²"

    # Case-sensitive keywords that indicate a garage, a basement flat and a lift.
    garage: str = "Garagem"
    cave: str = "Cave"
    lift: str = "com elevador"


DEFAULT_LAYOUT = SiteLayout()
DEFAULT_VOCABULARY = CardVocabulary()
