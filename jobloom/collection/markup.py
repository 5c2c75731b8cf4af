"""Extract job cards from a page of possibly malformed HTML in a single pass, without building a DOM tree."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa

from jobloom.functions.text import WHITE_SPACE
from jobloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Selectors for a card and its fields: (tag names, substrings of the class attribute).
CARD_SELECTORS = {
    "card": (("div",), ("job_seen_beacon", "jobCard")),
    "title": (("h2", "a"), ("jobTitle", "title")),
    "company": (("span", "div"), ("company",)),
    "location": (("span", "div"), ("companyLocation", "location")),
    "salary_raw": (("span", "div"), ("salary", "compensation")),
    "description_snippet": (("span", "div"), ("job-snippet",)),
    "remote_type": (("span", "div"), ("workMode",)),
}
CARD_FIELDS = ("title", "company", "location", "salary_raw")
# Only some job boards provide these fields. They are free text, so their text nodes are joined with spaces.
DETAIL_FIELDS = ("description_snippet", "remote_type")

_PAGES_PER_BATCH = 128
_MAX_CACHED_PAGES = 50_000

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>
            | /?[a-z].*
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def find_cards(html: str) -> list[dict[str, str]]:
    """Return the page's cards in start-tag order, each as a mapping of the fields present to their text.

    An unclosed element ends with its parent or at the end of the page. Unmatched end tags are ignored.
    """
    text_nodes: list[str] = []
    cards: list[dict[str, list]] = []
    open_cards: list[dict[str, list]] = []
    open_elements: list[tuple[str, list, int]] = []
    open_tag_counts: Counter[str] = Counter()
    label_cache: dict[str, list[str]] = {}

    for text, token in _tokenize_html(html):
        if text:
            text_nodes.append(unescape(text).strip(WHITE_SPACE))
        if not token or not token["tag"]:
            continue
        tag = token["tag"].lower()
        if not token["end"]:
            if tag in _VOID_TAGS:
                continue
            if token[0] not in label_cache:
                label_cache[token[0]] = _match_selectors(tag, token["attributes"])
            labels, text_range = label_cache[token[0]], [len(text_nodes), None]
            open_elements.append((tag, text_range, len(open_cards)))
            open_tag_counts[tag] += 1
            for label in labels:
                if label == "card":
                    cards.append({})
                    open_cards.append(cards[-1])
                elif label != "empty":
                    _assign_field(open_cards, label, text_range)
            if "empty" not in labels:
                continue
        closed_tag = None
        while open_tag_counts[tag] and closed_tag != tag:
            closed_tag, text_range, card_depth = open_elements.pop()
            text_range[1] = len(text_nodes)
            open_tag_counts[closed_tag] -= 1
            del open_cards[card_depth:]

    def get_field_text(name: str, start: int, end: int | None) -> str:
        return (" " if name in DETAIL_FIELDS else "").join(
            filter(None, text_nodes[start:end])
        )

    return [
        {name: get_field_text(name, *text_range) for name, text_range in card.items()}
        for card in cards
    ]


def replace_html_with_cards(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace each page's ``html`` with its parsed ``cards``, in small chunks regardless of the input batch size.

    Deduplication is best-effort: a task only skips page IDs that it has seen recently, so duplicates may remain.
    """
    cards_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))
    seen_page_ids: set[int] = set()
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            if len(seen_page_ids) > _MAX_CACHED_PAGES:
                seen_page_ids.clear()
            new_page_rows = {
                page_id: row
                for row, page_id in enumerate(pages["page_id"].to_pylist())
                if page_id not in seen_page_ids
            }
            seen_page_ids.update(new_page_rows)
            cards = pa.array(
                [
                    find_cards(pages["html"][row].as_py() or "")
                    for row in new_page_rows.values()
                ],
                cards_type,
            )
            yield pages.drop_columns(["html"]).take(
                pa.array(new_page_rows.values(), pa.int64())
            ).append_column("cards", cards)


def _tokenize_html(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield ``(preceding text, markup token)`` pairs, ending with ``(trailing text, None)``."""
    position = 0
    for token in _MARKUP.finditer(html):
        yield html[position : token.start()], token
        position = token.end()
    yield html[position:], None


def _match_selectors(tag: str, attributes: str) -> list[str]:
    """Return the labels of the selectors that a start tag matches, plus ``empty`` if it is self-closing.

    Field labels come before ``card`` so that a card element is not treated as one of its own fields.
    """
    classes, unquoted = "", ""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            classes = unescape(double_quoted or single_quoted or unquoted)
    labels = [
        label
        for label, (tags, substrings) in reversed(CARD_SELECTORS.items())
        if tag in tags and any(substring in classes for substring in substrings)
    ]
    return (
        [*labels, "empty"]
        if attributes.endswith("/") and not unquoted.endswith("/")
        else labels
    )


def _assign_field(
    open_cards: list[dict[str, list]], field: str, text_range: list
) -> None:
    """Set the field on every enclosing card that lacks it. If a card already has it, so do all its ancestors."""
    for card in reversed(open_cards):
        if field in card:
            break
        card[field] = text_range
