"""Parse an HTML page into text blocks and the hashes of their enclosing DOM subtrees."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_CONTAINER_TAGS = set(
    "aside dialog div footer form header menu nav ol section table ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags, ARIA roles, and exact class or id names that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_NAMES = set(
    "comment comments comment-list comment-section comments-area comments-section".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads ad-banner ad-slot advert advertisement banner breadcrumb breadcrumbs consent cookie cookies cookie-banner"
    " cookie-consent cookie-notice footer main-menu main-nav masthead menu nav navbar navigation newsletter notice"
    " page-footer popup promo related related-posts share share-buttons sidebar site-footer site-header site-nav"
    " social-share sponsor sponsored subscribe".split()
)


@dataclass
class _Element:
    tag: str
    first_block: int = 0
    in_article: bool = False
    hidden: bool = False
    furniture: int = 0
    is_suspect: bool = False
    children: list[bytes] = field(default_factory=list)


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple] = []
        self.subtrees: list[tuple] = []
        self.suspects: list[tuple[int, int]] = []
        self.has_marked_story = False
        self._open = [_Element("")]
        self._open_tags: Counter = Counter()
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        hidden = tag in _NON_TEXT_TAGS or "hidden" in attributes
        is_main = tag == "main" or attributes.get("role") == "main"
        names = _get_classes_and_id(tag, attributes)
        is_explicit_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or names & _COMMENT_NAMES
        )
        is_boilerplate = not is_main and bool(
            is_explicit_boilerplate or self._looks_like_furniture(tag, names)
        )
        if tag in _BLOCK_TAGS or hidden or is_boilerplate or self._open_tags[tag]:
            in_article = parent.in_article or is_main or tag == "article"
            boilerplate_depth = 0 if is_main else parent.furniture + is_boilerplate
            self._open.append(
                _Element(
                    tag,
                    len(self.blocks),
                    in_article,
                    parent.hidden or hidden,
                    boilerplate_depth,
                )
            )
            self._open_tags[tag] += 1
            self._open[-1].is_suspect = is_boilerplate and not is_explicit_boilerplate
            # Drop inline boilerplate without ending the enclosing block.
            self._open[-1].hidden |= is_boilerplate and tag not in _BLOCK_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._end_element()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._end_element()

    def _looks_like_furniture(self, tag: str, names: set[str]) -> bool:
        """Detect likely boilerplate. Nested articles count as replies; article headers are kept for their titles."""
        is_reply = tag == "article" and self._open_tags["article"] > 0
        is_site_header = "header" in {tag, *names} and not self._open[-1].in_article
        return (
            tag == "form"
            or is_reply
            or is_site_header
            or bool(names & _BOILERPLATE_NAMES)
        )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            parent = next(
                element for element in reversed(self._open) if not element.hidden
            )
            parent.children.append(xxhash.xxh3_64_digest(text.encode()))
            self.blocks.append((text, parent.in_article, parent.furniture))
            self.has_marked_story |= (
                parent.in_article
                and not parent.furniture
                and parent.tag not in _HEADING_TAGS
            )
        self._text.clear()

    def _end_element(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.children:
            digest = xxhash.xxh3_64_digest(
                element.tag.encode() + b"".join(element.children), element.in_article
            )
            self._open[-1].children.append(digest)
            subtree_hash = int.from_bytes(digest, "big", signed=True)
            is_container = element.tag in _CONTAINER_TAGS and not element.in_article
            self.subtrees.append(
                (subtree_hash, is_container, element.first_block, len(self.blocks) - 1)
            )
            if element.is_suspect:
                self.suspects.append((element.first_block, len(self.blocks) - 1))


def _get_classes_and_id(tag: str, attributes: dict) -> set[str]:
    """Return normalized classes and id, except on html/body (layout only) and headings (ids repeat their text)."""
    if tag in ("html", "body", *_HEADING_TAGS):
        return set()
    return set(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        .replace("_", "-")
        .split()
    )


# Output schema of ``outline``. ``furniture`` counts the boilerplate elements (menus, ads, etc.) enclosing a block.
# ``is_box`` marks containers that are outside any article and hold less than half of the page's text.
OUTLINE_SCHEMA = (
    "blocks array<struct<text: string, in_article: boolean, furniture: int>>,"
    " subtrees array<struct<hash: bigint, is_box: boolean, first: int, last: int>>"
)

# HTMLParser fails on unknown marked sections and on numeric character references with thousands of digits.
_UNPARSABLE_MARKUP = re.compile(r"<!\[|&#[0-9]{100,};?")


def outline(html: str) -> tuple[list[tuple], list[tuple]]:
    """Return a page's text blocks in order, and its non-empty subtrees with their first and last block indices.

    A subtree's hash covers its tags and text but not its attributes, which often differ between pages.
    Forms, nested articles and elements with a boilerplate class or id are only suspected boilerplate. One that
    holds most of the text is treated as the main content wrapper, unless the page marks other main content.
    """
    parser = _OutlineParser()
    parser.feed(
        _UNPARSABLE_MARKUP.sub(
            lambda match: "<!_" if match[0] == "<![" else "\N{REPLACEMENT CHARACTER}",
            html,
        )
    )
    parser.close()
    offsets = [0, *accumulate(len(text) for text, _, _ in parser.blocks)]

    def contains_most_text(first: int, last: int) -> bool:
        return 2 * (offsets[last + 1] - offsets[first]) >= offsets[-1]

    wrapper_deltas = [0] * len(offsets)
    for first, last in parser.suspects:
        if contains_most_text(first, last) and not parser.has_marked_story:
            wrapper_deltas[first] += 1
            wrapper_deltas[last + 1] -= 1
    blocks = [
        (*block[:2], max(0, block[2] - wrapper_depth))
        for block, wrapper_depth in zip(parser.blocks, accumulate(wrapper_deltas))
    ]
    return blocks, [
        (subtree_hash, is_container and not contains_most_text(*span), *span)
        for subtree_hash, is_container, *span in parser.subtrees
    ]
