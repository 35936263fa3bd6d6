"""A lenient, linear-time parser that splits an HTML page into elements and text runs."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

# Tags grouped by HTML parsing rules: void (no content), raw text (unparsed content) and inline (no text break).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, ARIA roles and keywords in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|hidden|style|itemprop", re.IGNORECASE
)
# Class names such as "has-comments" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects int conversion of very long digit strings, and no valid code point has this many digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True)
class Element:
    """An HTML element. `kind` is inferred from its markup: "article", "main", "furniture" (boilerplate) or empty.

    `digest` is a hash of the tags and text in its subtree, and `place` is a hash of its tag path from the root.
    """

    number: int
    tag: str
    parent: "Element | None"
    kind: str
    place: int
    digest: int
    has_text: bool = False


def _classify_element(tag: str, attribute_text: str, parent_tag: str) -> str:
    kind = (
        "furniture"
        if tag in BOILERPLATE_TAGS
        else tag if tag in ("article", "main") else ""
    )
    if tag in ("html", "body", "main") or not _RELEVANT_ATTRIBUTE_PATTERN.search(
        attribute_text
    ):
        return kind
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    # Ignore ids on headings and their anchors: they are slugs of the heading text, such as "social-history".
    element_id = (
        ""
        if tag in HEADING_TAGS or parent_tag in HEADING_TAGS
        else attributes.get("id", "")
    )
    name_tokens = _NAME_WORD_PATTERN.findall(
        _MODIFIER_NAME_PATTERN.sub("", f"{attributes.get('class', '')} {element_id}")
    )
    if (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    ):
        return "furniture"
    if role == "main" or attributes.get("itemprop") == "articleBody":
        return "main"
    return (
        "furniture"
        if role in BOILERPLATE_ROLES
        or not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, name_tokens))
        else kind
    )


def _tokenize_html(page_html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes). Raw text tags and non-tag markup have an empty name."""
    position = 0
    while match := _MARKUP_PATTERN.search(page_html, position):
        slash, tag, attributes = match.groups("")
        text = page_html[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in RAW_TAGS:
            if not slash and not attributes.endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(page_html, position).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield page_html[position:], False, "", ""


class Outline:
    """A parsed page: `elements` in document order and `runs` of (element, text) pairs, with None between blocks."""

    def __init__(self, page_html: str):
        self._current = Element(0, "", None, "", 0, 0)
        self._open_tags = Counter()
        self._open_blocks = [self._current]
        self.elements = [self._current]
        self.runs: list[tuple[Element, str] | None] = []
        for text, is_end_tag, tag, attributes in _tokenize_html(page_html):
            if text:
                self._add_text(
                    html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                    if "&" in text
                    else text
                )
            if tag and tag not in INLINE_TAGS:
                self.runs.append(None)
            if is_end_tag:
                self._close(tag)
            elif tag and tag not in VOID_TAGS:
                self._open(tag, attributes)
        while self._current.parent:
            self._close(self._current.tag)

    def _add_text(self, text: str) -> None:
        self.runs.append((self._current, text))
        if stripped := text.strip():
            self._current.digest = xxh3_64_intdigest(
                stripped.encode(), self._current.digest
            )
            self._current.has_text = True

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        while is_block and (
            self._open_blocks[-1].tag == "p"
            or self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open_blocks[-1].tag)
        path_hash = xxh3_64_intdigest(tag.encode(), self._current.place)
        kind = _classify_element(tag, attributes, self._current.tag)
        self._current = Element(
            len(self.elements), tag, self._current, kind, path_hash, path_hash
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(self._current)
        if tag == "svg" and attributes.endswith("/"):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and all its descendants. Unmatched end tags are ignored."""
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            closed_element, self._current = self._current, self._current.parent
            self._open_tags[closed_element.tag] -= 1
            if closed_element is self._open_blocks[-1]:
                self._open_blocks.pop()
            if closed_element.has_text:
                self._current.digest = xxh3_64_intdigest(
                    closed_element.digest.to_bytes(8), self._current.digest
                )
                self._current.has_text = True
