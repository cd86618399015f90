"""Parse an HTML page into text blocks, the tags between them and their semantic regions."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element roles. FURNITURE is boilerplate; DOUBTFUL may be either boilerplate or a page wrapper.
PAGE, MAIN, ARTICLE, DOUBTFUL, FURNITURE = range(5)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/<>]*)(?![^\s/>])((?:[^<>=]|=\s*"[^"]*"|=\s*'[^']*'|=(?!\s*["']))*)>
      | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Inline elements do not end a text block, and void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by a following start tag of the same name.
_NON_NESTING_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER_KEYWORDS = frozenset(
    "category closed enabled has no open tag with without".split()
)
# Keywords that suggest a layout wrapper, as in "content-sidebar-wrap".
_WRAPPER_KEYWORDS = frozenset(
    "content entry layout main page post story wrap wrapper".split()
)


class Region(NamedTuple):
    """An element with a ``role``, nested in the region at index ``parent``. Region 0 is the page."""

    role: int
    parent: int
    in_content: bool


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, with the ``tags`` that precede it."""

    tags: str
    text: str
    region: int
    only_links: bool


def parse_blocks(html: str) -> tuple[list[Block], str, list[Region]]:
    """The blocks of a page in order, the tags after the last, and the regions as they open.

    Character references are decoded, and white space in a block becomes single spaces. Scripts,
    styles and comments give no text. Missing and stray end tags are forgiven.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    for text, closing_slash, tag_name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag_name:
            parser.add_tag(tag_name.lower(), closing_slash, attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.blocks, " ".join(parser.tags), parser.regions


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.tags: list[str] = []
        self.regions = [Region(PAGE, 0, False)]
        self._texts: list[str] = []
        self._only_links = True
        self._block_region = 0
        self._open = [("", 0)]
        self._open_counts = Counter()

    def add_text(self, text: str) -> None:
        # Skip text in inline regions: only boilerplate, such as a mid-sentence ad, opens one.
        if self._open[-1][1] > self._block_region:
            return
        self._texts.append(unescape(text))
        if not self._open_counts["a"] and any(map(str.isalnum, self._texts[-1])):
            self._only_links = False

    def add_tag(self, tag_name: str, closing_slash: str, attributes: str) -> None:
        if tag_name not in _INLINE_TAGS:
            self.end_block()
        self.tags.append(f"<{closing_slash}{tag_name}>")
        if (
            closing_slash
            or tag_name in _NON_NESTING_TAGS
            and self._open[-1][0] == tag_name
        ):
            self._close(tag_name)
        if not (
            closing_slash
            or tag_name in _VOID_TAGS
            or tag_name == "svg"
            and attributes.endswith("/")
        ):
            self._open.append((tag_name, self._enter(tag_name, attributes)))
            self._open_counts[tag_name] += 1
        if tag_name not in _INLINE_TAGS:
            self._block_region = self._open[-1][1]

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            tags, self.tags = " ".join(self.tags), []
            self.blocks.append(Block(tags, text, self._block_region, self._only_links))
        self._texts, self._only_links = [], True

    def _enter(self, tag_name: str, attributes: str) -> int:
        """Open any regions an element defines and return the index of the innermost region.

        A main element outside content attaches to the page root, ignoring earlier unclosed tags.
        """
        region_idx = self._open[-1][1]
        for role in _get_element_roles(
            tag_name, attributes, in_content := self.regions[region_idx].in_content
        ):
            parent = 0 if role == MAIN and not in_content else region_idx
            self.regions.append(
                Region(role, parent, in_content or role in (MAIN, ARTICLE))
            )
            region_idx = len(self.regions) - 1
        return region_idx

    def _close(self, tag_name: str) -> None:
        closed_tag = None
        while closed_tag != tag_name and self._open_counts[tag_name]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1


def _get_element_roles(tag_name: str, attributes: str, in_content: bool) -> list[int]:
    """Return an element's roles. A user comment can be both boilerplate and an article."""
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if tag_name == "main" or attrs.get("role") == "main":
        return [MAIN]
    if tag_name in _BOILERPLATE_TAGS or tag_name == "header" and not in_content:
        return [FURNITURE]
    attr_role = (
        _role_from_attributes(attrs, in_content)
        if attrs and tag_name not in ("html", "body")
        else None
    )
    if tag_name == "article":
        return [FURNITURE, ARTICLE] if attr_role == FURNITURE else [ARTICLE]
    return [attr_role] if attr_role else [DOUBTFUL] if tag_name == "form" else []


def _role_from_attributes(attributes: dict[str, str], in_content: bool) -> int | None:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return FURNITURE
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    for label in labels.split():
        words = set(re.findall("[a-z]+", label))
        is_boilerplate = (
            words & _BOILERPLATE_KEYWORDS or "header" in words and not in_content
        )
        if is_boilerplate and not words & _MODIFIER_KEYWORDS:
            wrapper_matches = _WRAPPER_KEYWORDS.intersection(
                re.findall("[a-z]+", labels)
            )
            return DOUBTFUL if wrapper_matches else FURNITURE
    return None
