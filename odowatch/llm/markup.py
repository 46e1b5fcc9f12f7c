"""Linear-time HTML parser that extracts elements and text runs and tolerates malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Top-level tags are ignored: they are often missing or duplicated and add no information.
FRAME_TAGS = frozenset({"html", "head", "body"})
# Opening tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_ENDS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
          (?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Very long numeric references can exceed Python's int conversion limit and are invalid anyway.
_ENDLESS_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is an index into ``Page.elements``, where 0 is the root."""

    tag: str
    attributes: str
    parent: int


@dataclass(slots=True)
class TextRun:
    """Decoded text directly inside ``element``. Runs with the same ``block`` form one line."""

    text: str
    element: int
    block: int
    is_link: bool


@dataclass
class Page:
    """A parsed page, with elements and text runs in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", "", 0)])
    runs: list[TextRun] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse HTML, skipping comments, scripts, styles, the title and unmatched closing tags."""
    page, block_id = Page(), 0
    stack = _OpenElementStack()
    parts = iter([None, None, None, None, *_MARKUP.split(html)])
    for _, closing_slash, tag, attributes, text in zip(*[parts] * 5):
        if tag and (tag := tag.lower()) not in FRAME_TAGS:
            block_id += tag in BLOCK_TAGS
            if closing_slash:
                stack.close(tag)
            else:
                stack.end_implied_by(tag)
                if tag not in VOID_TAGS and not _is_self_closing(attributes):
                    page.elements.append(Element(tag, attributes, stack.current))
                    stack.open(tag, len(page.elements) - 1)
        if text:
            if "&" in text:
                text = unescape(
                    _ENDLESS_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            page.runs.append(
                TextRun(text, stack.current, block_id, stack.depth("a") > 0)
            )
    return page


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1] in " \t\n\"'"


class _OpenElementStack:
    """Stack of open elements, with depths indexed by tag for constant-time lookup."""

    def __init__(self) -> None:
        self.current = 0
        self._stack: list[tuple[str, int]] = []
        self._depths: dict[str, list[int]] = {}

    def depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def open(self, tag: str, element_idx: int) -> None:
        self._stack.append((tag, self.current))
        self._depths.setdefault(tag, []).append(len(self._stack))
        self.current = element_idx

    def close(self, tag: str) -> None:
        depth = self.depth(tag)
        while 0 < depth <= len(self._stack):
            closed_tag, self.current = self._stack.pop()
            self._depths[closed_tag].pop()

    def end_implied_by(self, tag: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag in IMPLIED_ENDS:
            tags_to_close, boundary_tags = IMPLIED_ENDS[tag]
            if (
                innermost_tag := max(tags_to_close | boundary_tags, key=self.depth)
            ) in tags_to_close:
                self.close(innermost_tag)
