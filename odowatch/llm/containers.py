"""Score a page's HTML containers by how likely each is to hold the main content."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import lru_cache
from itertools import filterfalse, groupby
from typing import NamedTuple

import xxhash

from odowatch.llm.markup import parse

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags and ARIA roles whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Class and id keywords that indicate boilerplate, comment sections and article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs
    consent cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
DISCUSSION_WORDS = frozenset(
    "comment comments discussion disqus recommended related replies reply respond responses".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Fraction of a container's text length that propagates to its parent container.
DECAY = 0.7
# Link count and link density thresholds for classifying a list or container as a menu.
MENU_LINKS = 3
MENU_LINK_SHARE = 0.7

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that describe a state or topic rather than the element's purpose.
_INCIDENTAL = re.compile(
    r"(?:is|tag|category|author)[-_]|(?:.*[-_])?(?:has|with|without|no)[-_]"
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementTraits(NamedTuple):
    """Features of an element, derived from its opening tag.

    ``step`` is its path segment: the tag with its classes, or else its id, without serial numbers.
    ``is_furniture`` marks boilerplate that is always removed. ``is_suspect`` marks likely
    boilerplate, which is removed unless it wraps the article.
    """

    step: bytes
    classes: str
    boost: float
    is_furniture: bool
    is_suspect: bool
    is_discussion: bool


@lru_cache(maxsize=1024)
def _traits(tag: str, attributes: str) -> ElementTraits:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    class_list = sorted(filterfalse(_INCIDENTAL.match, attrs.get("class", "").split()))
    classes = " ".join(class_list)
    id_ = attrs.get("id", "")
    role = attrs.get("role", "").lower()
    # Ignore heading and paragraph ids, which are anchors generated from their text.
    hints = (
        classes
        if tag in HEADING_TAGS or tag in ("p", "span", "a")
        else f"{classes} {id_}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(hints)}
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_main = "main" in (tag, role)
    is_hidden = (
        "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    is_discussion = bool(words & DISCUSSION_WORDS)
    is_suspect = not is_main and (
        tag == "form" or is_discussion or bool(words & BOILERPLATE_WORDS)
    )
    return ElementTraits(
        step=_SERIAL_NUMBER.sub(
            "", f"{tag}.{classes}" if classes else f"{tag}#{id_}"
        ).encode(),
        classes=classes,
        boost=2.0 if is_article else 1.3 if is_main or words & ARTICLE_WORDS else 1.0,
        is_furniture=tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden,
        is_suspect=is_suspect,
        is_discussion=is_discussion,
    )


class Layout:
    """A parsed page with its boilerplate and the containers at ``template_paths`` removed.

    A path is a hash of the normalized path segments from the root to a container. ``paths`` maps
    the element index of each remaining container to its path.
    """

    def __init__(self, html: str, template_paths: Collection[int] = ()):
        page = parse(html)
        self._elements = page.elements
        self._runs = page.runs
        self._traits = [
            _traits(element.tag, element.attributes) for element in page.elements
        ]
        self.paths = {0: 0}
        # Maps each remaining element to its nearest container; a container maps to itself.
        self._holders = {0: 0}
        self._drop_furniture(self._find_furniture(), template_paths)

    def main_containers(self, preferred_paths: Sequence[int] = ()) -> list[int]:
        """Select the top-scoring container at the first preferred path present, or else overall.

        Siblings with the same path and classes are included, since an article may span several.
        """
        page_paths = set(self.paths.values())
        target_path = next(
            (path for path in preferred_paths if path in page_paths), None
        )
        candidates = [
            idx for idx, path in self.paths.items() if target_path in (None, path)
        ]
        best = max(candidates, key=self._scores().__getitem__)
        if not self._traits[best].classes and self._elements[best].tag != "section":
            return [best]
        return [idx for idx in candidates if self._kind(idx) == self._kind(best)]

    def text(self, containers: Collection[int]) -> str:
        """Return the text in ``containers``, one line per block."""
        included = set(containers)
        for idx in self._holders:
            if self._elements[idx].parent in included:
                included.add(idx)
        runs = (run for run in self._runs if run.element in included)
        blocks = groupby(runs, key=lambda run: run.block)
        lines = (
            " ".join("".join(run.text for run in block).split()) for _, block in blocks
        )
        return "\n".join(filter(None, lines))

    def digests(self) -> dict[int, int]:
        """Map each path with text to a content hash of its containers and their descendants."""
        hash_sums = dict.fromkeys(self.paths, 0)
        for run in self._runs:
            if not run.text.isspace():
                hash_sums[self._holders[run.element]] += xxhash.xxh32_intdigest(
                    run.text.encode()
                )
        digests = defaultdict(int)
        for idx in reversed(self.paths):
            if hash_sums[idx]:
                digests[self.paths[idx]] += hash_sums[idx]
                hash_sums[self._outer(idx)] += hash_sums[idx]
        return digests

    def _kind(self, idx: int) -> tuple[int, int, str]:
        return self._elements[idx].parent, self.paths[idx], self._traits[idx].classes

    def _outer(self, idx: int) -> int:
        return self._holders[self._elements[idx].parent]

    def _find_furniture(self) -> set[int]:
        """Return the indices of boilerplate elements, based on tag, attributes or link density."""
        plain_chars, link_chars, link_counts = (
            [0] * len(self._elements) for _ in range(3)
        )
        for run in self._runs:
            (link_chars if run.is_link else plain_chars)[run.element] += len(
                run.text.strip()
            )
        page_chars = sum(plain_chars)
        boilerplate = set()
        with_title = set()
        with_article = set()
        for idx in range(len(self._elements) - 1, 0, -1):
            element = self._elements[idx]
            traits = self._traits[idx]
            is_menu = (
                link_counts[idx] >= MENU_LINKS
                and link_chars[idx]
                > MENU_LINK_SHARE * (link_chars[idx] + plain_chars[idx])
                and (element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol"))
                and element.tag not in ("article", "main")
                and idx not in with_title
            )
            if traits.is_furniture or is_menu:
                boilerplate.add(idx)
                continue
            if traits.is_suspect:
                has_article = idx in with_article and not traits.is_discussion
                wrapper_signals = (
                    idx in with_title,
                    has_article,
                    2 * plain_chars[idx] > page_chars,
                )
                if sum(wrapper_signals) < 2:
                    boilerplate.add(idx)
                    continue
            plain_chars[element.parent] += plain_chars[idx]
            link_chars[element.parent] += link_chars[idx]
            link_counts[element.parent] += link_counts[idx] + (element.tag == "a")
            if idx in with_title or element.tag in ("h1", "main"):
                with_title.add(element.parent)
            if idx in with_article or traits.boost > 1:
                with_article.add(element.parent)
        return boilerplate

    def _drop_furniture(
        self, boilerplate: set[int], template_paths: Collection[int]
    ) -> None:
        """Remove boilerplate, template containers and headers, keeping article header headings."""
        in_article, in_header = set(), set()
        for idx, element in enumerate(self._elements[1:], start=1):
            if idx in boilerplate or element.parent not in self._holders:
                continue
            if element.tag == "header" and element.parent not in in_article:
                continue
            container = self._holders[element.parent]
            if element.tag in CONTAINER_TAGS:
                path = (
                    xxhash.xxh3_64_intdigest(
                        self._traits[idx].step, self.paths[container]
                    )
                    >> 1
                )
                if path in template_paths:
                    continue
                self.paths[container := idx] = path
            self._holders[idx] = container
            if element.parent in in_article or element.tag in ("article", "main"):
                in_article.add(idx)
            if element.tag == "header" or element.parent in in_header:
                if element.tag not in HEADING_TAGS:
                    in_header.add(idx)
        remaining = self._holders.keys() - in_header
        self._runs = [run for run in self._runs if run.element in remaining]

    def _scores(self) -> dict[int, float]:
        """Score containers by depth-decayed non-link text length, with article and title boosts."""
        sizes = dict.fromkeys(self.paths, 0.0)
        for run in self._runs:
            if not run.is_link:
                sizes[self._holders[run.element]] += len(run.text.strip())
        for idx in filter(None, reversed(self.paths)):
            is_bare_section = (
                self._elements[idx].tag == "section" and not self._traits[idx].classes
            )
            sizes[self._outer(idx)] += sizes[idx] * (1 if is_bare_section else DECAY)
        titles = (idx for idx in self._holders if self._elements[idx].tag == "h1")
        title_containers = {self._holders[idx] for idx in titles} - {0}
        return {
            idx: size
            * self._traits[idx].boost
            * (1.5 if idx in title_containers else 1)
            for idx, size in sizes.items()
        }
