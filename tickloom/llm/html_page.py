"""Parse a web page into text blocks within nested containers, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that can contain an article, elements that end a text block, and void elements.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote body caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Text weight decays at each ancestor level. Containers marked up as the main content get a score boost.
_DECAY = 0.8
_TAG_WEIGHTS = {"article": 1.5, "main": 1.2}
_HEADLINE_WEIGHT = 1.3


@dataclass(eq=False)
class Container:
    """A DOM element that groups text blocks.

    ``step`` is its path segment: the tag plus its first class or id, with digits removed so that it is stable
    across a site's pages.
    """

    tag: str
    step: str
    parent: Container | None
    is_furniture: bool = False
    has_headline: bool = False
    holds_article: bool = False
    chars: int = 0
    content_chars: int = 0
    weight: float = 0.0

    def path(self) -> str:
        segments, container = [], self
        while container:
            segments.append(container.step)
            container = container.parent
        return ">".join(reversed(segments))

    def score(self) -> float:
        """Compute a content score that rewards shallowly nested text and discounts links and boilerplate."""
        boost = _TAG_WEIGHTS.get(self.tag, 1) * (
            _HEADLINE_WEIGHT if self.has_headline else 1
        )
        return boost * self.weight * self.content_chars / self.chars


class Page:
    def __init__(self, html: str) -> None:
        self._containers = [Container("body", "body", None)]
        self._blocks: list[tuple[str, int, Container]] = []
        self._read(html)
        self._weigh()

    def best(self, path: str | None = None) -> Container | None:
        """Return the first highest-scoring container with content, optionally restricted to ``path``."""
        candidates = self._containers
        if path is not None:
            segments, depths = path.split(">"), {None: 0}
            for container in candidates:
                depth = depths.get(container.parent, len(segments))
                if depth < len(segments) and container.step == segments[depth]:
                    depths[container] = depth + 1
            candidates = [
                container
                for container, depth in depths.items()
                if depth == len(segments)
            ]
        return max(
            (candidate for candidate in candidates if candidate.content_chars),
            key=Container.score,
            default=None,
        )

    def text(self, root: Container) -> str:
        """Return the non-boilerplate text blocks under ``root`` in document order, separated by blank lines."""
        subtree = {root}
        for container in self._containers:
            if container.parent in subtree and not container.is_furniture:
                subtree.add(container)
        return "\n\n".join(
            text for text, _, container in self._blocks if container in subtree
        )

    def _read(self, html: str) -> None:
        # One entry per open element: its tag, plus the container and skip_text flag to restore when it closes.
        stack: list[tuple[str, Container, bool]] = []
        open_tags: Counter[str] = Counter()
        container = self._containers[0]
        skip_text = False
        parts = []
        link_chars = 0
        tokens = iter([*_MARKUP.split(html), None, "", "hr", ""])
        for text, _, closing_slash, tag, attributes in zip(*[tokens] * 5):
            if text and not skip_text:
                parts.append(unescape(text))
                link_chars += len(text) if open_tags["a"] else 0
            if not tag:
                continue
            tag = tag.lower()
            if parts and tag in _BLOCK_TAGS:
                if block := " ".join("".join(parts).split()):
                    self._blocks.append((block, min(link_chars, len(block)), container))
                parts, link_chars = [], 0
            tag_to_close = tag if closing_slash else "p" if tag in _BLOCK_TAGS else None
            for _ in range(len(stack) if open_tags.get(tag_to_close) else 0):
                popped_tag, container, skip_text = stack.pop()
                open_tags[popped_tag] -= 1
                if popped_tag == tag_to_close:
                    break
            if tag == "br":
                parts.append(" ")
            elif not (
                closing_slash
                or tag in _VOID_TAGS
                or attributes.endswith(("'/", '"/', " /"))
                or attributes == "/"
            ):
                stack.append((tag, container, skip_text))
                name, is_boilerplate = _classify_element(
                    tag, attributes, in_article=open_tags["article"] > 0
                )
                open_tags[tag] += 1
                if tag in _CONTAINER_TAGS or (is_boilerplate and tag in _BLOCK_TAGS):
                    container = Container(
                        tag, f"{tag}.{name}" if name else tag, container, is_boilerplate
                    )
                    self._containers.append(container)
                else:
                    skip_text |= is_boilerplate
                container.has_headline |= tag == "h1"
                container.holds_article |= tag == "main" or (
                    tag == "h1" and open_tags["article"] > 0
                )

    def _weigh(self) -> None:
        body, *descendants = self._containers
        for text, _, container in self._blocks:
            container.chars += len(text)
        with_headline = {
            container for container in descendants if container.has_headline
        }
        for container in reversed(descendants):
            container.parent.chars += container.chars
            container.parent.holds_article |= container.holds_article
            if container in with_headline:
                with_headline.add(container.parent)
        for container in descendants:
            # Some sites wrap the whole page in a form, or in a div with a name like "page-with-sidebar".
            has_main_content = (
                container in with_headline and 2 * container.chars > body.chars
            )
            is_wrapper = container.tag in ("div", "form") and (
                container.holds_article or has_main_content
            )
            container.is_furniture = container.parent.is_furniture or (
                container.is_furniture and not is_wrapper
            )
        for text, link_chars, container in self._blocks:
            if not container.is_furniture:
                container.content_chars += len(text)
                container.weight += len(text) - link_chars
        for container in reversed(descendants):
            container.parent.content_chars += container.content_chars
            container.parent.weight += _DECAY * container.weight


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's normalized name and whether it is boilerplate. Article headers count as content."""
    name, keywords, is_hidden = "", set(), False
    if attributes and tag not in ("html", "body"):
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if (
            names := f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
        ):
            name = re.sub(r"[\d>]", "", names[0])
            # An article's remaining classes are often topic labels, which can contain any word.
            search_text = names[0] if tag in ("article", "main") else " ".join(names)
            keywords = _BOILERPLATE_WORDS.intersection(
                re.findall(r"[a-z]+", search_text)
            )
    if tag in _BOILERPLATE_TAGS:
        keywords = keywords | {tag}
    return name, is_hidden or bool(keywords - {"header"} if in_article else keywords)
