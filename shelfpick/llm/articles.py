"""Use a site's induced wrapper to separate article content from the page template.

Slots with constant text are template. Ads, menus and comments also vary between pages, so the
article is the slot with the most varying non-link text, excluding markup declared as boilerplate.
"""

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise, takewhile
from math import sqrt
from typing import NamedTuple

from shelfpick.llm.dom import PROSE_TAGS, Block, Element, Tree, parse
from shelfpick.llm.wrappers import Slot, induce_wrapper

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Keywords that mark the lead, the summary between the headline and the article body.
_LEAD_WORDS = {
    "abstract",
    "intro",
    "introduction",
    "lead",
    "lede",
    "standfirst",
    "summary",
}
# Classes that describe an element's topic or surroundings, not its purpose (e.g. "has-sidebar").
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(category|has|no|tag|topic|with|without)[-_]\S*"
)
_LANDMARKS = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3"}
# Score multipliers for text in <article> or <main>, and in the container after a headline or lead.
_LANDMARK_WEIGHT, _HEADLINE_WEIGHT = 4, 3
# Text shared between pages keeps a small weight, since they may be copies of the same article.
_CONSTANT_WEIGHT = 0.1
# Minimum count and fraction of articles that must contain a body paragraph for it to be template.
_LEAST_ARTICLES, _LEAST_SHARE = 5, 0.9

Slots = dict[Element, Slot]
Content = tuple[Slot, str]


def extract_article_texts(htmls: Sequence[str]) -> list[str]:
    """Extract the main text of each page in a group of pages from the same site."""
    trees = [parse(html) for html in htmls]
    slots = induce_wrapper(trees)
    content_containers = _find_site_content_containers(trees, slots)
    pages = [_Page(tree, slots, content_containers) for tree in trees]
    slot_scores = _count_varying_text(pages)
    record_slots = {
        slot for element, slot in slots.items() if _has_repeated_records(element)
    }
    articles = [page.article(slot_scores, record_slots) for page in pages]
    template = _find_template_content(articles)
    return [
        "\n\n".join(
            text for slot, text in article.contents if (slot, text) not in template
        )
        for article in articles
    ]


class _Article(NamedTuple):
    """An article's contents in document order, and the subset that is body text."""

    contents: list[Content]
    body: set[Content]


class _Page:
    """A page's text blocks, excluding declared boilerplate, and their layout containers.

    ``boxes`` maps each element to its container: the nearest non-paragraph element at or above it.
    """

    def __init__(self, tree: Tree, slots: Slots, content_containers: set[Element]):
        root, *descendants = tree.elements
        self.slots = slots
        self.boxes = {root: root}
        self._landmarks = {root: None}
        self._tree = tree
        self._in_header = set()
        paragraphs = _find_paragraphs(tree.elements)
        for element in (
            e for e in descendants if not _is_boilerplate(e, e in content_containers)
        ):
            if element.parent in self._in_header:
                self._in_header.add(element)
            elif element.parent in self.boxes:
                landmark = self._landmarks[element.parent]
                is_container = element not in paragraphs
                if (
                    _is_header(element)
                    and not landmark
                    and element not in content_containers
                ):
                    self._in_header.add(element)
                else:
                    self.boxes[element] = (
                        element if is_container else self.boxes[element.parent]
                    )
                    self._landmarks[element] = (
                        element if _is_landmark(element) else landmark
                    )
        self.blocks = [block for block in tree.blocks if block.element in self.boxes]
        self._headed = {
            self.boxes[block.element]
            for block in self.blocks
            if _is_headline(tree, block)
        }
        for block, next_block in pairwise(self.blocks):
            if (
                _is_headline(tree, block) or self._is_lead(block)
            ) and not self._is_lead(next_block):
                self._headed.add(self.boxes[next_block.element])

    def content(self, block: Block) -> Content:
        return self.slots[block.element], block.text

    def weight(self, container: Element) -> int:
        weight = _LANDMARK_WEIGHT if self._landmarks[container] else 1
        return weight * _HEADLINE_WEIGHT if container in self._headed else weight

    def article(self, slot_scores: Counter[Slot], record_slots: set[Slot]) -> _Article:
        """Build the article from the top-scoring container, related sections and the headline."""
        main = max(
            self.boxes.values(),
            key=lambda container: slot_scores[self.slots[container]],
        )
        sections = self._parts(main)
        blocks = [
            block
            for block in self.blocks
            if not sections.isdisjoint(block.element.lineage())
        ]
        asides = self._asides(main, blocks, record_slots)
        blocks = [
            block for block in blocks if asides.isdisjoint(block.element.lineage())
        ]
        needs_headline = blocks and not any(
            _is_headline(self._tree, block) for block in blocks
        )
        intro = self._opening(main, blocks[0]) if needs_headline else []
        label_counts = Counter(
            block.element.label for block in blocks if self._is_in(block, main)
        )
        body_labels = {"", max(label_counts, key=label_counts.get, default="")}
        body = (
            block
            for block in blocks
            if block.element.tag in ("h1", "td", "th")
            or (self._is_in(block, main) and block.element.label in body_labels)
        )
        return _Article(
            list(map(self.content, intro + blocks)), set(map(self.content, body))
        )

    def _opening(self, main: Element, first_block: Block) -> list[Block]:
        """Return the headline preceding ``first_block`` and any lead blocks between them."""
        preceding = list(
            takewhile(lambda block: block is not first_block, self._tree.blocks)
        )
        candidates = [
            (self._claim_to_head(block, main), i) for i, block in enumerate(preceding)
        ]
        signals, headline_index = max(candidates, default=((), 0))
        if not any(signals):
            return []
        headline, *remaining = preceding[headline_index:]
        return [headline, *filter(self._is_lead, remaining)]

    def _claim_to_head(self, block: Block, main: Element) -> tuple[bool, ...]:
        """Return headline signals, strongest first. Varying text rules out the site name."""
        element = block.element
        is_heading = block.element.tag in _HEADINGS
        if element not in self.boxes and not (
            is_heading and element in self._in_header
        ):
            return ()
        slot = self.slots[element]
        varies = len(slot.texts) > 1 and 2 * len(slot.texts) > len(slot.elements)
        return (
            varies and self._tree.is_title(block),
            varies and element.tag == "h1",
            varies and is_heading and element.parent is main.parent,
            self._tree.is_title(block),
            element.tag == "h1" and element in self.boxes and not block.linked,
        )

    def _is_lead(self, block: Block) -> bool:
        container = self.boxes.get(block.element)
        return bool(
            container
            and _LEAD_WORDS & _words(f"{block.element.names} {container.names}")
        )

    def _is_in(self, block: Block, main: Element) -> bool:
        """Return whether the block's container is ``main`` or has the same tag and label."""
        return self.boxes[block.element].kind == main.kind

    def _parts(self, main: Element) -> set[Element]:
        if (landmark := self._landmarks[main]) and "article" in (
            landmark.tag,
            landmark.role,
        ):
            return {landmark}
        if main.parent and (main.label or main.tag == "section"):
            return {
                sibling for sibling in main.parent.children if sibling.kind == main.kind
            }
        return {main}

    def _asides(
        self, main: Element, blocks: list[Block], record_slots: set[Slot]
    ) -> set[Element]:
        """Find link-heavy containers and trailing record lists to exclude from the article."""
        non_link_margin = Counter()
        is_trailing = {}
        after_body = True
        for block in reversed(blocks):
            after_body &= not self._is_in(block, main)
            for element in block.element.lineage():
                non_link_margin[element] += len(block.text) - 2 * block.linked
                is_trailing[element] = after_body
        link_heavy = {
            element for element, margin in non_link_margin.items() if margin < 0
        }
        record_lists = {
            e for e in is_trailing if is_trailing[e] and self.slots[e] in record_slots
        }
        containers = {
            e
            for e in link_heavy | record_lists
            if e.tag in ("div", "section", "ul", "ol")
        }
        return containers - set(main.lineage())


def _find_paragraphs(elements: list[Element]) -> set[Element]:
    """Return prose elements, plus sibling leaf ``div`` elements that act as paragraphs."""
    leaves = [
        element for element in elements if element.tag == "div" and not element.children
    ]
    sibling_counts = Counter((leaf.parent, leaf.label) for leaf in leaves)
    paragraph_divs = {
        leaf for leaf in leaves if sibling_counts[leaf.parent, leaf.label] > 1
    }
    return paragraph_divs | {
        element for element in elements if element.tag in PROSE_TAGS
    }


def _has_repeated_records(element: Element) -> bool:
    """Return whether multiple child containers share a label, as in a comment list."""
    labels = [
        c.label
        for c in element.children
        if c.label and c.tag in ("article", "div", "li")
    ]
    return len(set(labels)) < len(labels)


def _find_content_containers(tree: Tree) -> set[Element]:
    """Find elements that enclose ``<main>``, or a headline and most of the page's non-link text."""
    sizes, (root, *descendants) = Counter(), tree.elements
    for block in tree.blocks:
        sizes[block.element] += len(block.text) - block.linked
    for element in reversed(descendants):
        sizes[element.parent] += sizes[element]
    main_elements = (
        element for element in descendants if "main" in (element.tag, element.role)
    )
    headlines = (block.element for block in tree.blocks if _is_headline(tree, block))
    return {e for main in main_elements for e in main.lineage()} | {
        e
        for headline in headlines
        for e in headline.lineage()
        if 2 * sizes[e] > sizes[root]
    }


def _find_site_content_containers(trees: list[Tree], slots: Slots) -> set[Element]:
    """Find all pages' content containers, with a majority vote per slot to cover short articles."""
    containers = set().union(*map(_find_content_containers, trees))
    votes = Counter(slots[container] for container in containers)
    return containers.union(
        *(s.elements for s, count in votes.items() if 2 * count > len(s.elements))
    )


@lru_cache(maxsize=1024)
def _words(names: str) -> frozenset[str]:
    filtered_names = _DESCRIPTIVE_CLASS.sub("", names)
    return frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)))


def _is_boilerplate(element: Element, is_content_container: bool) -> bool:
    """Check for boilerplate markup. Content containers are exempt from form and keyword rules."""
    has_marker = element.tag == "form" or _words(element.names) & _BOILERPLATE_WORDS
    return element.tag in _BOILERPLATE_TAGS or bool(
        has_marker and not is_content_container
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or _words(element.names) - {"site", "page"} == {
        "header"
    }


def _is_landmark(element: Element) -> bool:
    return element.tag in _LANDMARKS or element.role in _LANDMARKS


def _is_headline(tree: Tree, block: Block) -> bool:
    return block.element.tag == "h1" or tree.is_title(block)


def _count_varying_text(pages: list[_Page]) -> Counter[Slot]:
    """Score each container slot by how much of its non-link text varies between pages."""
    unique_pages = {
        tuple(block.text for block in page.blocks): page for page in pages
    }.values()
    content_counts = Counter()
    slot_counts = Counter()
    slot_scores = Counter()
    for page in unique_pages:
        content_counts.update(set(map(page.content, page.blocks)))
        slot_counts.update({page.slots[container] for container in page.boxes.values()})
    for page in unique_pages:
        for block in page.blocks:
            container, count = (
                page.boxes[block.element],
                content_counts[page.content(block)],
            )
            weight = page.weight(container) * (
                1 if count == 1 else _CONSTANT_WEIGHT / count
            )
            # Normalize by sqrt(n), between sum and mean, so no rare layout or long page dominates.
            slot = page.slots[container]
            slot_scores[slot] += (
                weight * (len(block.text) - block.linked) / sqrt(slot_counts[slot])
            )
    return slot_scores


def _find_template_content(articles: list[_Article]) -> set[Content]:
    """Find template text repeated across articles, ignoring near-duplicates of earlier articles."""
    counts, body_slots, n_distinct = Counter(), set(), 0
    for contents, body in articles:
        body_slots.update(slot for slot, _ in body)
        if (
            sum(
                len(text) * (-1 if (slot, text) in counts else 1) for slot, text in body
            )
            > 0
        ):
            counts.update(set(contents))
            n_distinct += 1
    repeat_margin = Counter()
    for (slot, _), count in counts.items():
        repeat_margin[slot] += count if count > 1 else -1
    return {
        (slot, text)
        for (slot, text), count in counts.items()
        if count >= max(_LEAST_ARTICLES, _LEAST_SHARE * n_distinct)
        or (count > 1 and repeat_margin[slot] > 0 and slot not in body_slots)
    }
