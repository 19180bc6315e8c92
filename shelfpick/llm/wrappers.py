"""Wrapper induction: infer a site's template as a tree of slots that page elements align to.

Trees are aligned by simple tree matching (Yang, 1991). Unmatched page nodes are inserted into the
wrapper, as in partial tree alignment (Zhai and Liu, 2005).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from shelfpick.llm.dom import PROSE_TAGS, Element, Tree

# Above this count, sibling elements are treated as a list of records rather than page layout.
_MAX_PARTS = 12

# Matched children as (left index, right index, matched pairs of their own children).
Pairs = tuple[tuple[int, int, "Pairs"], ...]


@dataclass(eq=False)
class Slot:
    """A template node, with the elements aligned to it and their distinct texts."""

    tag: str
    label: str
    elements: list[Element]
    texts: set[str]
    children: list["Slot"]

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()


def induce_wrapper(pages: Sequence[Tree]) -> dict[Element, Slot]:
    """Align the parsed pages of one site and map each element to its slot."""
    wrapper = Slot("body", "", [], set(), [])
    for elements, blocks, _ in pages:
        outline = _build_outline(
            elements[:1], {block.element: block.text for block in blocks}
        )
        _merge_into_wrapper(wrapper, outline, match_trees(wrapper, outline)[1])
    return {element: slot for slot in wrapper.walk() for element in slot.elements}


def match_trees(left: Slot, right: Slot) -> tuple[int, Pairs]:
    """Return the weight and child pairs of the maximum-weight matching of two trees.

    The matching preserves depth and sibling order, and only equal tags match. A pair gets extra
    weight for having equal labels and for sharing a text.
    """
    row = [(0, ())] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, [(0, ())]
        for j, right_child in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if left_child.tag == right_child.tag:
                weight, child_pairs = match_trees(left_child, right_child)
                if prev_row[j][0] + weight > best[0]:
                    best = prev_row[j][0] + weight, (
                        *prev_row[j][1],
                        (i, j, child_pairs),
                    )
            row.append(best)
    weight = (
        1
        + 4 * (left.label == right.label)
        + 2 * (not left.texts.isdisjoint(right.texts))
    )
    return row[-1][0] + weight, row[-1][1]


def _build_outline(elements: list[Element], texts: dict[Element, str]) -> Slot:
    """Build a slot tree, collapsing sibling paragraphs and long record lists into repeating slots.

    This makes the tree's shape independent of page length and keeps matching cheap.
    """
    max_fanout = max(
        sum(child.tag not in PROSE_TAGS for child in element.children)
        for element in elements
    )
    children = [child for element in elements for child in element.children]
    group_by_label = len({child.label for child in children}) <= 2 * _MAX_PARTS
    groups = {}
    for child in children:
        is_repeating = (
            child.tag in PROSE_TAGS or max_fanout > _MAX_PARTS or len(elements) > 1
        )
        group_key = child.kind if group_by_label else child.tag
        groups.setdefault(group_key if is_repeating else child, []).append(child)
    return Slot(
        elements[0].tag,
        elements[0].label,
        elements,
        {texts[element] for element in elements if element in texts},
        [_build_outline(members, texts) for members in groups.values()],
    )


def _merge_into_wrapper(wrapper: Slot, page: Slot, pairs: Pairs) -> None:
    wrapper.elements += page.elements
    wrapper.texts |= page.texts
    merged, wrapper_start, page_start = [], 0, 0
    for wrapper_index, page_index, child_pairs in pairs:
        _merge_into_wrapper(
            wrapper.children[wrapper_index], page.children[page_index], child_pairs
        )
        merged += [
            *wrapper.children[wrapper_start:wrapper_index],
            *page.children[page_start:page_index],
        ]
        merged.append(wrapper.children[wrapper_index])
        wrapper_start = wrapper_index + 1
        page_start = page_index + 1
    wrapper.children = (
        merged + wrapper.children[wrapper_start:] + page.children[page_start:]
    )
