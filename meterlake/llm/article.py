"""Extract the main content of a page, using the subtrees that recur across its site to remove boilerplate."""

import re
from collections.abc import Callable, Container, Iterable
from itertools import accumulate
from typing import NamedTuple

from meterlake.llm.outline import HEADINGS, Element, Outline

# Tags, class/id/role keywords and headings that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( \(\d+\))?:?|leave a (reply|comment)"
    r"|related( articles| posts| stories)?|advertisement",
    re.I,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_WORDS = frozenset("article entry post story".split())
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_PROSE_TAGS = _TEXT_TAGS | frozenset("dl ol table tbody thead tr ul".split())
_MENU_LINK_DENSITY = 0.6

ElementMetric = Callable[[Element], int]


class Article(NamedTuple):
    """The main ``text``, with counts of the characters removed as site template and as other boilerplate."""

    text: str
    template_chars: int
    furniture_chars: int


def extract_article(
    page: Outline, recurring_digests: Container[int], sitewide_digests: Container[int]
) -> Article:
    """Extract the article by removing recurring subtrees, then page-specific boilerplate such as reader comments.

    Articles are republished and quote each other, so a match in ``recurring_digests`` is not enough to remove article
    prose. It must also be in ``sitewide_digests``, meaning it appears on nearly every page of the site.
    """
    if not page.blocks:
        return Article("", 0, 0)
    recurring_elements = [
        element for element in page.elements if element.digest in recurring_digests
    ]
    is_recurring = _block_coverage_mask(page, recurring_elements)
    is_boilerplate = _block_coverage_mask(
        page, _find_marked_boilerplate(page, _build_prose_counter(page, is_recurring))
    )
    prose_length = _build_prose_counter(page, is_boilerplate)
    titles = [
        e
        for e in page.elements
        if e.tag == "h1"
        and not is_boilerplate[e.first]
        and e.digest not in sitewide_digests
    ]
    in_content_element = _block_coverage_mask(
        page, filter(_is_content_element, page.elements)
    )
    title = min(
        titles,
        key=lambda e: (not in_content_element[e.first], is_recurring[e.first]),
        default=None,
    )
    is_republished = title is not None and is_recurring[title.first]
    body = _find_article_body(
        page,
        title,
        (
            prose_length
            if is_republished or not title
            else _build_prose_counter(page, is_boilerplate, is_recurring)
        ),
    )
    has_container = _is_content_element(body) or not body.holds(page.elements[0])

    def belongs_to_article(element: Element) -> bool:
        if title and element.holds(title) or has_container and element.holds(body):
            return True
        if not body.holds(element):
            return False
        if element.digest in sitewide_digests:
            return _is_content_element(body) and body.digest in recurring_digests
        return (
            is_republished
            or has_container
            and (
                element.tag in _PROSE_TAGS
                or 2 * prose_length(element) > prose_length(body)
            )
        )

    is_template = _block_coverage_mask(
        page,
        (element for element in recurring_elements if not belongs_to_article(element)),
    )
    is_menu = _block_coverage_mask(
        page,
        (e for e in _find_menus(page, has_container) if not (title and e.holds(title))),
    )
    content_blocks = []
    template_chars = 0
    boilerplate_chars = 0
    for index, block in enumerate(page.blocks):
        if is_template[index]:
            template_chars += len(block)
        elif (
            is_boilerplate[index]
            or is_menu[index]
            or not body.first <= index < body.last
        ):
            boilerplate_chars += len(block)
        else:
            content_blocks.append(block)
    return Article(" ".join(content_blocks), template_chars, boilerplate_chars)


def _find_marked_boilerplate(
    page: Outline, prose_length: ElementMetric
) -> Iterable[Element]:
    """Yield elements marked as boilerplate, excluding content wrappers such as ``<div class="has-sidebar">``."""
    in_content_element = _block_coverage_mask(
        page, filter(_is_content_element, page.elements)
    )
    landmark_starts = {
        element.first for element in page.elements if element.tag in ("h1", "main")
    }
    count_landmarks = _build_block_sum_metric(
        index in landmark_starts for index in range(len(page.blocks))
    )
    heading_starts = (
        element.first for element in page.elements if element.tag in HEADINGS
    )
    boilerplate_starts = {
        index
        for index in heading_starts
        if _BOILERPLATE_HEADING.fullmatch(page.blocks[index])
    }
    root = page.elements[0]
    for element in page.elements:
        words = {word.lower() for word in _NAME_WORD.findall(element.names)}
        is_header = element.tag == "header" or "header" in words
        if element.tag in _BOILERPLATE_TAGS:
            yield element
        elif (
            element.tag == "form"
            or words & _BOILERPLATE_WORDS
            or element.first in boilerplate_starts
            or (
                is_header
                and not in_content_element[element.first]
                and not words & _ARTICLE_WORDS
            )
        ):
            if element.tag not in ("html", "body") and not (
                count_landmarks(element)
                and 2 * prose_length(element) > prose_length(root)
            ):
                yield element


def _find_article_body(
    page: Outline, title: Element | None, prose_length: ElementMetric
) -> Element:
    """Find the title's nearest ancestor that is a content element or has over a third of the non-title prose."""
    root = page.elements[0]
    if title is None:
        content_elements = [
            element
            for element in page.elements
            if _is_content_element(element) and prose_length(element)
        ]
        return max(
            content_elements,
            key=lambda element: (element.tag == "article", prose_length(element)),
            default=root,
        )
    for element in reversed(
        [element for element in page.elements if element.holds(title)]
    ):
        if _is_content_element(element):
            return element
        if 3 * (prose_length(element) - prose_length(title)) > prose_length(
            root
        ) - prose_length(title):
            body = Element(element.tag, element.names, element.first, element.last)
            for sibling in page.elements:
                if (sibling.first, sibling.tag, sibling.names) == (
                    body.last,
                    body.tag,
                    body.names,
                ):
                    body.last = (
                        sibling.last
                        if body.names or body.tag == "section"
                        else body.last
                    )
            return body
    return root


def _find_menus(page: Outline, has_container: bool) -> Iterable[Element]:
    """Find elements whose blocks all have high link density.

    Text elements are exempt if the article has its own container, as a single paragraph or list item may be a link.
    """
    count_prose_blocks = _build_block_sum_metric(
        link_chars < _MENU_LINK_DENSITY * len(block)
        for block, link_chars in zip(page.blocks, page.linked)
    )
    return (
        e
        for e in page.elements
        if not count_prose_blocks(e) and not (has_container and e.tag in _TEXT_TAGS)
    )


def _is_content_element(element: Element) -> bool:
    return element.tag in ("article", "main")


def _build_prose_counter(page: Outline, *exclusion_masks: list[bool]) -> ElementMetric:
    """Return a function that counts an element's characters, ignoring link text and excluded blocks."""
    rows = zip(page.blocks, page.linked, *exclusion_masks)
    return _build_block_sum_metric(
        0 if any(excluded) else len(block) - link_chars
        for block, link_chars, *excluded in rows
    )


def _build_block_sum_metric(block_values: Iterable[int]) -> ElementMetric:
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.last] - prefix_sums[element.first]


def _block_coverage_mask(page: Outline, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the blocks contained in any of the elements."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
