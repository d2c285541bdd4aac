"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors, decaying
at each level. An element's score is then discounted by its link density. The top-scoring container is
kept, along with any siblings that appear to be part of the same article. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from shoptide.llm.batches import text_udf
from shoptide.llm.html_tree import HEADINGS, PARAGRAPHS, Element, TextBlock, parse

# Tags, ARIA roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip header masthead footer
    foot copyright legal sidebar side aside rail widget related recommended popular trending teaser tags
    cookie cookies consent gdpr notice alert disclaimer popup modal overlay newsletter subscribe signup login
    search share sharing social comment comments reply replies respond discussion disqus byline""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("content main text body prose".split())
# Modifier classes such as has-sidebar or tag-cookies do not indicate the element's own role.
_MODIFIERS = frozenset("has with without no is tag category".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Headings that start a comments section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(readers?'? |user )?comments?( \(\d+\))?:?|\d+ (repl(y|ies)|responses?)|leave a (reply|comment)",
    re.IGNORECASE,
)
_COMMAS = ",،、，"

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_LENGTH = 25
_CONTENT_MARKUP_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_FRAGMENT_RATIO = 0.2
_STRUCTURAL_TAGS = frozenset(
    "ul ol dl li dd blockquote figure section table thead tbody tr details".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null pages and pages
    without an article produce an empty string. All rows and other columns are preserved, except that
    an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [extract_page_text(html) for html in batch.to_pylist()]

    html = make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    return pages.withColumn("text", text_udf(extract_batch, "string")(html)).drop(
        "html"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse(html)
    comments = set(_find_unlabelled_comments(elements, blocks))

    def score_page(is_landmark: Callable[[Element], bool]) -> _ScoredPage:
        protected = _with_ancestors(filter(is_landmark, elements))
        boilerplate = {e for e in elements if _is_boilerplate(e, e in protected)} | (
            comments - protected
        )
        return _ScoredPage(elements, blocks, _with_descendants(elements, boilerplate))

    # Protect ancestors of the main element from being flagged as boilerplate by class or id. If only
    # fragments remain, fall back to protecting the ancestors of headlines.
    page = score_page(_is_main)
    if page.best_score() < _CONTENT_MARKUP_BONUS:
        fallback_page = score_page(lambda element: element.tag == "h1")
        page = (
            fallback_page
            if page.best_score() <= _FRAGMENT_RATIO * fallback_page.best_score()
            else page
        )
    return page.text()


class _ScoredPage:
    """A page's non-boilerplate text blocks, with the scores and text lengths of their ancestors."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[TextBlock],
        boilerplate: set[Element],
    ) -> None:
        self.elements = elements
        self.headed = {
            e: article
            for e in boilerplate
            if e.tag == "h1" and (article := _find_article_for_headline(e, boilerplate))
        }
        self.blocks = [
            block
            for block in blocks
            if block.owner not in boilerplate or block.owner in self.headed
        ]
        self.length, self.linked = Counter(), Counter()
        for block in self.blocks:
            self.length[block.owner] += len(block.text)
            self.linked[block.owner] += block.linked
        for element in reversed(elements[1:]):
            self.length[element.parent] += self.length[element]
            self.linked[element.parent] += self.linked[element]

        # own_points counts only an element's direct paragraphs, so a list of comments or teasers scores zero.
        self.points = Counter()
        self.own_points = Counter()
        for block in self.blocks:
            if not _has_high_link_density(block) and (
                block.owner.tag not in HEADINGS or block.owner.parent.tag == "article"
            ):
                comma_count = sum(map(block.text.count, _COMMAS))
                block_score = (
                    min(len(block.text) / _FULL_PARAGRAPH_LENGTH, 1)
                    + comma_count
                    + min(len(block.text) / 100, 3)
                )
                is_single_block_div = block.owner.tag == "div" and self.length[
                    block.owner
                ] == len(block.text)
                is_paragraph = block.owner.tag in PARAGRAPHS or (
                    is_single_block_div and not _is_page_root(block.owner.parent)
                )
                container = block.owner.parent.block if is_paragraph else block.owner
                self.own_points[container] += block_score
                for ancestor, weight in zip(
                    _iter_enclosing_blocks(container), _ANCESTOR_SCORE_WEIGHTS
                ):
                    self.points[ancestor] += block_score * weight

    def link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.length[element], 1)

    def score(self, element: Element) -> float:
        """Return the element's score, boosted for content markup and discounted by link density."""
        content_score = self.points[element]
        if content_score and (element.tag == "article" or _is_main(element)):
            content_score = 2 * content_score + 25
        elif content_score and not _CONTENT_WORDS.isdisjoint(
            _iter_attribute_words(element)
        ):
            content_score = 1.5 * content_score + _CONTENT_MARKUP_BONUS
        return content_score * (1 - self.link_density(element))

    def best_score(self) -> float:
        return max(map(self.score, self.points), default=0)

    def text(self) -> str:
        """Return the text of the `article`, including any headline in its header."""
        article_elements = set(self.article()) if self.points else set()
        ancestors = _with_ancestors(article_elements)
        selected = _with_descendants(
            self.elements,
            article_elements
            | {e for e, article in self.headed.items() if article in ancestors},
        )
        return "\n".join(
            block.text
            for block in self.blocks
            if block.owner in selected and not _has_high_link_density(block)
        )

    def article(self) -> Iterator[Element]:
        """Yield the top-scoring container and any siblings that are part of the same article."""
        top_candidate = max(self.points, key=self.score)
        container = self._whole_around(top_candidate)
        has_distinctive_markup = (
            "class" in container.attributes or container.tag == "section"
        )
        yield container
        for sibling in self.elements[1:]:
            if (
                sibling.parent is container.parent
                and sibling.block is sibling
                and self.link_density(sibling) < 0.25
            ):
                has_same_markup = (sibling.tag, sibling.attributes.get("class")) == (
                    container.tag,
                    container.attributes.get("class"),
                )
                has_high_score = self.own_points[sibling] >= max(
                    _SIBLING_SCORE_RATIO * self.points[top_candidate], 5
                )
                if container.tag == "article" or _is_main(container):
                    should_include = (
                        has_same_markup and has_high_score
                    ) or sibling.tag == "h1"
                else:
                    should_include = (
                        has_high_score
                        or sibling.tag in PARAGRAPHS
                        or (has_same_markup and has_distinctive_markup)
                    )
                if should_include:
                    yield sibling

    def _whole_around(self, candidate: Element) -> Element:
        """Walk up from a candidate, such as a list, a section or a wrapper's only child, to its article container."""
        ancestors = list(_iter_enclosing_blocks(candidate))
        if article := next(
            (element for element in ancestors if element.tag == "article"), None
        ):
            return article
        for parent in ancestors[1:]:
            is_structural = candidate.tag in _STRUCTURAL_TAGS and not _is_page_root(
                parent
            )
            if _is_main(candidate) or not (
                is_structural or self.length[parent] == self.length[candidate]
            ):
                break
            candidate = parent
        return candidate


def _is_page_root(element: Element) -> bool:
    return element.tag in ("body", "html", "")


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_boilerplate(element: Element, is_protected: bool) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return not (is_protected and element.tag == "form")
    if is_protected or not element.attributes or element.tag in ("html", "body", "h1"):
        return False
    words = set(_iter_attribute_words(element))
    return bool(
        words & _BOILERPLATE_WORDS - ({"header"} if element.tag in HEADINGS else set())
    )


def _find_unlabelled_comments(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Yield comments headings, their following siblings, and articles nested in one with its own paragraphs."""
    comment_headings = {
        b.owner
        for b in blocks
        if b.owner.tag in HEADINGS and _COMMENTS_HEADING_PATTERN.fullmatch(b.text)
    }
    long_paragraphs = {
        block.owner
        for block in blocks
        if block.owner.tag == "p" and len(block.text) >= 4 * _FULL_PARAGRAPH_LENGTH
    }
    article_by_element = {None: None}
    articles_with_paragraphs = set()
    comment_containers = set()
    for element in elements:
        enclosing_article = article_by_element[element.parent]
        article_by_element[element] = (
            element if element.tag == "article" else enclosing_article
        )
        if enclosing_article and element in long_paragraphs:
            articles_with_paragraphs.add(enclosing_article)
        if element in comment_headings and element.tag != "h1":
            comment_containers.add(element.parent)
        if element.parent in comment_containers or (
            element.tag == "article" and enclosing_article in articles_with_paragraphs
        ):
            yield element


def _find_article_for_headline(
    headline: Element, boilerplate: set[Element]
) -> Element | None:
    """Return the article whose header contains the headline, or None if it is in the page header."""
    ancestors = (
        element
        for element in islice(_iter_enclosing_blocks(headline), 4)
        if element not in boilerplate
    )
    articles = (
        e
        for e in ancestors
        if e.tag == "article" or not _ARTICLE_WORDS.isdisjoint(_iter_attribute_words(e))
    )
    return next((article for article in articles if not _is_page_root(article)), None)


def _has_high_link_density(block: TextBlock) -> bool:
    max_density = (
        1 if block.owner.tag in HEADINGS else 0.8 if block.owner.tag == "p" else 0.5
    )
    return block.linked > max_density * len(block.text)


def _iter_attribute_words(element: Element) -> Iterator[str]:
    for name in " ".join(
        element.attributes.get(attr, "") for attr in ("class", "id", "itemprop")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIERS.isdisjoint(words[:-1]):
            yield from words


def _iter_enclosing_blocks(element: Element) -> Iterator[Element]:
    """Yield a block element and its block-level ancestors, innermost first."""
    yield element
    while element.parent:
        element = element.parent.block
        yield element


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected
