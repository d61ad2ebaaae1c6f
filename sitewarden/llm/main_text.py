"""Main-text extraction by minimum-cut labelling.

A linear classifier gives each block the log-odds of being content, which become its capacity from the source or to the
sink. Adjacent blocks, and similar blocks under the same parent, are connected by edges whose weight decreases with DOM
distance. The minimum cut then separates content from boilerplate and smooths the labels, so a short line between
paragraphs is labelled as content and a sentence between menus as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.html_blocks import HEADING_TAGS, Element, Page, parse_page
from sitewarden.llm.min_cut import solve_min_cut

# Tags and class/id/role keywords that mark an element as boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus kommentare replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright cta dialog foot footer gdpr header legal login masthead menu modal nav
    navbar navigation newsletter notice overlay pager pagination popular popup promo rail recommended related search
    share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending werbung
    widget""".split()
)
# Boilerplate keywords that can also describe a section's topic, as in "side-effects" and "related-work".
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert complementary consent cookie cookies copyright dialog discussion foot gdpr legal login menu
    navigation notice popular rail recommended related replies reply respond responses search share sharing side
    social sponsor tags trending""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or a topic, such as "has-sidebar" and "tag-social".
CLASS_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S+|(?<![a-z])(?:has|with|no)[-_]\S+"
)

NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|our newsletter|share this"
    r"|enable javascript)\b|^(?:advertisement|sponsored|subscribe|sign up|log in|read more)\b"
    r"|^related(?:$|:| (?:articles?|content|links|posts?|stor(?:y|ies))\b)",
    re.IGNORECASE,
)
ADVERT_LABEL_PATTERN = re.compile(
    r"\W*(?:advert(?:isement)?|sponsored(?: \w+)?|anzeige|publicité|publicidad)\W*",
    re.I,
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Without a count, these can also be section headings within an article.
AMBIGUOUS_HEADING_PATTERN = re.compile(r"(?:responses|replies):?", re.IGNORECASE)
BYLINE_PATTERN = re.compile(
    r"^(?:(?:\S+ ){1,3}(?:says|said|wrote):|reply$|posted by\b|@\w|[a-z]{3,}_?\d+:)"
    r"|\b\d+ (?:minute|hour|day|week)s? ago$",
    re.IGNORECASE,
)
# Text-structuring elements, whose text is attributed to the enclosing container.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

SENTENCE_END_CHARS = '.!?。"”»'
BYLINE_CHARS = 60
FULL_BLOCK_CHARS = 200
CAPACITY_PER_LOGIT = 100


class BlockFeatures(NamedTuple):
    """Classifier features of a block, each in [0, 1]. The field defaults are the feature weights in log-odds."""

    bias: float = -2.8
    length: float = 1.0
    ends_sentence: float = 0.5
    link_share: float = -5.0
    in_furniture: float = -9.0
    in_article: float = 4.0
    container_share: float = 1.8
    rival_of_article: float = -2.0
    is_headline: float = 5.0
    stray_box: float = -1.5
    reads_as_notice: float = -3.0
    below_comments_heading: float = -8.0


class AmbiguousNameFeatures(NamedTuple):
    """Features of an article element that matches AMBIGUOUS_BOILERPLATE_WORDS.

    The field defaults are the feature weights, in log-odds of being boilerplate.
    """

    bias: float = 0.9
    is_named_by_class: float = 2.35
    is_section: float = -0.75
    opens_with_heading: float = -0.75
    heading_spells_name: float = -1.0
    unlinked_prose: float = -1.0
    link_share: float = 5.0
    opens_like_notice: float = 1.0
    reads_as_thread: float = 4.0


@dataclass(frozen=True)
class BlockClassifier:
    """Feature weights, plus the log-odds penalties for labelling adjacent blocks or similar siblings differently."""

    weights: BlockFeatures = BlockFeatures()
    adjacency: float = 1.2
    kinship: float = 0.6

    def content_blocks(self, html: str) -> list[str]:
        """Return the text of each block labelled as content, in document order."""
        page = parse_page(html)
        logits = [
            sum(weight * value for weight, value in zip(self.weights, features))
            for features in extract_block_features(page)
        ]
        edges = [
            (u, v, round(CAPACITY_PER_LOGIT * weight))
            for u, v, weight in self._ties(page)
        ]
        labels = solve_min_cut(
            [round(CAPACITY_PER_LOGIT * logit) for logit in logits], edges
        )
        return [
            block.text for block, is_content in zip(page.blocks, labels) if is_content
        ]

    def _ties(self, page: Page) -> Iterator[tuple[int, int, float]]:
        elements = [block.element for block in page.blocks]
        for i, (left, right) in enumerate(pairwise(elements)):
            tag_similarity = 1 if left.tag == right.tag else 0.5
            yield i, i + 1, self.adjacency * tag_similarity / max(
                left.distance(right) - 1, 1
            )
        last_index_by_signature: dict[tuple, int] = {}
        for i, element in enumerate(elements):
            if last_index_by_signature.get(element.make, i) < i - 1:
                yield last_index_by_signature[element.make], i, self.kinship
            last_index_by_signature[element.make] = i


def extract_main_text(
    pages_df: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    separator: str = " ",
) -> DataFrame:
    """Add a ``text`` column holding the content blocks of ``html``, joined by ``separator``.

    Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup is tolerated, and very long
    or deeply nested pages are not truncated. Ties are labelled as boilerplate. Rows are processed independently,
    without a shuffle, so duplicate rows are preserved. An existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            (
                separator.join(classifier.content_blocks(page.as_py() or ""))
                for page in html
            ),
            pa.string(),
        )

    return pages_df.withColumn("text", main_text(F.col("html").cast("string")))


def extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    """Yield the features of each block, in document order."""
    layout = _PageLayout(page)
    comments_end = 0
    for i, block in enumerate(page.blocks):
        element = block.element
        is_short = len(block.text) < FULL_BLOCK_CHARS
        if (
            i > layout.body.first
            and not layout.in_furniture[element]
            and COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comments_end = (
                comments_end if i < comments_end else layout.end_of_comments(i)
            )
        in_article = layout.is_in_article(element)
        is_headline = i == layout.headline
        yield BlockFeatures(
            bias=1,
            length=min(len(block.text) / FULL_BLOCK_CHARS, 1),
            ends_sentence=block.text[-1] in SENTENCE_END_CHARS,
            link_share=block.link_share,
            in_furniture=layout.in_furniture[element]
            and not is_headline
            or bool(ADVERT_LABEL_PATTERN.fullmatch(block.text)),
            in_article=in_article,
            container_share=layout.share(element),
            rival_of_article=not (in_article or is_headline or layout.may_hold_more(i)),
            is_headline=is_headline,
            stray_box=is_short
            and element.tag == "div"
            and layout.usual_tag != "div"
            and element is not layout.body,
            reads_as_notice=is_short and bool(NOTICE_PATTERN.search(block.text)),
            below_comments_heading=i < comments_end,
        )


class _PageLayout:
    """DOM analysis of a page: its boilerplate, its main text container (``body``) and the enclosing article."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._n_bylines = [
            0,
            *accumulate(map(self._is_byline, range(len(page.blocks)))),
        ]
        self._words = {element: _get_name_words(element) for element in page.elements}
        self._lone_boxes = Counter(
            element.make for element in page.elements if _is_single_block_div(element)
        )
        self._container: dict[Element, Element] = {}
        self._declared: dict[Element | None, Element | None] = {None: None}
        for element in page.elements:
            self._container[element] = self._container_of(element)
            enclosing_article = self._declared[element.parent]
            is_within_article = (
                enclosing_article is not None and enclosing_article.tag == "article"
            )
            self._declared[element] = (
                element
                if self._is_article(element) and not is_within_article
                else enclosing_article
            )

        self._furniture = self._find_furniture()
        self.in_furniture = self._inherited(self._furniture)
        self._scores: Counter[Element] = Counter()
        prose_chars_by_tag: Counter[str] = Counter()
        for block, prose_chars in zip(page.blocks, self._prose):
            if not self.in_furniture[block.element]:
                self._scores[self._container[block.element]] += prose_chars
                prose_chars_by_tag[block.element.tag] += prose_chars
        self.usual_tag = max(prose_chars_by_tag, key=prose_chars_by_tag.get, default="")
        self.body = self._find_body()
        article = self._declared[self.body] or self.body
        self.headline = self._find_headline(article)
        self._scope = self.body
        while self._scope.parent and (
            self.headline is None or not self._scope.holds(self.headline)
        ):
            self._scope = self._scope.parent
        self._is_complete = (
            self._is_article(article)
            or self.headline is not None
            and self._scope is self.body
        )
        self._in_parts = self._inherited(self._parts_of(article))

    def is_in_article(self, element: Element) -> bool:
        """Check whether an element is in the article. An article directly under html or body excludes div containers."""
        is_excluded_div = (
            self.body.tag in ("html", "body") and self._container[element].tag == "div"
        )
        return self._in_parts[element] and not is_excluded_div

    def may_hold_more(self, block_index: int) -> bool:
        """Check whether an article without clear bounds may extend to this block.

        The block must be inside the element that contains both the body and the headline.
        """
        return not self._is_complete and self._scope.holds(block_index)

    def share(self, element: Element) -> float:
        """Return the prose length of the element's container as a fraction of the body's, capped at 1."""
        return min(
            self._scores[self._container[element]] / max(self._scores[self.body], 1), 1
        )

    def end_of_comments(self, start: int) -> int:
        """Return the exclusive end index of the comment section that begins at block ``start``.

        The section ends at the next heading of equal or higher rank, or immediately if no comments follow.
        """
        blocks = self._page.blocks
        heading = self._page.blocks[start].element
        is_ambiguous = AMBIGUOUS_HEADING_PATTERN.fullmatch(
            blocks[start].text
        ) and self.is_in_article(heading)
        if heading.tag not in HEADING_TAGS:
            return start if is_ambiguous else start + 1

        def ends_section(other: Element) -> bool:
            return (
                other.tag in HEADING_TAGS
                and other.tag <= heading.tag
                and other.depth <= heading.depth
            )

        end = next(
            (
                i
                for i in range(start + 1, heading.parent.end)
                if ends_section(blocks[i].element)
            ),
            heading.parent.end,
        )
        return start if is_ambiguous and not self._reads_as_thread(start, end) else end

    def _is_byline(self, block_index: int) -> bool:
        """Check whether a block matches the byline pattern or is the short first line of a container."""
        text = self._page.blocks[block_index].text
        element = self._page.blocks[block_index].element
        container = (
            element if element.end - element.first > 1 else element.parent or element
        )
        starts_container = (
            container.tag in ("article", "div", "li")
            and container.first == block_index < container.end - 1
        )
        is_label = (
            len(text) < BYLINE_CHARS
            and text[-1] not in SENTENCE_END_CHARS
            and element.tag not in HEADING_TAGS
        )
        return (
            starts_container
            and is_label
            or bool(BYLINE_PATTERN.search(text, 0, BYLINE_CHARS))
        )

    def _reads_as_thread(self, start: int, end: int) -> bool:
        """Check whether at least one in six blocks in the range is a byline."""
        return 6 * (self._n_bylines[end] - self._n_bylines[start]) >= end - start

    def _container_of(self, element: Element) -> Element:
        """Return the container that an element's text is attributed to.

        A single-block div is treated as a paragraph if it is unnamed or shares its signature (``make``) with another.
        """
        is_paragraph = _is_single_block_div(element) and (
            not element.names or self._lone_boxes[element.make] > 1
        )
        return (
            self._container[element.parent]
            if is_paragraph or element.tag in TEXT_TAGS
            else element
        )

    def _is_article(self, element: Element) -> bool:
        return element.tag in ("article", "main") or bool(
            self._words[element] & ARTICLE_WORDS
        )

    def _inherited(self, roots: set[Element]) -> dict[Element | None, bool]:
        in_subtree: dict[Element | None, bool] = {None: False}
        for element in self._page.elements:
            in_subtree[element] = element in roots or in_subtree[element.parent]
        return in_subtree

    def _find_furniture(self) -> set[Element]:
        """Return the boilerplate elements.

        Page wrappers are excluded, such as a form or a "sidebar-layout" that contains a headline and most of the prose.
        """
        cum_prose = [0, *accumulate(self._prose)]
        main_starts = {
            element.first for element in self._page.elements if element.tag == "main"
        }
        cum_landmarks = [
            0,
            *accumulate(
                i in main_starts or b.element.tag == "h1"
                for i, b in enumerate(self._page.blocks)
            ),
        ]

        def is_wrapper(element: Element) -> bool:
            prose_fraction = (cum_prose[element.end] - cum_prose[element.first]) / max(
                cum_prose[-1], 1
            )
            is_full_page_form = (
                element.tag == "form"
                and prose_fraction > 0.9
                and cum_prose[-1] > 2 * FULL_BLOCK_CHARS
            )
            has_landmark = cum_landmarks[element.end] > cum_landmarks[element.first]
            is_named_content = (
                self._is_article(element) and not self._words[element] & COMMENT_WORDS
            )
            is_content = (
                has_landmark or is_named_content and element.end - element.first > 2
            )
            return (
                element.tag in ("body", "main")
                or is_full_page_form
                or is_content
                and prose_fraction > 0.5
            )

        def is_boilerplate(element: Element) -> bool:
            matched_words = self._words[element] & BOILERPLATE_WORDS
            if (
                element.tag in BOILERPLATE_TAGS
                or not matched_words <= AMBIGUOUS_BOILERPLATE_WORDS
            ):
                return True
            if not matched_words or element.first == element.end:
                return False
            parent = element.parent
            enclosing_article = self._declared[element.parent]
            is_below_headline = (
                cum_landmarks[element.first] > cum_landmarks[parent.first]
                and parent in headline_parents
            )
            if not (
                is_below_headline
                or enclosing_article is not None
                and enclosing_article.tag == "article"
            ):
                return True
            prose_chars, n_chars = (
                totals[element.end] - totals[element.first]
                for totals in (cum_prose, cum_chars)
            )
            features = self._name_evidence(element, matched_words, prose_chars, n_chars)
            return (
                sum(
                    weight * value
                    for weight, value in zip(AmbiguousNameFeatures(), features)
                )
                > 0
            )

        cum_chars = [0, *accumulate(len(block.text) for block in self._page.blocks)]
        headline_parents = {
            element.parent for element in self._page.elements if element.tag == "h1"
        }
        return {
            element
            for element in self._page.elements
            if is_boilerplate(element) and not is_wrapper(element)
        }

    def _name_evidence(
        self,
        element: Element,
        matched_words: set[str],
        prose_chars: float,
        n_chars: int,
    ) -> AmbiguousNameFeatures:
        first_block = self._page.blocks[element.first]
        starts_with_heading = first_block.element.tag in HEADING_TAGS
        return AmbiguousNameFeatures(
            bias=1,
            is_named_by_class=not matched_words <= _tokenize_name(element.anchor),
            is_section=element.tag == "section",
            opens_with_heading=starts_with_heading,
            heading_spells_name=starts_with_heading
            and matched_words <= _tokenize_name(first_block.text),
            unlinked_prose=min(prose_chars / FULL_BLOCK_CHARS, 1),
            link_share=1 - prose_chars / n_chars,
            opens_like_notice=bool(NOTICE_PATTERN.search(first_block.text))
            and element.tag not in HEADING_TAGS,
            reads_as_thread=self._reads_as_thread(element.first, element.end),
        )

    def _find_body(self) -> Element:
        """Return the container with the most prose, boosting those below a headline or inside an article."""
        headline_containers = set()
        is_below_headline = False
        for block, prose_chars in zip(self._page.blocks, self._prose):
            if not self.in_furniture[block.element]:
                if is_below_headline or block.element.tag == "h1":
                    headline_containers.add(self._container[block.element])
                is_below_headline = (
                    block.element.tag == "h1"
                    or is_below_headline
                    and prose_chars < FULL_BLOCK_CHARS / 2
                )

        def score_container(container: Element) -> float:
            enclosing_article = self._declared[container]
            boost = (
                1
                if enclosing_article is None
                else 8 if enclosing_article.tag == "article" else 4
            )
            return (
                self._scores[container]
                * boost
                * (6 if container in headline_containers else 1)
            )

        return max(self._scores, key=score_container, default=self._page.elements[0])

    def _find_headline(self, article: Element) -> int | None:
        """Return the index of the last h1 at or before the body's longest prose block.

        An h1 in boilerplate outside the article, such as a site logo, is skipped.
        """
        body_indices = range(self.body.first, self.body.end)
        content_indices = [
            i
            for i in body_indices
            if not self.in_furniture[self._page.blocks[i].element]
        ]
        for i in range(
            max(content_indices, key=self._prose.__getitem__, default=-1), -1, -1
        ):
            element = self._page.blocks[i].element
            is_article_header = article.holds(i) and article.tag not in ("html", "body")
            if element.tag == "h1" and (
                is_article_header or not self.in_furniture[element]
            ):
                return i
        return None

    def _parts_of(self, article: Element) -> set[Element]:
        """Return the article and body, plus siblings with the same signature, since a page may split either one."""
        adds_headline = (
            self.headline is not None
            and article.first <= self.headline < self.body.first
        )
        parts = (
            {self.body, article}
            if article.tag == "article" or adds_headline
            else {self.body}
        )
        signatures = {
            part.make for part in parts if part.names or part.tag == "section"
        }
        return parts | {
            other for other in self._page.elements if other.make in signatures
        }


def _is_single_block_div(element: Element) -> bool:
    return element.tag == "div" and element.end - element.first == 1


def _get_name_words(element: Element) -> set[str]:
    return (
        _tokenize_name(CLASS_MODIFIER_PATTERN.sub(" ", element.names))
        if element.names
        else set()
    )


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
