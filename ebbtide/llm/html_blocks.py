"""Parse a web page into a flat list of text blocks and compute the features used to classify them."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate, pairwise

FEATURES = (
    "region",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_paragraph",
)

# Element categories from the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details div footer form header main nav section td tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_SIBLING_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords matched against tag names, roles, classes and ids. An <article> nested in a layout element still counts as
# the main article; one nested in an aside does not.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright crumbs dialog disclaimer discussion foot footer gdpr legal menu "
    "modal nav navbar navigation newsletter notice pager pagination popular popup promo recommended related replies "
    "reply respond share sharing signup social sponsor sponsored subscribe trending".split()
)
_LAYOUT_WORDS = frozenset(
    "alert banner form header masthead rail search side sidebar toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_UNFINISHED_MARKUP = re.compile(r"<[!/?a-zA-Z]")
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*((readers?|user|your)\W+)?(comments?|replies|responses)[\W\d]*|leave a (comment|reply)",
    re.IGNORECASE,
)

# Fraction of the page's prose an element must contain to be the article core, with and without the title.
_SHARE_WITH_TITLE, _SHARE_WITHOUT_TITLE = 0.1, 0.5
# Prose thresholds: maximum link density, minimum word count in a <p>, and minimum word count in any other element.
_PROSE_LINK_DENSITY = 1 / 3
_PARAGRAPH_WORDS = 5
_BARE_WORDS = 30


class Region(IntEnum):
    """The page region of a block, inferred from its enclosing elements."""

    ASIDE = 0
    FRAME = 1
    OUTSIDE_CONTENT = 2
    UNMARKED = 3
    CONTENT = 4
    ARTICLE = 5


@dataclass(slots=True)
class Element:
    """An HTML element, the state its descendants inherit, and its block index range [`first`, `end`).

    `block_depth` is the depth of the innermost block-level element, which may be this one.
    """

    tag: str
    parent: "Element | None" = None
    block_depth: int = 0
    region: Region = Region.UNMARKED
    is_link: bool = False
    is_hidden: bool = False
    first: int = 0
    end: int = 0
    classes: str = ""


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_density: float
    element: Element
    region: Region

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        is_long = self.words >= (
            _PARAGRAPH_WORDS if self.element.tag == "p" else _BARE_WORDS
        )
        return (
            is_long and self.link_density <= _PROSE_LINK_DENSITY and not self.is_heading
        )


def extract_text_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, in document order, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser can fail on marked sections and overlong numeric character references. Treat them as browsers do:
    # as a comment and a replacement character, respectively.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<!_[")))
    parser.finish()
    blocks = parser.blocks
    best_region = max((block.region for block in blocks), default=Region.ASIDE)
    if best_region < Region.UNMARKED:
        return blocks
    core = _find_article_core(blocks, best_region, " ".join(parser.title.split()))
    content_indices = (
        range(core.first, core.end)
        if best_region == Region.ARTICLE
        else _expand_core(core, blocks, parser.containers)
    )
    for index, block in enumerate(blocks):
        if block.region >= Region.UNMARKED and index not in content_indices:
            block.region = Region.OUTSIDE_CONTENT
        elif block.region == Region.UNMARKED and core.end - core.first < len(blocks):
            block.region = Region.CONTENT
    return blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute `FEATURES` for each block of a page, padding with an empty neighbour at both ends."""
    stats = [
        (0, 0.0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0.0),
    ]
    return [
        (
            int(block.region),
            *current,
            *previous,
            *following,
            block.is_heading,
            block.element.tag == "p",
        )
        for block, previous, current, following in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]


def _find_article_core(blocks: list[Block], region: Region, title: str) -> Element:
    """Find the smallest element with enough prose that encloses the title, or the longest block if there is none."""
    candidates = [block for block in blocks if block.region == region]

    def score_prose(block: Block) -> float:
        return (
            block.words * (1 - block.link_density)
            if block.region == region and not block.is_heading
            else 0
        )

    titles = [
        block
        for block in candidates
        if block.element.tag == "h1" or (block.is_heading and block.text in title)
    ]
    seed = (
        max(titles, key=lambda block: (block.text in title, block.words))
        if titles
        else max(candidates, key=score_prose)
    )
    prefix_sums = [0, *accumulate(map(score_prose, blocks))]
    threshold = prefix_sums[-1] * (
        _SHARE_WITH_TITLE if titles else _SHARE_WITHOUT_TITLE
    )

    def is_article(element: Element) -> bool:
        if region == Region.ARTICLE:
            return element.tag == "article"
        return (
            element.tag != "p"
            and prefix_sums[element.end] - prefix_sums[element.first] > threshold
        )

    ancestor = seed.element
    while ancestor.parent and not is_article(ancestor):
        ancestor = ancestor.parent
    return ancestor


def _expand_core(
    core: Element, blocks: list[Block], containers: list[Element]
) -> set[int]:
    """Return the block indices of the core, extended to its outermost continuations, plus those marked as content.

    A continuation is a <section>, an element with the core's class, or prose under a heading. Other prose could be
    comments or a footer, so it is included only after a core that is just a lead paragraph or is shorter than it.
    Explicitly marked content is not extended past its end, unless it is not <main> and the prose after it is longer.
    """

    def get_candidates(indices: range) -> list[Block]:
        return [
            blocks[index]
            for index in indices
            if blocks[index].region >= Region.UNMARKED
        ]

    def get_prose_lengths(indices: range) -> list[int]:
        return [block.words for block in get_candidates(indices) if block.is_prose]

    core_span = range(core.first, core.end)
    sections = [
        (span, is_similar)
        for span, is_similar in _surrounding_sections(core, containers)
        if not _is_comments(get_candidates(span))
    ]
    trailing_prose = [
        block
        for span, _ in sections
        if span.start >= core.end
        for block in get_candidates(span)
        if block.is_prose
    ]
    is_lead = len(get_prose_lengths(core_span)) <= 1 or sum(
        block.words for block in trailing_prose
    ) > sum(get_prose_lengths(core_span))
    has_title = any(block.element.tag == "h1" for block in get_candidates(core_span))
    marked_words = sum(
        block.words
        for block in blocks
        if block.region == Region.CONTENT and block.is_prose
    )
    unmarked_words = sum(
        block.words for block in trailing_prose if block.region == Region.UNMARKED
    )
    has_explicit_end = marked_words > 0 and (
        marked_words >= unmarked_words
        or any(element.tag == "main" for element in containers)
    )
    first, end = core.first, core.end
    for span, is_similar in sections:
        candidates = get_candidates(span)
        if not candidates or (
            has_title if span.start < core.first else has_explicit_end
        ):
            continue
        if is_similar and any(
            block.link_density <= _PROSE_LINK_DENSITY and not block.is_heading
            for block in candidates
        ):
            first, end = min(first, span.start), max(end, span.stop)
        elif (
            get_prose_lengths(span)
            and (candidates[0].is_heading or (is_lead and span.start >= core.end))
            and not _looks_like_user_posts(candidates)
        ):
            last = max(index for index in span if blocks[index].is_prose)
            while (
                last + 1 < span.stop
                and blocks[last + 1].link_density <= _PROSE_LINK_DENSITY
            ):
                last += 1
            first, end = min(first, span.start), max(end, last + 1)
    other_indices = (index for span, _ in sections for index in span)
    return {
        *core_span,
        *(
            index
            for index in other_indices
            if first <= index < end or blocks[index].region == Region.CONTENT
        ),
    }


def _surrounding_sections(
    core: Element, containers: list[Element]
) -> list[tuple[range, bool]]:
    """Split the blocks outside the core at containers that are siblings of the core or its ancestors.

    Each index range is paired with whether it is a <section> or has the same tag and classes as the core.
    """
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    child_by_parent_id = {id(parent): child for child, parent in pairwise(path)}
    boundaries = {index for element in path for index in (element.first, element.end)}
    similar_spans = set()
    for element in containers:
        if sibling := child_by_parent_id.get(id(element.parent)):
            boundaries.update((element.first, element.end))
            matches_sibling = element.classes and (element.tag, element.classes) == (
                sibling.tag,
                sibling.classes,
            )
            if element.tag == "section" or (
                matches_sibling
                and (sibling.first, sibling.end) == (core.first, core.end)
            ):
                similar_spans.add((element.first, element.end))
    return [
        (range(*span), span in similar_spans)
        for span in pairwise(sorted(boundaries))
        if not core.first <= span[0] < core.end
    ]


def _is_comments(blocks: list[Block]) -> bool:
    return bool(
        blocks and blocks[0].is_heading and _COMMENTS_HEADING.fullmatch(blocks[0].text)
    )


def _looks_like_user_posts(blocks: list[Block]) -> bool:
    """Check for the typical layout of user posts: a subheading, then an author name directly above each paragraph."""
    preceding_blocks = [
        previous for previous, block in pairwise(blocks) if block.element.tag == "p"
    ]
    are_author_names = all(
        block.element.tag == "div" and block.words < _PARAGRAPH_WORDS
        for block in preceding_blocks
    )
    return (
        bool(preceding_blocks)
        and are_author_names
        and blocks[0].element.tag in _HEADING_TAGS - {"h1"}
    )


class _BlockParser(HTMLParser):
    """An HTML parser that collects text blocks and tolerates unmatched start and end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.containers: list[Element] = []
        self.title = ""
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            for tag_to_close in ("p", *_SIBLING_TAGS.get(tag, ())):
                if self._open[self._open[-1].block_depth].tag == tag_to_close:
                    self.handle_endtag(tag_to_close)
        if tag == "br":
            self._parts.append(" ")
        if tag in _VOID_TAGS:
            return
        attributes, parent = dict(attrs), self._open[-1]
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style") or "")
        )
        self._open_tags[tag] += 1
        self._open.append(
            Element(
                tag,
                parent,
                len(self._open) if tag in _BLOCK_TAGS else parent.block_depth,
                (
                    _classify_region(tag, attributes, parent.region)
                    if tag in _BLOCK_TAGS
                    else parent.region
                ),
                parent.is_link or (tag == "a" and "href" in attributes),
                parent.is_hidden or bool(is_hidden),
                len(self.blocks),
                classes=attributes.get("class") or "",
            )
        )
        if tag in _CONTAINER_TAGS:
            self.containers.append(self._open[-1])

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1].tag in _BLOCK_TAGS:
                    self._end_block()
                self._open[-1].end = len(self.blocks)
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1

    def handle_data(self, data):
        if self._open[-1].tag == "title":
            self.title = self.title or data
        elif not self._open[-1].is_hidden:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_parts.append(data)

    def finish(self) -> None:
        """Finish parsing. A truncated trailing tag or comment is discarded rather than emitted as text."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            link_density = min(
                len(" ".join(self._link_parts).split()) / len(words), 1.0
            )
            element = self._open[self._open[-1].block_depth]
            self.blocks.append(
                Block(
                    " ".join(words), len(words), link_density, element, element.region
                )
            )
        self._parts, self._link_parts = [], []


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    if tag in ("html", "body"):
        return parent_region
    tokens = {tag}
    if attributes:
        attribute_text = " ".join(
            attributes.get(key) or "" for key in ("role", "class", "id")
        )
        tokens.update(
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attribute_text))
        )
    if tag == "main":
        return max(parent_region, Region.CONTENT)
    if parent_region == Region.ASIDE or tokens & _ASIDE_WORDS:
        return Region.ASIDE
    if tag == "article":
        # Treat a nested <article> as a comment on the outer one.
        return Region.ASIDE if parent_region == Region.ARTICLE else Region.ARTICLE
    # Exempt an article's header because it contains the title.
    if tokens & _LAYOUT_WORDS and not (
        parent_region == Region.ARTICLE and "header" in tokens
    ):
        return Region.FRAME
    return (
        Region.CONTENT
        if tokens & _CONTENT_WORDS and parent_region == Region.UNMARKED
        else parent_region
    )
