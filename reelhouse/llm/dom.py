"""Parse web pages into trees of block and text nodes, and compute per-node features."""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np

from reelhouse.llm.boosting import NUM_BINS

LABEL_ATTRIBUTE = "data-main"
TEXT = "#text"

# Tags grouped by structural role. Any other non-inline tag is treated as a generic container.
TAG_GROUPS = (
    "div section center",
    TEXT,
    "#root",
    "p blockquote pre",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr td th caption",
    "figure figcaption",
    "article",
    "main",
)

# Keywords that hint at an element's purpose, matched against its tag, class, id, role and itemprop.
HINTS = {
    "content": "article articlebody content entry main post story",
    "navigation": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toc topnav",
    "header": "header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "social": "follow share sharing social tags",
    "form": "button fieldset form label login newsletter search select signup subscribe",
}
HINT_BITS = {name: 1 << index for index, name in enumerate(HINTS)}

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
# Maps each tag with an optional end tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: HINT_BITS[name] for name, words in HINTS.items() for word in words.split()
}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page(HTMLParser):
    """The visible nodes of a page, stored as parallel lists in document order; node 0 is the root.

    Inline elements only create a node if they have a boilerplate hint, so a text node is usually a whole block. Text
    after a block boundary gets a leading space. Missing and unmatched end tags are tolerated. ``labels`` holds the
    nearest :data:`LABEL_ATTRIBUTE` value, which training pages set to 1 for main content and 0 for exclusions.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.hints = ["#root"], [0], [0], [0]
        self.pieces: list[list[str]] = [[]]
        self.link_chars, self.labels = [0], [False]
        # Stack of open elements as (tag, node that receives their content, or None if hidden).
        self._open: list[tuple[str, int | None]] = [("#root", 0)]
        self._open_counts: Counter[str] = Counter()
        self._block_ended = True
        # Parse marked sections as comments, as browsers do; HTMLParser can raise on them.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self.texts = ["".join(fragments) for fragments in self.pieces]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._end_implied(tag)
        node = None if tag in _SKIPPED_TAGS else self._open[-1][1]
        hints = _WORD_TO_HINT_BIT.get(tag, 0)
        label = None
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                for word in _ATTRIBUTE_WORD.findall(value):
                    hints |= _WORD_TO_HINT_BIT.get(word.lower(), 0)
            elif name == "hidden" or (
                name == "style" and value and _HIDDEN_STYLE.search(value)
            ):
                node = None
            elif name == LABEL_ATTRIBUTE:
                label = value != "0"
        if node is not None and (not is_inline or hints > HINT_BITS["content"]):
            node = self._add(tag, node, hints, label)
            self._block_ended |= not is_inline
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag] or (
            tag in _INLINE_TAGS and self._open[-1][0] not in _INLINE_TAGS
        ):
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._block_ended |= node is not None and closed_tag not in _INLINE_TAGS

    def handle_data(self, data: str) -> None:
        parent = self._open[-1][1]
        if parent is None or (self._block_ended and data.isspace()):
            return
        if self._block_ended or self.tags[-1] != TEXT or self.parents[-1] != parent:
            self._add(TEXT, parent, 0, None)
        self.pieces[-1].append(" " + data if self._block_ended else data)
        self.link_chars[-1] += len(data) if self._open_counts["a"] else 0
        self._block_ended = False

    def _end_implied(self, tag: str) -> None:
        if tag not in _SKIPPED_TAGS and tag not in (
            "button",
            "label",
            "select",
            "option",
        ):
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and any(
            self._open_counts[end_tag] for end_tag in tags_to_close
        ):
            nearest_tag = next(
                name
                for name, _ in reversed(self._open)
                if name in tags_to_close or name in scope_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _add(self, tag: str, parent: int, hints: int, label: bool | None) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.hints.append(hints)
        self.pieces.append([])
        self.link_chars.append(0)
        self.labels.append(self.labels[parent] if label is None else label)
        return len(self.tags) - 1


class Forest:
    """The nodes of several pages in flat arrays, so tree traversals take one vectorized step per depth level."""

    def __init__(self, pages: Sequence[Page]) -> None:
        def concat_attr(name: str) -> list:
            return [value for page in pages for value in getattr(page, name)]

        sizes = [len(page.tags) for page in pages]
        self.bounds = np.cumsum([0, *sizes])
        self.roots = np.repeat(self.bounds[:-1], sizes)
        self.parents = np.array(concat_attr("parents")) + self.roots
        self.texts = concat_attr("texts")
        self.groups = np.array(
            [_TAG_TO_GROUP.get(tag, 0) for tag in concat_attr("tags")]
        )
        self.depths, self.hints, self.link_chars, self.labels = (
            np.array(concat_attr(name))
            for name in ("depths", "hints", "link_chars", "labels")
        )
        depth_order = np.argsort(self.depths, kind="stable")
        self.generations = np.split(
            depth_order, np.flatnonzero(np.diff(self.depths[depth_order])) + 1
        )[1:]

    def has_tag(self, tag: str) -> np.ndarray:
        """Return a mask of the nodes in the same :data:`TAG_GROUPS` entry as ``tag``."""
        return self.groups == _TAG_TO_GROUP[tag]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.generations):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def inherited(
        self, values: np.ndarray, combine: np.ufunc = np.bitwise_or
    ) -> np.ndarray:
        """Propagate ``values`` top-down, combining each node's value with those of all its ancestors."""
        values = values.copy()
        for nodes in self.generations:
            values[nodes] = combine(values[nodes], values[self.parents[nodes]])
        return values

    def features(self) -> np.ndarray:
        """One row per feature and one column per node, as :mod:`~reelhouse.llm.boosting` takes them."""

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.rint((NUM_BINS - 1) * numerator / np.maximum(denominator, 1))

        def log_scale(values: np.ndarray) -> np.ndarray:
            return 2 * np.log2(1 + values)

        num_nodes = len(self.parents)
        is_child = self.depths > 0
        own_chars = np.array([len(text.strip()) for text in self.texts])
        chars, link_chars, nodes = map(
            self.subtree_sums, (own_chars, self.link_chars, np.ones(num_nodes))
        )
        page_chars = chars[self.roots]
        h1_counts = self.subtree_sums(self.has_tag("h1"))
        char_offsets = np.cumsum(own_chars) - own_chars
        density = [
            log_scale(chars),
            log_scale(chars / nodes),
            bin_ratio(link_chars, chars),
            bin_ratio(chars, page_chars),
        ]
        density.append(
            bin_ratio(
                self.subtree_sums(own_chars * self.has_tag("p")[self.parents]), chars
            )
        )

        _, inverse, counts = np.unique(
            self.parents * len(TAG_GROUPS) + self.groups, False, True, True
        )
        siblings = np.bincount(self.parents, is_child, num_nodes)[self.parents]
        sibling_stats = [
            log_scale(siblings),
            bin_ratio(counts[inverse], siblings),
            bin_ratio(chars, chars[self.parents]),
        ]
        sibling_stats.append(
            bin_ratio(char_offsets - char_offsets[self.parents], chars[self.parents])
        )

        is_landmark = self.has_tag("article") | self.has_tag("main")
        has_boilerplate_hint = self.hints > HINT_BITS["content"]
        has_content_hint = self.hints == HINT_BITS["content"]
        # A wrapper like <div class="has-sidebar"> has a boilerplate hint but contains the title and much of the page.
        is_wrapper = (h1_counts > 0) & (self.subtree_sums(has_content_hint) > 0)
        inherited_hints = self.inherited(
            np.where(is_wrapper, self.hints & HINT_BITS["content"], self.hints)
        )
        context = [
            self.depths,
            bin_ratio(char_offsets - char_offsets[self.roots], page_chars),
            h1_counts,
            self.inherited(is_landmark),
            self.subtree_sums(
                has_content_hint & (inherited_hints == HINT_BITS["content"])
            )[self.roots],
            self.inherited(
                np.where(has_boilerplate_hint, density[3], NUM_BINS - 1), np.minimum
            ),
            self.inherited(
                np.where(h1_counts > 0, density[3], NUM_BINS - 1), np.minimum
            ),
            self.inherited(np.where(nodes > 4, density[2], 0), np.maximum),
            inherited_hints > HINT_BITS["content"],
        ]
        columns = [
            *(self.groups == group for group in range(len(TAG_GROUPS))),
            *(self.groups[self.parents] == group for group in range(len(TAG_GROUPS))),
            *(
                hints & bit > 0
                for hints in (self.hints, inherited_hints)
                for bit in HINT_BITS.values()
            ),
            *density,
            *(values[self.parents] for values in density),
            *sibling_stats,
            *context,
        ]
        return np.array(
            [np.minimum(column, NUM_BINS - 1).astype(np.uint8) for column in columns]
        )
