"""Extract a page's article from its block tree, using its site's wrapper.

The wrapper provides site-level statistics: which text nodes are constant across pages and so belong to the template,
which slots usually contain a lot of non-link text, and which elements are repeated records. The highest-weight slots
locate the article, even on a page whose article is shorter than its ads. Elements that the page itself marks as
boilerplate are also removed, since ads and comments vary from page to page just as articles do.
"""

from __future__ import annotations

from collections.abc import Iterator

from fleetgrain.llm.html_blocks import HEADINGS, TEXT, Block
from fleetgrain.llm.wrappers import Wrapper

# Text counts as template text once this many pages have it at the same position and none has different text there.
MIN_TEMPLATE_PAGES = 3
# If less than this share of the text varies, the pages are duplicates of one article, not evidence of a template.
_MIN_VARYING_SHARE = 0.1
# Constant text found in less than this share of articles comes from a duplicated article, not the template.
_STATIC_CONTENT_SHARE = 0.9
_MENU_LINK_SHARE = 0.8

# Elements that are part of body text, as opposed to layout containers.
_FLOW_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Elements whose article text can legitimately repeat on every page, such as an "Ingredients" heading.
_LABEL_TAGS = HEADINGS | frozenset(("caption", "dt", "th"))
_MENU_TAGS = frozenset(("div", "ol", "section", "td", "ul"))


def extract_article_text(page: Block, wrapper: Wrapper | None) -> str:
    """Return a page's article text, one text node per line, in document order."""
    root = _WeightedBlock(page, wrapper, None, trust_template=True)
    if root.weight < _MIN_VARYING_SHARE * (root.weight + root.template_weight):
        root = _WeightedBlock(page, wrapper, None, trust_template=False)
    root.drop_furniture(root.weight)

    nodes = list(root.elements())
    candidate = max(
        _find_content_root(root, nodes).elements(), key=_WeightedBlock.running_text
    )
    nearest_first = [*candidate.elements(), *reversed(nodes[: nodes.index(candidate)])]
    headline = next((node for node in nearest_first if node.is_headline), None)
    region = _expand_to_article(candidate, headline)

    prepend_headline = (
        headline
        and region not in headline.lineage()
        and nodes.index(headline) < nodes.index(region)
    )
    article_count = max(
        (node.pages for node in region.parts if node.weight), default=region.pages
    )
    return "\n".join(
        [
            *(headline.texts(article_count) if prepend_headline else ()),
            *region.texts(article_count),
        ]
    )


def _find_content_root(
    root: _WeightedBlock, nodes: list[_WeightedBlock]
) -> _WeightedBlock:
    """Return the ``article`` or ``main`` element with a headline or most of the weight, or else the page root."""
    headline_container = next(
        (node.article for node in nodes if node.is_headline and node.article), None
    )
    dominant_containers = (
        node
        for node in nodes
        if node.block.is_content and 2 * node.weight > root.weight
    )
    return headline_container or next(dominant_containers, root)


def _expand_to_article(
    candidate: _WeightedBlock, headline: _WeightedBlock | None
) -> _WeightedBlock:
    """Expand the container with the most body text, which may be just one section, to the whole article."""
    while candidate.parent and (
        candidate.is_flow
        or sum(node.kind == candidate.kind for node in candidate.parent.parts) > 1
    ):
        candidate = candidate.parent
    if candidate.article and candidate.article.block.tag == "article":
        return candidate.article
    if not (candidate.parent and candidate.parent.parent):
        return candidate
    # If there is no headline nearby, use a preceding sibling heading as the title.
    if not (headline and candidate.parent in headline.lineage()[:3]):
        preceding_siblings = candidate.parent.parts[
            : candidate.parent.parts.index(candidate)
        ]
        headline = next(
            (
                node
                for node in preceding_siblings
                if node.block.tag in HEADINGS and node.weight
            ),
            None,
        )
    return (
        candidate.parent.cut_to(headline, candidate)
        if headline and candidate not in headline.lineage()
        else candidate
    )


class _WeightedBlock:
    """A page block, weighted by the average character count at its position across the site's pages.

    Variable text counts towards ``weight``, constant text towards ``template_weight``, and link text towards ``links``.
    """

    def __init__(
        self,
        block: Block,
        wrapper: Wrapper | None,
        parent: _WeightedBlock | None,
        trust_template: bool,
    ) -> None:
        self.block = block
        self.parent = parent
        self.parts = []
        self.article = self if block.is_content else parent and parent.article
        self.pages, self.per_page = (
            (wrapper.pages, wrapper.uses / wrapper.pages) if wrapper else (1, 1)
        )
        self.is_template = self.is_slot = self.is_headline = self.has_headline = (
            self.was_in_furniture
        ) = False
        if block.tag == TEXT:
            chars, link_chars = (
                (wrapper.chars, wrapper.link_chars)
                if wrapper
                else (len(block.text), block.link_chars)
            )
            self.is_slot = bool(wrapper) and wrapper.constant is None
            self.is_template = (
                trust_template and self.pages >= MIN_TEMPLATE_PAGES and not self.is_slot
            )
            non_link_chars = (chars - link_chars) / self.pages
            self.links = link_chars / self.pages
            self.weight, self.template_weight = (
                (0.0, non_link_chars) if self.is_template else (non_link_chars, 0.0)
            )
            return

        child_wrappers = (
            wrapper.match(block.children) if wrapper else [None] * len(block.children)
        )
        seen_ids = set()
        for child, child_wrapper in zip(block.children, child_wrappers):
            self.parts.append(
                node := _WeightedBlock(child, child_wrapper, self, trust_template)
            )
            # A repeated wrapper node's statistics cover all of its blocks, so count them only for the first.
            if child_wrapper and id(child_wrapper) in seen_ids:
                node.weight = node.template_weight = node.links = 0.0
            seen_ids.add(id(child_wrapper))
        self.is_headline = block.tag == "h1" and not all(
            node.is_template for node in self.parts
        )
        self.has_headline = self.is_headline or any(
            [node.has_headline for node in self.parts]
        )
        self._sum_up()
        self.is_menu = self.links > _MENU_LINK_SHARE * (
            self.links + self.weight + self.template_weight
        )

    @property
    def kind(self) -> str:
        """The grouping key shared by siblings that are sections of the same text."""
        return "section" if self.block.key.startswith("section>") else self.block.key

    @property
    def is_flow(self) -> bool:
        """Whether this is body text: a text node, a paragraph-like element, or a container of a single text node."""
        return (
            self.block.tag in _FLOW_TAGS
            or len(self.parts) < 2
            and all(not node.parts for node in self.parts)
        )

    def running_text(self) -> float:
        """Return the weight of the body text directly in this element, averaged per occurrence if it repeats."""
        return sum([node.weight for node in self.parts if node.is_flow]) / self.per_page

    def lineage(self) -> list[_WeightedBlock]:
        """Return this node and its ancestors, innermost first."""
        return [self, *self.parent.lineage()] if self.parent else [self]

    def elements(self) -> Iterator[_WeightedBlock]:
        """Yield this element and its descendant elements in document order."""
        yield self
        for node in self.parts:
            if node.parts:
                yield from node.elements()

    def texts(self, article_count: int) -> Iterator[str]:
        """Yield descendant text, skipping template text found in nearly all articles unless it is a label."""
        for node in self.parts:
            is_static = (
                node.is_template and node.pages >= _STATIC_CONTENT_SHARE * article_count
            )
            if node.block.tag != TEXT:
                yield from node.texts(article_count)
            elif not is_static or self.block.tag in _LABEL_TAGS:
                yield node.block.text

    def drop_furniture(self, page_weight: float) -> None:
        """Remove menus and boilerplate, unless they contain both a headline and most of the page's weight."""
        retained_nodes = []
        for node in self.parts:
            is_boilerplate = (
                node.block.is_furniture or node.block.tag in _MENU_TAGS and node.is_menu
            )
            if (
                not is_boilerplate
                or node.has_headline
                and 2 * node.weight > page_weight
            ):
                retained_nodes.append(node)
                if node.parts:
                    node.drop_furniture(page_weight)
            elif node.has_headline:
                retained_nodes += self._rescued_headline(node)
        self.parts = retained_nodes
        if self.weight:
            self._sum_up()

    def cut_to(
        self, headline: _WeightedBlock, candidate: _WeightedBlock
    ) -> _WeightedBlock:
        """Trim this container to start at ``headline``, and drop containers after ``candidate``, such as comments."""
        start = next(
            index
            for index, node in enumerate(self.parts)
            if node is candidate or node in headline.lineage()
        )
        end = self.parts.index(candidate) + 1
        self.parts = self.parts[start:end] + [
            node for node in self.parts[end:] if node.block.tag in _FLOW_TAGS
        ]
        return self

    def _rescued_headline(self, header: _WeightedBlock) -> list[_WeightedBlock]:
        """Extract a header's headline unless it is likely the site name. Article headlines vary between pages."""
        headline = next(node for node in header.elements() if node.is_headline)
        is_standalone = headline.pages == 1 and self.parent and not header.links
        if not (
            self.article
            or is_standalone
            or any(node.is_slot for node in headline.parts)
        ):
            return []
        headline.parent, headline.was_in_furniture = self, True
        return [headline]

    def _sum_up(self) -> None:
        content_nodes = [
            node
            for node in self.parts
            if node.has_headline or not node.block.is_furniture
        ]
        self.weight = sum([node.weight for node in content_nodes])
        self.template_weight = sum([node.template_weight for node in content_nodes])
        self.links = sum([node.links for node in content_nodes])
