"""Parse raw, often malformed HTML into a well-nested tree of block elements and text nodes."""

from __future__ import annotations

import html
import re

from fleetgrain.llm.memo import remembered_if_short

TEXT = "#text"
MAX_DEPTH = 64

# Tags that start a block. Any other tag is treated as inline markup.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, and the elements that bound the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and words in class, id and role attributes, that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_TAGS = frozenset(("article", "main"))

_TOKEN_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|select|noscript|template|iframe|svg)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """An element with ``children``, or a text node with ``text``. Blocks with the same role share a ``key``."""

    __slots__ = (
        "children",
        "is_content",
        "is_furniture",
        "key",
        "link_chars",
        "tag",
        "text",
    )

    def __init__(
        self,
        tag: str,
        key: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ) -> None:
        self.tag = tag
        self.key = key
        self.text = text
        self.link_chars = link_chars
        self.is_furniture = is_boilerplate
        self.is_content = tag in _CONTENT_TAGS
        self.children: list[Block] = []


def parse_blocks(source: str) -> Block:
    """Parse a page into a tree of the blocks that contain text, dropping comments, scripts, styles and the like.

    Character references are decoded and whitespace is collapsed within each text node. A line break ends a text
    node. Missing end tags are implied and unmatched ones ignored; elements beyond ``MAX_DEPTH`` only end a text node.
    """
    builder = _TreeBuilder()
    tokens = _TOKEN_PATTERN.split(source)
    builder.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Block("page", "page")]
        self._too_deep = 0
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        # Tag of the inline boilerplate element whose text is being skipped, with one entry per nesting level.
        self._skipped: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._skipped:
            self._texts.append(text := html.unescape(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        key, is_boilerplate = _classify_element(
            tag,
            (
                attributes
                if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
                else ""
            ),
        )
        if tag in BLOCK_TAGS:
            self._start_block(Block(tag, key, is_boilerplate))
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif (
            tag in self._skipped[:1] or is_boilerplate and not self._skipped
        ) and tag not in _VOID_TAGS:
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            if self._too_deep:
                self._end_text()
                self._too_deep -= 1
            else:
                self._end_nearest(HEADINGS if tag in HEADINGS else (tag,), ())
        elif tag in self._skipped[:1]:
            self._skipped.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Block:
        self._end_from(1)
        return self._open[0]

    def _start_block(self, block: Block) -> None:
        self._end_text()
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
            self._end_from(len(self._open) - 1)
        if block.tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[block.tag])
        if len(self._open) < MAX_DEPTH:
            self._open.append(block)
        else:
            self._too_deep += 1

    def _end_text(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._open[-1].children.append(
                    Block(TEXT, TEXT, False, text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0
        self._skipped.clear()

    def _end_nearest(
        self, tags: tuple | set | frozenset, boundary_tags: tuple | set
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in boundary_tags:
                break
            if self._open[depth].tag in tags:
                self._end_from(depth)
                break

    def _end_from(self, depth: int) -> None:
        self._end_text()
        while len(self._open) > depth:
            block = self._open.pop()
            if block.children:
                # Distinguish containers that have no class, id or role by the tag of their first child.
                if block.key in ("div", "section", "td"):
                    block.key += f">{block.children[0].tag}"
                self._open[-1].children.append(block)


@remembered_if_short
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's key (its tag plus its class, id or role, without digits) and whether it is boilerplate."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    attribute_words = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(values.get(name, ""))]
        for name in ("class", "id", "role")
    ]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    has_boilerplate_word = any(
        word in _BOILERPLATE_WORDS for words in attribute_words for word in words
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or has_boilerplate_word
        and tag not in ("html", "body", "code", *HEADINGS)
    )
    return (
        ".".join([tag, *next(filter(None, attribute_words), [])[:4]])[:80],
        is_boilerplate,
    )
