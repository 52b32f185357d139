"""Parse HTML, including malformed markup, into text blocks annotated with their tag path."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# A tag path is a bitset. The low bits are role flags derived from the markup: in the main content, in boilerplate,
# in an explicitly marked article, and whether the page marks any main content at all. The remaining bits hold the
# hashed names of all ancestors, of their classes, and of the innermost block element.
MARKED_MAIN = 1
MARKED_ASIDE = 2
MARKED_ARTICLE = 4
HAS_MAIN = 8
PATH_BITS = 160
_TAG_BITS = range(4, 71)
_CLASS_BITS = range(71, 101)
_LEAF_BITS = range(101, PATH_BITS)
_LEAF_MASK = (1 << PATH_BITS) - (1 << _LEAF_BITS.start)

# Extra flag used only during parsing: the innermost role is main content.
_NEAREST_IS_MAIN = 1 << PATH_BITS

# Void elements have no end tag, inline elements do not break a block, and skipped elements contain no page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)

# Elements whose end tag may be omitted before a sibling of the same name.
_AUTO_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Tag names, and keywords in class, id and role attributes, that identify the article or boilerplate.
_ARTICLE_WORDS = set("article entry post story".split())
_MAIN_WORDS = set("content main".split())
_ASIDE_TAGS = set("aside dialog footer form header menu nav".split())
_ASIDE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like "has-sidebar" or "tag-cookies" describe what an element contains, not what it is.
_MODIFIER_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]+")


class Block(NamedTuple):
    text: str
    path: int
    link_share: float


def split_blocks(html: str | None) -> list[Block]:
    """Split HTML into non-blank text blocks at block-level tags, decoding entities and collapsing whitespace."""
    html = html or ""
    parser = _ParserState()
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _SKIPPED_TAG_END_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        elif is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _ParserState:
    """The stack of open elements and the text accumulated so far."""

    def __init__(self):
        self._open: list[tuple[str, int]] = [("", 0)]
        self._n_open = Counter()
        self._blocks: list[Block] = []
        self._leaves: list[str] = []
        self._path, self._n_linked = -1, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS:
            self._pop("p")
        if tag in _AUTO_CLOSED_TAGS and tag == self._open[-1][0]:
            self._pop(tag)
        self._open.append((tag, _extend_path(self._open[-1][1], tag, attributes)))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            self._pop(tag)
        elif self._open[-1][0] in _INLINE_TAGS:
            self._pop(tag)

    def add_text(self, raw_text: str) -> None:
        self._leaves.append(unescape(raw_text))
        if raw_text and not raw_text.isspace():
            self._path &= self._open[-1][1]
            self._n_linked += len(raw_text) if self._n_open["a"] else 0

    def finish(self) -> list[Block]:
        self._end_block()
        resolved_paths = _resolve_roles(self._blocks)
        return [
            Block(text, resolved_paths[path], link_density)
            for text, path, link_density in self._blocks
        ]

    def _pop(self, tag: str) -> None:
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._leaves:
            if text := " ".join("".join(self._leaves).split()):
                self._blocks.append(
                    Block(text, self._path, min(self._n_linked / len(text), 1))
                )
            self._leaves, self._path, self._n_linked = [], -1, 0


def _extend_path(path: int, tag: str, attributes: str) -> int:
    words = (
        _attribute_words(attributes)
        if attributes and tag not in ("a", "body", "html")
        else set()
    )
    path |= _hashed_bit(tag, _TAG_BITS)
    for word in words:
        path |= _hashed_bit(word, _CLASS_BITS)
    if tag not in _INLINE_TAGS:
        path = path & ~_LEAF_MASK | _hashed_bit(tag, _LEAF_BITS)
    if tag == "main":
        return path & ~MARKED_ASIDE | MARKED_MAIN | _NEAREST_IS_MAIN
    if tag in _ASIDE_TAGS or words & _ASIDE_WORDS:
        return path & ~_NEAREST_IS_MAIN | MARKED_ASIDE
    if tag == "article" or words & _ARTICLE_WORDS:
        return path | MARKED_MAIN | _NEAREST_IS_MAIN | MARKED_ARTICLE
    return path | MARKED_MAIN | _NEAREST_IS_MAIN if words & _MAIN_WORDS else path


def _hashed_bit(name: str, bit_range: range) -> int:
    return 1 << bit_range[crc32(name.encode()) % len(bit_range)]


def _resolve_roles(blocks: list[Block]) -> dict[int, int]:
    """Map each tag path to the same path with its role flags resolved using the whole page.

    An article takes precedence over an enclosing wrapper if it holds most of that wrapper's text. It also takes
    precedence over an enclosing form or unclosed menu if nothing else is marked as main content.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.path] += len(block.text)
    main_paths = {
        path
        for path in text_lengths
        if path & (MARKED_MAIN | MARKED_ASIDE) == MARKED_MAIN
    }
    article_paths = {
        path
        for path in main_paths or text_lengths
        if path & _NEAREST_IS_MAIN and path & MARKED_ARTICLE
    }
    if 2 * sum(map(text_lengths.get, article_paths)) > sum(
        map(text_lengths.get, main_paths or text_lengths)
    ):
        main_paths = article_paths
    hash_mask = (1 << PATH_BITS) - (1 << _TAG_BITS.start)
    roles = {
        path: MARKED_MAIN | MARKED_ARTICLE if path in main_paths else MARKED_ASIDE
        for path in text_lengths
    }
    return {
        path: path & (hash_mask | role) | HAS_MAIN * bool(main_paths)
        for path, role in roles.items()
    }


def _attribute_words(attributes: str) -> set[str]:
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", value))
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            words.add("hidden")
    return words
