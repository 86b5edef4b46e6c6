"""Split a web page into leaf blocks: the runs of visible text between block-level tags, each with its tag path.

HTML is rarely well formed, so the parser applies common browser error recovery. It runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in an element's class, id, role or aria-label that hint at its purpose.
HINTS = {
    "chrome": "ad ads advert advertisement alert banner breadcrumb complementary consent contentinfo cookie copyright "
    "dialog foot footer gdpr login masthead menu modal nav navigation newsletter notice pagination popup promo "
    "recommended related search share side sidebar signup social sponsor subscribe tags toolbar topbar widget".split(),
    "comment": "comment discussion replies reply responses thread".split(),
    "head": "head header top".split(),
    "content": "article body content entry main post story text".split(),
}

# A path is a bitmask of the tags and hints on a block's ancestors, plus the category of the nearest hint.
_INLINE_FLAGS = ("a", "button", "cite", "ins", "label", "small", "time")
PATH_FLAGS = (
    *sorted(BLOCK_TAGS),
    *_INLINE_FLAGS,
    *HINTS,
    "near_chrome",
    "near_content",
    "hint_in_anchor",
)
FLAG_BITS = {name: 1 << bit for bit, name in enumerate(PATH_FLAGS)}
_HIDDEN_BIT = 1 << len(PATH_FLAGS)
_HINT_BIT_BY_WORD = {
    word: FLAG_BITS[category] for category, words in HINTS.items() for word in words
}

# The id of these elements is usually an anchor named after the topic, such as "related-work". Hints in it therefore set
# a separate flag, unless the id contains "comments".
_ANCHORED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_HEADING_MASK = sum(FLAG_BITS[tag] for tag in _ANCHORED_TAGS - {"section"})

# Words are often concatenated, as in "commentlist" or "leftnav". Short hints also occur in unrelated words, such as
# "shadow" or "inside", so within a longer word they match only next to one of these position or container words.
_FILLER_WORDS = "area bar block bottom box col container inline left list main page right site slot sub top wrap wrapper"
_FILLER_PATTERN = f"(?:{_FILLER_WORDS.replace(' ', '|')})"
_HINT_WORDS_LONGEST_FIRST = sorted(_HINT_BIT_BY_WORD, key=len, reverse=True)
_HINT_PATTERN = re.compile(
    f"^{_FILLER_PATTERN}??({'|'.join(_HINT_WORDS_LONGEST_FIRST)}){_FILLER_PATTERN}?$|({'|'.join(w for w in _HINT_WORDS_LONGEST_FIRST if len(w) > 5)})(?!ary)"
)

# Names like "has-sidebar" or "tag-social" describe an element's contents or topic rather than its role.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An HTML element with its accumulated ``path`` flags and ``box``, its nearest block-level ancestor or itself."""

    def __init__(self, tag: str, parent: Element | None, path: int):
        self.tag = tag
        self.parent = parent
        self.path = path
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in BLOCK_TAGS else self


class Block(NamedTuple):
    """A run of text with the path flags common to all its text nodes, its block-level element and its link density."""

    text: str
    path: int
    box: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. ``<br>`` becomes a space."""
    current = Element("", None, 0)
    open_tags, text_nodes, blocks = Counter(), [], []

    def flush_block() -> None:
        if text := " ".join(
            "".join([node_text for node_text, _ in text_nodes]).split()
        ):
            path, link_chars, total_chars = -1, 0, 0
            for node_text, element in text_nodes:
                if not node_text.isspace():
                    path = path & element.path
                    total_chars = total_chars + len(node_text)
                    link_chars += len(node_text) if element.path & FLAG_BITS["a"] else 0
            blocks.append(
                Block(text, path, text_nodes[0][1].box, link_chars / total_chars)
            )
        text_nodes.clear()

    def close_tag(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, is_end_tag, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not current.path & _HIDDEN_BIT:
            text_nodes.append((_decode_char_refs(text), current))
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text_nodes.append((" ", current))
        elif text_nodes and tag in BLOCK_TAGS:
            flush_block()
        if is_end_tag:
            if open_tags[tag]:
                close_tag(tag)
            continue
        while tag in BLOCK_TAGS and (
            current.box.tag == "p"
            or current.box.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            close_tag(current.box.tag)
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            current = Element(
                tag, current, _extend_path_flags(current.path, tag, attributes)
            )
            open_tags[tag] += 1
    flush_block()
    return blocks


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references. Decimal references with too many digits for a code point become U+FFFD."""
    if "&" not in text:
        return text
    return unescape(re.sub(r"&#[0-9]{8,};?", "�", re.sub(r"&#0+(?=[0-9])", "&#", text)))


def _extend_path_flags(path: int, tag: str, attributes: str) -> int:
    """Return the parent's path flags updated with a child element's tag and attributes."""
    path |= _HIDDEN_BIT if tag in _HIDDEN_TAGS else FLAG_BITS.get(tag, 0)
    if tag in ("article", "main"):
        path = path & ~FLAG_BITS["near_chrome"] | FLAG_BITS["near_content"]
    if not attributes or tag in ("html", "body"):
        return path
    hints = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if (
            name == "id"
            and (tag in _ANCHORED_TAGS or path & _HEADING_MASK)
            and "comments" not in value.lower()
        ):
            path |= (
                FLAG_BITS["hint_in_anchor"]
                if _parse_hint_flags(value) & ~FLAG_BITS["content"]
                else 0
            )
        elif name in ("class", "id", "role", "aria-label"):
            hints |= _parse_hint_flags(value)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            path |= _HIDDEN_BIT
    if hints & (FLAG_BITS["chrome"] | FLAG_BITS["comment"]):
        path = path & ~FLAG_BITS["near_content"] | FLAG_BITS["near_chrome"]
    elif hints & FLAG_BITS["content"]:
        path = path & ~FLAG_BITS["near_chrome"] | FLAG_BITS["near_content"]
    return path | hints


@lru_cache(maxsize=1024)
def _parse_hint_flags(names: str) -> int:
    """Return the bitmask of hints found in an attribute value."""
    hints = 0
    for word in _NAME_PART_PATTERN.findall(_DESCRIPTIVE_NAME_PATTERN.sub("", names)):
        for word_match, substring_match in _HINT_PATTERN.findall(word.lower()):
            hints |= _HINT_BIT_BY_WORD[word_match or substring_match]
    return hints
