"""Generate training examples for the block classifier without manual labelling.

Pages with semantic markup for the article and its boilerplate can be labelled automatically. However, a crawl sample has
few templates, and the pages that most need a model lack such markup. The sample's words are therefore also used to fill
random layouts, whose labels are known by construction and whose semantic markup is often omitted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from skyledger.llm.html_blocks import HINTS, FLAG_BITS, Block, extract_leaf_blocks

Example = tuple[list[Block], list[bool]]

_BOILERPLATE_MASK = sum(
    FLAG_BITS[name]
    for name in "aside button chrome comment dialog footer form menu nav".split()
)

# Sentinel prefix on each main-content block of a generated page. It is stripped after parsing.
_MAIN_TEXT_MARKER = "\ue000"

# Typical boilerplate keywords, by category.
KEYWORDS = {
    "discussion": "comment comments discussion replies reply responses said says wrote".split(),
    "small print": "© accept contact cookie cookies copyright policy privacy reserved rights terms".split(),
    "selling": "ad advertisement buy newsletter offer sponsored subscribe".split(),
    "onward": "about archive follow popular recommended related share tags trending".split(),
}

# Pairs of (thread wrapper tag, comment template). An empty tag means each comment gets its own container.
_COMMENT_TEMPLATES = (
    ("", "<p>{said}</p>{reply}"),
    ("", "<div>{author}</div><p>{said}</p>{reply}"),
    ("", "<div>{author}</div><div><p>{said}</p><p>{said}</p></div>{reply}"),
    ("", "<h4>{author}</h4><p>{said}</p>{reply}"),
    ("", "<p>{author}</p><p>{said}</p>{reply}"),
    ("", "{author}<p>{said}</p>{reply}"),
    ("", "{author} {said} {reply}"),
    ("span", "<p>{author} {said} {reply}</p>"),
    ("span", "<blockquote>{said} {reply}</blockquote>"),
    ("ul", "<li>{said} {reply}</li>"),
    ("ul", "<li><div>{author}</div><p>{said}</p>{reply}</li>"),
    ("ol", "<li>{author}<p>{said}</p>{reply}</li>"),
    ("dl", "<dt>{author}</dt><dd>{said} {reply}</dd>"),
    ("table", "<tr><td>{author}</td><td>{said} {reply}</td></tr>"),
)


def build_training_examples(
    htmls: Sequence[str], n_layouts: int, rng: Random
) -> list[Example]:
    """Return the pages that can be labelled from markup, plus ``n_layouts`` synthetic pages.

    The synthetic pages use words from the input pages and some numbers.
    """
    pages = [extract_leaf_blocks(html) for html in htmls]
    words = [
        word
        for blocks in pages
        for block in blocks
        for word in block.text.split()
        if len(word) < 40
    ]
    # Mix boilerplate keywords into articles too, so that no single word classifies a paragraph as boilerplate.
    words += [
        *map(str, range(100)),
        *rng.choices(sum(KEYWORDS.values(), []), k=len(words) // 200),
    ]
    return [
        *filter(None, map(self_labelled, pages)),
        *(RandomLayout(words, rng).example() for _ in range(n_layouts)),
    ]


def self_labelled(blocks: list[Block]) -> Example | None:
    """Label a page's blocks using its ``article`` element, or return None if it has no article content."""
    labels = [
        bool(block.path & FLAG_BITS["article"]) and not block.path & _BOILERPLATE_MASK
        for block in blocks
    ]
    return (blocks, labels) if any(labels) else None


class RandomLayout:
    """A synthetic page built from the given words: an article with menus, notices, adverts, forms and comments."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._tagged, self._hinted = rng.choice(
            [(1, 0.3), (0.9, 0.9), (0.5, 0.5), (0, 1), (0, 0)]
        )
        self._paragraph_tag = "p" if self._chance(0.85) else "div"

    def example(self) -> Example:
        """Generate a page and return its blocks and labels."""
        blocks = extract_leaf_blocks(self._page())
        labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
        return [
            block._replace(text=block.text.removeprefix(_MAIN_TEXT_MARKER))
            for block in blocks
        ], labels

    def _page(self) -> str:
        density = self._random.choice([0, 0.5, 1, 1, 1, 1])

        def sample(*parts) -> str:
            return "".join(
                build()
                for build, probability in parts
                if self._chance(probability * density)
            )

        top = sample(
            (self._notice, 0.3),
            (self._header, 0.7),
            (self._menu, 0.6),
            (self._advert, 0.3),
        )
        tail = sample(
            (self._link_line, 0.2),
            (self._menu, 0.15),
            (self._advert, 0.2),
            (self._sidebar, 0.1),
        )
        tail += sample((self._comments, 0.6), (self._form, 0.2))
        column = self._article(tail) if self._chance(0.25) else self._article("") + tail
        columns = [
            sample((self._sidebar, 0.25)),
            self._wrapped(column, "main"),
            sample((self._sidebar, 0.5)),
        ]
        bottom = sample((self._form, 0.15), (self._footer, 0.9), (self._notice, 0.2))
        if self._chance(0.08):
            columns = [
                "<table><tr>",
                *[f"<td>{cell}</td>" for cell in columns],
                "</tr></table>",
            ]
        page = self._framed(top + self._framed("".join(columns)) + bottom)
        page = f"<form>{page}</form>" if self._chance(0.08) else page
        return f"<body>{page}</body>" if self._chance(0.8) else page

    def _article(self, tail: str) -> str:
        title = (
            self._heading("h1" if self._chance(0.8) else "h2", 14, linked=0.25)
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.25):
            title = self._box(title, "header", "content", "head")
        parts = [self._main_part() for _ in range(self._length(1, 24))]
        if has_sections := self._chance(0.35):
            if self._chance(0.4):
                title, parts[0] = "", title + parts[0]
            parts = list(self._sections(parts, self._random.choice([1, 4, 12])))
        for build, probability in (
            (self._chapter, 0.2),
            (self._advert, 0.3),
            (self._sidebar, 0.15),
            (self._link_line, 0.15),
        ):
            if self._chance(probability):
                parts.insert(self._random.randrange(len(parts) + 1), build())
        inner = title + self._wrapped("".join(parts), "div") + tail
        has_container = has_sections or self._tagged == 1 or self._chance(0.8)
        return self._box(inner, "article", "content") if has_container else inner

    def _sections(self, parts: list[str], max_parts: int) -> Iterator[str]:
        while parts:
            length = self._length(1, max_parts)
            yield self._box("".join(parts[:length]), "section", "content")
            parts = parts[length:]

    def _chapter(self) -> str:
        parts = [
            self._heading("h2", 9),
            *(self._main_part() for _ in range(self._length(1, 6))),
        ]
        return f"<section{self._anchor(0.7)}>{''.join(parts)}</section>"

    def _heading(self, tag: str, max_words: int, linked: float = 0.1) -> str:
        text = _MAIN_TEXT_MARKER + self._text(1, max_words)
        return f"<{tag}{self._anchor(0.2)}>{self._tag(text, 'a') if self._chance(linked) else text}</{tag}>"

    def _anchor(self, probability: float) -> str:
        """With the given probability, return an ``id`` attribute containing a misleading boilerplate hint."""
        return f' id="{self._name("chrome")}"' if self._chance(probability) else ""

    def _main_part(self) -> str:
        def render(tag: str, max_words: int) -> str:
            return f"<{tag}>{_MAIN_TEXT_MARKER}{self._text(1, max_words)}</{tag}>"

        weights = {
            "paragraph": 40,
            "heading": 4,
            "list": 2,
            "link": 2,
            "quote": 1,
            "code": 1,
            "table": 1,
            "figure": 1,
        }
        (kind,) = self._random.choices(list(weights), weights.values())
        if kind == "heading":
            return self._heading(self._random.choice(["h2", "h2", "h3", "h4"]), 9)
        if kind == "link":
            return f"<p><a>{_MAIN_TEXT_MARKER}{self._text(8, 150)}</a></p>"
        if kind == "list":
            tag = self._random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(render('li', 25) for _ in range(self._length(2, 6)))}</{tag}>"
        if kind == "quote":
            return (
                f"<blockquote>{render('p', 60)}</blockquote>"
                if self._chance(0.5)
                else render("blockquote", 60)
            )
        if kind == "code":
            return render("pre", 60)
        if kind == "figure":
            return f"<figure><img>{render('figcaption', 25)}</figure>"
        if kind == "table":
            return f"<table><tr>{render('th', 3)}{render('th', 3)}<tr>{render('td', 8)}{render('td', 8)}</table>"
        if self._chance(0.15):
            return f"<{self._paragraph_tag}>{_MAIN_TEXT_MARKER}{self._text(4, 60)} {self._link(5)}</{self._paragraph_tag}>"
        return render(self._paragraph_tag, 400)

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1", "h2"])
        site_name = self._link(4) if self._chance(0.6) else self._text(1, 8)
        return self._box(
            f"<{tag}>{site_name}</{tag}>{self._menu() if self._chance(0.6) else ''}",
            "header",
            "head",
        )

    def _menu(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self._length(2, 8))]
        menu_html = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )
        return self._box(menu_html, "nav", "chrome") if max_words == 3 else menu_html

    def _link_line(self) -> str:
        prefix = self._worded("onward", 2) if self._chance(0.5) else ""
        return self._tag(
            " ".join([prefix, *(self._link(2) for _ in range(self._length(2, 6)))]),
            "p",
            "div",
        )

    def _notice(self) -> str:
        text = self._tag(self._worded("small print", 40), "p", "span")
        return self._box(
            text + self._random.choice(["", self._link(2), "<button>OK</button>"]),
            "div",
            "chrome",
        )

    def _advert(self) -> str:
        label = (
            self._tag(self._worded("selling", 1), "span", "small", "div")
            if self._chance(0.3)
            else ""
        )
        text = self._link(15) if self._chance(0.5) else self._worded("selling", 40)
        inner = f"{label} {self._tag(text, 'p', 'span', 'span')}"
        if self._chance(0.05):
            return f"<ins>{inner}</ins>"
        if self._hinted == 1 and self._chance(0.2):
            return f"<figure class='{self._name('chrome')}'><figcaption>{inner}</figcaption></figure>"
        return self._box(
            inner,
            self._random.choice(["div", "div", "aside", "aside", "section"]),
            "chrome",
        )

    def _sidebar(self) -> str:
        blurb = "".join(
            f"<p>{self._text(5, 150)}</p>" for _ in range(self._length(1, 3))
        )
        if self._chance(0.2):
            teaser = f"<h3>{self._link(9)}</h3><p>{self._text(5, 70)}</p>"
            blurb = self._box(teaser, "article", "content") * self._length(1, 3)
        parts = [
            self._tag(self._worded("onward", 4), "h2", "h3", "h3", "h4", "b"),
            blurb,
            self._menu(12),
        ]
        inner = self._wrapped(
            "".join(part for part in parts if self._chance(0.7)), "div"
        )
        if self._chance(0.15):
            return f"<div><div><div class='{self._name('content')}'>{inner}</div></div></div>"
        return self._box(inner, "aside", "chrome")

    def _comments(self) -> str:
        wrapper_tag, template = self._random.choice(_COMMENT_TEMPLATES)
        tag = self._random.choice(["div", "div", "article"])
        has_reply_link = self._chance(0.25)

        def render_comment() -> str:
            author = (
                self._link(2) if self._chance(0.4) else self._worded("discussion", 5)
            )
            comment_html = template.format(
                author=author,
                said=self._text(3, 160),
                reply=self._link(1) * has_reply_link,
            )
            return (
                comment_html if wrapper_tag else self._box(comment_html, tag, "comment")
            )

        heading = self._tag(
            self._worded("discussion", 3), "h2", "h3", "h4"
        ) * self._chance(0.7)
        thread = "".join(render_comment() for _ in range(self._length(1, 7)))
        return self._box(
            heading + (self._tag(thread, wrapper_tag) if wrapper_tag else thread),
            "section",
            "comment",
        )

    def _form(self) -> str:
        intro = f"<p>{self._worded('selling', 30)}</p>" if self._chance(0.5) else ""
        fields = f"{intro}<label>{self._text(1, 5)}</label><input><button>{self._text(1, 2)}</button>"
        return self._tag(fields, "form", "form", "form", "div")

    def _footer(self) -> str:
        text = self._worded("small print", 50)
        if self._chance(0.15):
            return self._tag(f"<small>{text}</small>", "p", "div", "center", "address")
        text = self._tag(text, "p", "p", "span", "span", "address")
        return self._box(
            text + (self._menu(2) if self._chance(0.5) else ""), "footer", "chrome"
        )

    def _framed(self, inner: str) -> str:
        """Randomly add a layout wrapper, which may be named after any page component, as in ``has-sidebar``."""
        return (
            self._box(inner, "div", "chrome")
            if self._chance(0.12)
            else self._wrapped(inner, "div")
        )

    def _wrapped(self, inner: str, tag: str) -> str:
        return self._box(inner, tag, "content") if self._chance(0.35) else inner

    def _box(self, inner: str, tag: str, *hints: str) -> str:
        tag = tag if self._chance(self._tagged) else "div"
        attribute = self._random.choice(["class", "class", "id"])
        name = self._name(*hints) * self._chance(self._hinted)
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>'

    def _name(self, *hints: str) -> str:
        """Build a class name or id from the hints. Any name may get a content suffix, as in ``comment-body``."""
        return "-".join(
            self._random.choice(HINTS[hint])
            for hint in hints + ("content",) * self._chance(0.2)
        )

    def _tag(self, inner: str, *tags: str) -> str:
        return "<{0}>{1}</{0}>".format(self._random.choice(tags), inner)

    def _link(self, max_words: int) -> str:
        return f"<a>{self._text(1, max_words)}</a>"

    def _worded(self, category: str, max_words: int) -> str:
        """Generate text with the category's keywords, omitting them half the time to simulate other languages."""
        words = self._text(min(3, max_words // 3 + 1), max_words).split()
        if self._chance(0.5):
            for index in self._random.sample(range(len(words)), len(words) // 6 + 1):
                words[index] = self._random.choice(KEYWORDS[category])
        return " ".join(words)

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._length(min_words, max_words))
        return escape(" ".join(words)).replace(_MAIN_TEXT_MARKER, "?")

    def _length(self, min_length: int, max_length: int) -> int:
        """Sample a length from a log-uniform distribution."""
        return round(min_length * (max_length / min_length) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
