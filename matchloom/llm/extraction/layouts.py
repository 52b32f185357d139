"""Generate synthetic training pages with known block labels by placing sampled paragraphs in varied layouts.

A crawl sample may cover only a few templates. These pages augment it with fully semantic markup, partly semantic
markup, and generic containers in which only order, length and links identify the article.
"""

from html import escape
from random import Random
from string import ascii_lowercase

from matchloom.llm.extraction.blocks import Block, split_blocks

# Opening tag variants for the element that wraps each kind of region.
_WRAPPERS = {
    "article": ["article", 'div class="entry-content"', 'section class="post-body"'],
    "main": ["main", 'div class="content"', 'div id="main"'],
    "menu": ["nav", 'div class="menu"', 'div role="navigation"'],
    "header": ["header", 'div id="header"', 'div class="masthead"'],
    "notice": [
        'div class="cookie-notice"',
        'div role="dialog"',
        'section class="banner"',
    ],
    "advert": ['div class="ad"', 'aside class="promo"', 'div class="sponsored"'],
    "sidebar": ["aside", 'div class="sidebar"', 'section class="related"'],
    "form": ["form", 'div class="newsletter"'],
    "comments": [
        'section id="comments"',
        'div class="comment-list"',
        'ol class="replies"',
    ],
    "footer": ["footer", 'div class="site-footer"', 'div id="copyright"'],
}
_BOILERPLATE_BEFORE = ["notice", "header", "menu", "advert", "sidebar"]
_BOILERPLATE_WITHIN = [
    "advert",
    "sidebar",
    "form",
    "notice",
    "header",
    "footer",
    "comments",
]
_BOILERPLATE_AFTER = [
    "advert",
    "form",
    "comments",
    "sidebar",
    "menu",
    "footer",
    "notice",
]

# A private-use sentinel character that prefixes each article block and is stripped once the page has been split.
_ARTICLE_MARK = ""


def generate_page(paragraphs: list[str], rng: Random) -> tuple[list[Block], list[bool]]:
    """Return a synthetic page's blocks and their article labels. Use random words if ``paragraphs`` is empty."""
    blocks = split_blocks(_PageGenerator(paragraphs, rng).page())
    labels = [block.text.startswith(_ARTICLE_MARK) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_ARTICLE_MARK)) for block in blocks
    ], labels


class _PageGenerator:
    def __init__(self, paragraphs: list[str], rng: Random):
        self._paragraphs = paragraphs if rng.random() < 0.7 else []
        self._random = rng
        self._article_name = rng.choice(["article", "main", None])
        self._naming_chance = rng.choice([1, 1, 0.5, 0])

    def page(self) -> str:
        density = self._random.choice([0, 0.3, 0.5, 0.5, 0.8])
        before = self._regions(_BOILERPLATE_BEFORE, density)
        after = self._regions(_BOILERPLATE_AFTER, density)
        template = self._random.choice(
            ["{}", "<html><body>{}", "<html><body><div>{}", "<body><table><tr><td>{}"]
        )
        return template.format(before + self._article() + after)

    def _article(self) -> str:
        rng = self._random
        parts = (
            [f"<h1>{_ARTICLE_MARK}{self._text(12)}</h1>"] if rng.random() < 0.8 else []
        )
        default_template = rng.choice(["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br>"])
        rare_templates = [
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<ul><li>{}</ul>",
            "<ol><li>{}</ol>",
            "<blockquote>{}</blockquote>",
        ]
        rare_templates += [
            "<pre>{}</pre>",
            "<table><tr><td>{}</table>",
            "<p><b>{}</p>",
            "<section><p>{}</section>",
        ]
        rare_templates += [
            f'<div class="{self._word()}">{{}}</div>',
            f"<p>{{}} <a>{self._word()}</a></p>",
        ]
        rare_templates += ["<p><a>{}</a></p>"] * (self._article_name == "article")
        for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 24])):
            template = (
                default_template if rng.random() < 0.7 else rng.choice(rare_templates)
            )
            parts.append(
                template.format(
                    _ARTICLE_MARK + self._text(rng.choice([6, 400, 400, 400]))
                )
            )
            if rng.random() < 0.12:
                kind = rng.choice(_BOILERPLATE_WITHIN)
                parts.append(self._wrap(kind, self._region(kind), is_named=True))
        text = "".join(parts)
        if self._article_name == "article" or rng.random() < 0.6:
            text = self._wrap("article", text, self._article_name == "article")
        if self._article_name == "main":
            # A main-content wrapper often contains link lists and comments too.
            before = self._regions(["menu", "sidebar"], 0.2)
            after = self._regions(["sidebar", "comments"], 0.4)
            text = self._wrap("main", before + text + after, is_named=True)
        return text

    def _regions(self, kinds: list[str], probability: float) -> str:
        selected = [kind for kind in kinds if self._random.random() < probability]
        if self._random.random() < 0.5:
            self._random.shuffle(selected)
        return "".join(self._wrap(kind, self._region(kind)) for kind in selected)

    def _region(self, kind: str) -> str:
        rng = self._random
        if kind in ("menu", "sidebar"):
            links = [
                f"<a>{self._text(2 if kind == 'menu' else 8)}</a>"
                for _ in range(rng.randint(2, 6))
            ]
            links_html = rng.choice(
                [
                    f"<ul><li>{'<li>'.join(links)}</ul>",
                    f"<div>{' | '.join(links)}</div>",
                ]
            )
            teaser = f"<p>{self._text(60)}</p>" * (rng.random() < 0.4)
            return (
                links_html
                if kind == "menu"
                else f"<h3>{self._text(3)}</h3>{teaser}{links_html}"
            )
        if kind == "comments":
            template = rng.choice(
                [
                    "<div><a>{1}</a><p>{0}</p></div>",
                    "<div><a>{1}</a> {2}<p>{0}</p><a>{2}</a></div>",
                ]
            )
            posts = [
                template.format(self._text(80), self._text(2), self._word())
                for _ in range(rng.randint(1, 4))
            ]
            return f"<h3>{self._text(2)}</h3>" * (rng.random() < 0.6) + "".join(posts)
        text = ("&copy; " if kind == "footer" else "") + self._text(
            rng.choice([5, 15, 40])
        )
        return rng.choice(
            [
                text,
                f"<p>{text}</p>",
                f"{text} <a>{self._text(2)}</a>",
                f"<h2>{text}</h2>",
            ]
        )

    def _wrap(self, kind: str, inner_html: str, is_named: bool | None = None) -> str:
        if is_named is None:
            is_named = self._random.random() < self._naming_chance
        opening_tag = self._random.choice(
            _WRAPPERS[kind] if is_named else ["div", f'div class="x{self._word()}"']
        )
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _text(self, max_words: int) -> str:
        if self._paragraphs:
            words = (
                self._random.choice(self._paragraphs)
                .replace(_ARTICLE_MARK, "?")
                .split(" ", max_words)
            )
        else:
            words = [
                self._word() for _ in range(min(max_words, self._random.randint(5, 90)))
            ]
        return escape(
            " ".join(words[: self._random.randint((max_words + 3) // 4, max_words)])
        )

    def _word(self) -> str:
        return "".join(
            self._random.choices(ascii_lowercase, k=self._random.randint(4, 7))
        )
