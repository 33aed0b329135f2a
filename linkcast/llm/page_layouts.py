"""Synthetic labelled pages for bootstrapping when no real labelled pages are available.

Each page is an article of filler words in a random layout of menus, notices, adverts, sidebars and
comments, so its main text is known. The extractor uses only page structure, never the words.
"""

import random
from collections.abc import Iterator

# Page component -> (semantic HTML tags, CSS class names that sites commonly use).
_NAMES = {
    "article": (
        "article article main",
        "content post entry-content story article-body main text",
    ),
    "body": ("", "content entry-content article-body text"),
    "column": ("main", "content main page-content"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs"),
    "notice": ("dialog aside", "cookie-notice consent banner alert"),
    "advert": ("aside", "ad ads advert ad-slot sponsored promo"),
    "sidebar": ("aside", "sidebar widget side rail"),
    "links": ("aside nav", "related share social tags related-posts"),
    "form": ("form", "newsletter subscribe search login"),
    "comments": ("", "comments comment-list discussion replies"),
    "comment": ("article", "comment comment-body reply"),
    "teaser": ("article", "teaser card post"),
    "frame": ("form", "sidebar-right menu-open tag-news"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "unnamed": ("section", "box block"),
}
_PLAIN_NAMES = "wrap container row col box block inner page c1 x7".split()


def generate_labelled_pages(num_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``num_pages`` pairs of page HTML and its main text."""
    rng = random.Random(seed)
    for _ in range(num_pages):
        layout = _LayoutGenerator(rng)
        yield layout.page(), "\n".join(layout.main_text)


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self.main_text: list[str] = []
        self._chance = rng
        self._semantic, self._classed = rng.choice(
            [(0.9, 1), (0.5, 0.8), (0, 1), (0, 0)]
        )
        self._is_bare = rng.random() < 0.5

    def page(self) -> str:
        before = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        sidebar = self._some(0.35, self._sidebar, self._advert)
        column = self._article() if self._chance.random() < 0.97 else ""
        column += self._some(
            0.35, self._links, self._teasers, self._comments, self._form
        )
        is_named = self._chance.random() < 0.25
        column = self._part("column", column) if is_named else self._wrapped(column)
        middle = self._chance.choice(
            [column + sidebar, column + sidebar, sidebar + column]
        )
        if self._chance.random() < 0.1:
            top, right, bottom = (
                self._some(0.5, lambda: self._words(25)) for _ in range(3)
            )
            middle = f"<table><tr><td>{top}<tr><td>{sidebar}<td>{column}<td>{right}"
            middle += f"<tr><td>{bottom}</table>"
        elif self._chance.random() < 0.2:
            middle = self._part("column", middle)
        after = self._some(0.2, self._notice, self._menu) + self._some(
            0.9, self._footer
        )
        html = before + self._wrapped(middle) + after
        return self._wrapped(
            self._part("frame", html) if self._chance.random() < 0.1 else html
        )

    def _article(self) -> str:
        rng = self._chance
        title_tag = rng.choice(["h1"] * 8 + ["h2"] * 3 + ["p"])
        title = self._some(0.92, lambda: self._kept(title_tag, 12))
        is_header = rng.random() < 0.2 * self._semantic
        title = f"<header>{title}</header>" if is_header else self._wrapped(title)
        paragraph_tag = rng.choice(["p"] * 6 + ["div"])
        sections = [self._section(paragraph_tag)]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            sections.append(
                self._some(0.5, lambda: self._kept("h2", 8))
                + self._section(paragraph_tag)
            )
        has_headline = bool(title) and title_tag != "p"
        if rng.random() < 0.4:
            title, sections[0] = "", title + sections[0]
        if rng.random() < 0.4:
            tag, css_class = rng.choice(
                [("section", ""), ("div", "part")] * 2 + [("div", "")]
            )
            sections = [
                f'<{tag} class="{css_class}">{section}</{tag}>' for section in sections
            ]
        body = self._some(0.3 * (self._classed == 1), self._advert).join(sections)
        if rng.random() < 0.3:
            body = self._part("body", body)
        extras = self._some(0.15 * (self._classed == 1), self._footer, self._comments)
        extras = extras or self._some(0.1, self._unnamed_comments)
        html = title + body + self._some(0.15, self._links) + extras
        if rng.random() < 0.12:
            return html
        return self._part("article", html) + self._some(
            0.15 * has_headline, self._afterword
        )

    def _section(self, tag: str) -> str:
        rng, add_content = self._chance, self._kept
        block_generators = [
            lambda: add_content(rng.choice(["h2", "h3"]), 8),
            lambda: add_content("pre", 40),
            lambda: add_content("blockquote", 40),
            lambda: f"<blockquote>{add_content('p', 50)}</blockquote>",
            lambda: f"<figure><img src=x>{add_content('figcaption', 15)}</figure>",
            lambda: f"<ul>{self._several(lambda: add_content('li', 20))}</ul>",
            lambda: f"<ol>{self._several(lambda: add_content('li', 20))}</ol>",
            lambda: f"<dl>{self._several(lambda: add_content('dt', 3) + add_content('dd', 20))}</dl>",
            lambda: f"<table>{self._several(self._table_row)}</table>",
            lambda: add_content("span", 60) + "<hr>",
        ]
        boilerplate = (
            self._advert,
            self._advert,
            self._form,
            self._sidebar,
            self._notice,
        )
        blocks = [add_content(tag, 150, min_words=20)]
        for _ in range(rng.choice([0, 1, 2, 4, 7])):
            blocks.append(self._some(0.03 * (self._classed == 1), *boilerplate))
            is_paragraph = rng.random() < 0.7
            blocks.append(
                add_content(tag, rng.choice([3, 40, 150]))
                if is_paragraph
                else rng.choice(block_generators)()
            )
        return "".join(blocks)

    def _table_row(self) -> str:
        return "<tr>" + self._kept("th", 2) + self._kept("td", 6)

    def _header(self) -> str:
        site_name = self._line(self._chance.choice(["h1", "h1", "div", "a"]), 3)
        return self._part(
            "header",
            site_name + self._some(0.5, lambda: self._line("p", 10), self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _notice(self) -> str:
        button = self._some(
            0.7, lambda: self._line(self._chance.choice(["a", "button"]), 2)
        )
        return self._part("notice", self._line("p", 60) + button)

    def _advert(self) -> str:
        if self._classed == 1 and self._chance.random() < 0.15:
            return f'<hr><span class="ad">{self._words(15)}</span><hr>'
        return self._part(
            "advert", self._line(self._chance.choice(["span", "p", "a"]), 25)
        )

    def _sidebar(self) -> str:
        teaser = self._some(0.5, lambda: self._line("p", 70))
        return self._part(
            "sidebar", self._line("h3", 3) + teaser + self._some(0.8, self._links)
        )

    def _links(self) -> str:
        return self._part(
            "links", self._some(0.5, lambda: self._line("h3", 3)) + self._link_list(9)
        )

    def _teasers(self) -> str:
        def make_teaser() -> str:
            return self._part(
                "teaser", f"<h4>{self._line('a', 9)}</h4>{self._line('p', 25)}"
            )

        return f"<div>{self._line('h3', 3)}{self._several(make_teaser)}</div>"

    def _form(self) -> str:
        return self._part(
            "form", f"<form>{self._line('p', 20)}{self._line('label', 3)}</form>"
        )

    def _comments(self) -> str:
        if self._chance.random() < 0.3:
            return self._unnamed_comments()
        is_text_only = self._chance.random() < 0.4
        comments = (
            self._several(lambda: self._line("p", 120), 1)
            if is_text_only
            else self._remarks()
        )
        return self._part(
            "comments", self._line(self._chance.choice(["h2", "h3"]), 2) + comments
        )

    def _unnamed_comments(self) -> str:
        heading = self._some(
            0.6, lambda: self._line(self._chance.choice(["h2", "h3"]), 3)
        )
        return self._part("unnamed", heading + self._remarks())

    def _remarks(self) -> str:
        byline_tag = self._chance.choice(["a", "b", "cite", "div", "footer", "h4"])
        reply = self._some(0.4, lambda: self._line("a", 1))

        def make_comment() -> str:
            return self._part(
                "comment", self._line(byline_tag, 2) + self._line("p", 120) + reply
            )

        return self._several(make_comment, 1)

    def _afterword(self) -> str:
        paragraphs = self._several(lambda: self._wrapped(self._line("p", 120)), 1)
        return self._part(
            "unnamed", self._line(self._chance.choice(["h2", "h3"]), 3) + paragraphs
        )

    def _footer(self) -> str:
        line = self._line(self._chance.choice(["span", "p"]), 25)
        return self._part("footer", line + self._some(0.5, lambda: self._link_list(2)))

    def _link_list(self, max_words: int) -> str:
        if self._chance.random() < 0.3:
            return self._several(lambda: self._line("a", max_words) + " | ")
        return f"<ul>{self._several(lambda: '<li>' + self._line('a', max_words))}</ul>"

    def _part(self, component: str, inner_html: str) -> str:
        tags, classes = (names.split() for names in _NAMES[component])
        if tags and self._chance.random() < self._semantic:
            tag = self._chance.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        names = classes if self._chance.random() < self._classed else _PLAIN_NAMES
        tag = self._chance.choice(["div"] * 5 + ["section"])
        if names is _PLAIN_NAMES and self._is_bare:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<{tag} class="{self._chance.choice(names)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance.random() < 0.3 else inner_html

    def _kept(self, tag: str, max_words: int, min_words: int = 1) -> str:
        text = self._words(max_words, min_words)
        self.main_text.append(text)
        if text.count(" ") > 5 and self._chance.random() < 0.25:
            text = "<a>" + text.replace(" ", "</a> ", 1)
        return f"<{tag}>{text}</{tag}>"

    def _line(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{self._words(max_words)}</{tag}>"

    def _words(self, max_words: int, min_words: int = 1) -> str:
        return self._chance.randbytes(
            3 * self._chance.randint(min_words, max_words)
        ).hex(" ", 3)

    def _some(self, probability: float, *generators) -> str:
        return "".join(
            generate() for generate in generators if self._chance.random() < probability
        )

    def _several(self, generate, min_count: int = 2) -> str:
        return "".join(generate() for _ in range(self._chance.randint(min_count, 5)))
