"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

import re
from html.parser import HTMLParser

TEXT_TAG = "#text"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre"}
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol section summary "
    "table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements whose content is not part of the visible page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to (open tags it implicitly closes, tags that bound the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in tag names, classes, ids and roles that indicate an element's purpose.
_BOILERPLATE_WORD = re.compile(
    r"(ads?|aside|form|dialog|modal|rail|side|tags?|alert|search|login|legal|foot|meta)$|nav|menu|"
    r"breadcrumb|footer|contentinfo|sidebar|complementary|widget|banner|masthead|topbar|toolbar|"
    r"cookie|consent|gdpr|notice|popup|advert|adsense|sponsor|promo|"
    r"comment(?!ary|ator)|disqus|discussion|"
    r"repl(y|ies)|respon(d|ses)|shar(e|ing)$|social|related|recommend|popular|trending|newsletter|"
    r"subscribe|signup|pag(er|ination)|copyright|disclaimer"
)
_CONTENT_WORD = re.compile(r"(article|main|content|post|entry|story|body|text|prose)$")
# Headings that introduce a comments or related-content section.
_BOILERPLATE_HEADING = re.compile(
    r"(\w+ )?(comments?|replies|responses|related|kommentare|commentaires|comentarios)( \S+)?$",
    re.IGNORECASE,
)
# Class names that describe a topic or state rather than the element's purpose.
_MODIFIER = re.compile(r"(?<!\S)(tag|category|has|with|no)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"\s\s+|[^\S ]")
# Browsers apply a similar nesting limit. Text in deeper elements is still kept.
_MAX_DEPTH = 512


class Node:
    """An element, or a text block if ``tag`` is ``TEXT_TAG``. Counts include all descendants."""

    def __init__(self, parent: int, depth: int, tag: str, hint: str, text: str = ""):
        self.parent = parent
        self.depth = depth
        self.tag = tag
        self.hint = hint
        self.text = text
        self.chars = len(text)
        self.link_chars = 0
        self.blocks = int(tag == TEXT_TAG)
        self.has_title = tag == "h1"
        self.has_control = False
        self.classes = ""


def parse_html(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Malformed input still yields a tree."""
    builder = _TreeBuilder()
    # HTML has no marked sections: they are comments that end at the next ">".
    builder.feed((html or "").replace("<![", "<!_["))
    builder.close()
    builder.end_block()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.has_title |= node.has_title
    _revise_hints(nodes)
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, "#root", "")]
        self._open = [0]
        self._unseen: list[str] = []
        self._in_link = False
        self._marked_by: str | None = None
        self._parts: list[str] = []
        self._link_chars = self._marked_chars = 0

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        if self._unseen == [tag] and (tag == "p" or tag in _IMPLIED_END_TAGS):
            self._unseen.clear()
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1]].has_control = True
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
        elif self._unseen or tag in _IGNORED_TAGS or _is_hidden(tag, attributes):
            self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        else:
            self._in_link |= tag == "a"
            if (
                tag not in ("html", "body")
                and _infer_hint("", attributes) == "furniture"
            ):
                self._marked_by = tag

    def handle_endtag(self, tag):
        if tag in self._unseen[-_MAX_DEPTH:]:
            while self._unseen.pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, ()):
                self._unseen.clear()
                self._in_link, self._marked_by = False, None
        else:
            self._in_link &= tag != "a"
            if tag == self._marked_by:
                self._marked_by = None

    def handle_data(self, data):
        if not self._unseen:
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link
            self._marked_chars += len(data) * (self._marked_by is not None)

    def end_block(self):
        if text := _WHITE_SPACE.sub(" ", "".join(self._parts)).strip():
            hint = "furniture" if 2 * self._marked_chars > len(text) else ""
            node = Node(self._open[-1], len(self._open), TEXT_TAG, hint, text)
            node.link_chars = min(self._link_chars, node.chars)
            self.nodes.append(node)
        self._parts, self._link_chars, self._marked_chars = [], 0, 0

    def _open_block(self, tag, attributes):
        self.end_block()
        if self.nodes[self._open[-1]].tag == "p":
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open) < _MAX_DEPTH:
            node = Node(
                self._open[-1], len(self._open), tag, _infer_hint(tag, attributes)
            )
            node.classes = attributes.get("class", "")
            self._open.append(len(self.nodes))
            self.nodes.append(node)

    def _close(self, tags, boundary_tags) -> bool:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.nodes[self._open[depth]].tag
            if tag in tags:
                del self._open[depth:]
                return True
            if tag in boundary_tags:
                break
        return False


def _revise_hints(nodes: list[Node]) -> None:
    """Flag boilerplate by its leading heading, and relabel page-wide wrappers as ``frame``."""
    for index, node in enumerate(nodes[1:], 1):
        first, second = [*nodes[index + 1 : index + 3], node, node][:2]
        has_heading = first.parent == index and first.tag in _HEADING_TAGS - {"h1"}
        if has_heading and not node.hint and _BOILERPLATE_HEADING.match(second.text):
            node.hint = "furniture"
        fills_page = node.chars / (nodes[0].chars + 1) > (
            0.6 if node.has_title else 0.95
        )
        if node.hint == "furniture" and node.blocks > 1 and fills_page:
            node.hint = "frame"


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _infer_hint(tag: str, attributes: dict[str, str]) -> str:
    names = " ".join(
        [tag, *(attributes.get(name, "") for name in ("class", "id", "role"))]
    )
    words = [word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))]
    if tag in ("article", "main") and "comment" not in words:
        return "content"
    if any(map(_BOILERPLATE_WORD.match, words)):
        return "furniture"
    if any(map(_CONTENT_WORD.match, words)):
        return "content"
    return "header" if "header" in words else ""
