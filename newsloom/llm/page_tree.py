"""Parse an HTML page into a tree of block elements and their text blocks.

Siblings with the same label, such as the paragraphs of an article or the items of a list, share a
node. A node's *style* is the sequence of its children's labels, and its *key* identifies the path
of styles and labels from the root. Equal keys across a host's pages map to one site tree node.
"""

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Node roles: body text, container, headline, and article or boilerplate as declared by the markup.
TEXT, BOX, HEADLINE, ARTICLE, FURNITURE = range(5)
# Node kinds: without a class, id or role attribute, with one, and a content section.
BARE, NAMED, SECTION = range(3)

# HTML tags and attribute keywords, grouped by how extraction treats them.
_TEXT_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption summary".split()
)
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog address".split())
_CONTAINER_TAGS = set(
    "div section article main header hgroup ul ol dl table tr td th figure details fieldset "
    "center".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_POSITIONAL_TAGS = set("div section table td ul".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
_IGNORED_TAGS = set(
    "template svg canvas object video audio select button datalist".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
_SECTION_WORDS = _ARTICLE_WORDS | set("body content main section text".split())

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"(?<![a-z0-9])[a-z]++(?![0-9]*+[a-z])")


def parse_page(html: str) -> dict:
    """Parse a page into ``nodes`` (parents first) and text ``blocks`` (in document order)."""
    builder, pos = _PageTreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        tag = (tag or "").lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack that has not been closed yet."""

    tag: str
    node: int
    # Stack index of the innermost element that has its own node.
    owner: int
    is_silent: bool = False
    is_link: bool = False
    children: dict[str, int] = field(default_factory=dict)


class _PageTreeBuilder:
    def __init__(self) -> None:
        self._stack = [_OpenElement("", node=0, owner=0)]
        self._open_tags: dict[str, list[int]] = {}
        self._numbers = {(-1, ""): 0}
        self._roles = [BOX]
        self._blocks: list[dict] = []
        self._run: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_silent:
            self._run.append(_unescape_html(text))
            if self._stack[-1].is_link:
                self._link_chars += len(self._run[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._stack[self._stack[-1].owner].tag, ()
        ):
            self._close_from(self._stack[-1].owner)

        parent, (keywords, is_hidden) = self._stack[-1], _parse_attributes(attributes)
        is_ignored = parent.is_silent or is_hidden or tag in _IGNORED_TAGS
        element = _OpenElement(
            tag, parent.node, parent.owner, is_ignored, parent.is_link or tag == "a"
        )
        if tag in _BLOCK_TAGS and not is_ignored:
            self._end_block()
            element.node = self._node_for(tag, keywords)
        if tag in _BLOCK_TAGS or is_ignored and not parent.is_silent:
            element.owner = len(self._stack)
        self._open_tags.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)

    def close(self, tag: str) -> None:
        if depths := self._open_tags.get(tag):
            # Closing a misnested emphasis or link tag must not close the blocks inside it.
            if (
                self._stack[depths[-1]].owner == depths[-1]
                or self._stack[-1].owner < depths[-1]
            ):
                self._close_from(depths[-1])

    def finish(self) -> dict:
        self._end_block()
        labels: list[list[str]] = [[] for _ in self._roles]
        for parent, label in list(self._numbers)[1:]:
            labels[parent].append(label)
        nodes: list[dict] = []
        for (parent, label), role, child_labels in zip(
            self._numbers, self._roles, labels
        ):
            path = (
                f"{nodes[parent]['key']} {nodes[parent]['style']} {label}"
                if nodes
                else ""
            )
            style = _hash(",".join(child_labels))
            nodes.append(
                {"key": _hash(path), "style": style, "parent": parent, "role": role}
            )
            nodes[-1]["kind"] = _classify_label(label)
        return {"nodes": nodes, "blocks": self._blocks}

    def _node_for(self, tag: str, keywords: list[str]) -> int:
        parent = self._stack[self._stack[-1].owner]
        label = " ".join([tag, *keywords])
        # Containers without a class, id or role can only be distinguished by position.
        if label in _POSITIONAL_TAGS:
            parent.children[tag] = parent.children.get(tag, 0) + 1
            label = f"{tag} {parent.children[tag]}"
        node_id = self._numbers.setdefault((parent.node, label), len(self._roles))
        if node_id == len(self._roles):
            self._roles.append(self._role(tag, keywords))
        return node_id

    def _role(self, tag: str, keywords: list[str]) -> int:
        # An article named "comment" is boilerplate, but one named "post with-comments" is not.
        role_keywords = keywords[:1] if tag in ("article", "main") else keywords
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(role_keywords):
            return FURNITURE
        if tag == "header" or "header" in keywords:
            is_in_article = self._open_tags.get("article") or self._open_tags.get(
                "main"
            )
            if not is_in_article and _ARTICLE_WORDS.isdisjoint(keywords):
                return FURNITURE
        return {"h1": HEADLINE, "article": ARTICLE}.get(
            tag, TEXT if tag in _TEXT_TAGS else BOX
        )

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].node != self._stack[-1].node:
            self._end_block()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            self._blocks.append(
                {"node": self._stack[-1].node, "text": text, "links": link_chars}
            )
        self._run, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the class, id and role keywords (no numbers or generated ids) and a hidden flag."""
    if not attributes:
        return [], False
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _NAME_WORD.findall(names), is_hidden


def _classify_label(label: str) -> int:
    tag, *keywords = label.split(" ")
    if not _SECTION_WORDS.isdisjoint([tag, *keywords]):
        return SECTION
    return NAMED if keywords and keywords[0].isalpha() else BARE


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1
