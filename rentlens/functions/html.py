"""A small element tree over stored HTML, for the page extractors.

Built on the standard library's ``html.parser``.  It keeps what the
extractors need: tags, attributes (references decoded), document order and
text.  Unclosed elements at the end of a truncated page stay open and keep
the text read up to the cut.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"])
SKIPPED_TEXT_TAGS = frozenset(["script", "style"])


class Element:
    """A tag with its attributes and children; it does not point back, so a tree is freed with its root."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def iter(self):
        """This element's descendants in document order (not itself)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, pred) -> list["Element"]:
        return [e for e in self.iter() if pred(e)]

    def find(self, pred) -> "Element | None":
        for e in self.iter():
            if pred(e):
                return e
        return None

    def text(self) -> str:
        """Descendant text in order; <br> is a newline; script and style are skipped."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag == "br":
                out.append("\n")
            elif node.tag not in SKIPPED_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        # The parser holds back text behind a late "&"; on a page cut there, it is all that is left.
        if builder.rawdata and not builder.rawdata.startswith("<"):
            builder.handle_data(unescape(builder.rawdata))
    return builder.root


def tag_is(tag: str, **attrs):
    """Predicate: element with this tag (``*`` for any) and exact attribute values."""
    def pred(e: Element) -> bool:
        if tag != "*" and e.tag != tag:
            return False
        return all(e.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items())
    return pred


def with_class(tag: str, cls: str):
    return lambda e: (tag == "*" or e.tag == tag) and e.has_class(cls)
