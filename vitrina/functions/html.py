"""Per-document HTML helper used inside the extraction jobs.

Builds a light element tree with the standard library's ``html.parser`` and
matches the CSS selector forms shop profiles use: type, ``.class``, ``#id``,
``[attr]``, ``[attr="value"]``, ``:nth-child(n)``, and the descendant and
child (``>``) combinators.  The tree tolerates broken markup: void tags never
open, an end tag closes the nearest open element of its name (stray ones are
ignored), a new ``li`` closes an open ``li`` of the same list, and a truncated
document simply ends the open elements.  ``script`` and ``style`` contents are
raw text, so markup inside them never becomes elements.

Two text readings are offered:

* ``leading_text``  the text before an element's first child element, or
  None when there is none (what the category parser reads from pagers and
  breadcrumbs);
* ``element_text``  the element's rendered text: descendant text without
  script and style, a space at block boundaries, white-space runs collapsed
  to one space and ends trimmed.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Elements whose start and end count as a white-space boundary in rendered text.
BLOCK_TAGS = frozenset(("p", "div", "li", "ul", "br", "h1", "h2", "h3", "h4", "h5", "h6"))
LIST_TAGS = frozenset(("ul", "ol", "menu"))
_SPACE_RUN = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent", "position",
                 "inner_start", "inner_end", "child_elements", "inside")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = attrs["class"].split() if attrs.get("class") else ()
        self.children: list = []
        self.parent = parent
        self.position = 0          # 1-based index among element siblings
        self.inner_start = 0
        self.inner_end: int | None = None
        self.child_elements = 0
        self.inside: list[Element] | None = None  # a document's elements, in order

    def elements(self):
        """All descendant elements in document order."""
        if self.inside is not None:
            yield from self.inside
            return
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


class _PageParser(HTMLParser):
    """Reads a marked section such as ``<![if IE]>`` as browsers do: a comment up to the next ``>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)


class _TreeBuilder(_PageParser):
    def __init__(self, source: str):
        super().__init__()
        self.source = source
        self.root = Element("#document", {}, None)
        self.root.inside = []
        self.stack = [self.root]
        self._at = self._read = 0

    def updatepos(self, i, j):
        """Keeps the offset of what is read, which is all that is asked for; lines need not be counted."""
        self._at = self._read + j
        return j

    def close(self):
        # What the parser has dealt with is gone from its buffer.
        self._read = len(self.source) - len(self.rawdata)
        super().close()

    def _offset(self) -> int:
        return self._at

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], closed: bool) -> None:
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                name = self.stack[i].tag
                if name == "li":
                    self._close_from(i, self._offset())
                    break
                if name in LIST_TAGS:
                    break
        parent = self.stack[-1]
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        node = Element(tag, values, parent)
        parent.child_elements += 1
        node.position = parent.child_elements
        start_text = self.get_starttag_text() or ""
        node.inner_start = self._offset() + len(start_text)
        parent.children.append(node)
        self.root.inside.append(node)
        if closed or tag in VOID_TAGS:
            node.inner_end = node.inner_start
        else:
            self.stack.append(node)

    def _close_from(self, index: int, offset: int) -> None:
        for node in self.stack[index:]:
            node.inner_end = offset
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_from(i, self._offset())
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(source: str) -> Element:
    """Parse a document into an element tree.

    Bad markup is read as browsers read it.  An error of the parser itself is
    the caller's to report: what came before it is not the whole page.
    """
    builder = _TreeBuilder(source)
    builder.feed(source)
    builder.close()
    if len(builder.stack) > 1:
        builder._close_from(1, len(source))
    return builder.root


# -- selectors --------------------------------------------------------------

_TOKEN = re.compile(r"""
    (?P<ws>\s*>\s*|\s+)
  | (?P<tag>[A-Za-z][A-Za-z0-9-]*|\*)
  | \#(?P<id>[\w-]+)
  | \.(?P<cls>[\w-]+)
  | \[\s*(?P<attr>[\w:-]+)\s*(?:(?P<op>[~^$*|]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\]\s]+))\s*)?\]
  | :nth-child\(\s*(?P<nth>\d+)\s*\)
""", re.VERBOSE)


class _Compound:
    __slots__ = ("tag", "ids", "classes", "attrs", "nth")

    def __init__(self):
        self.tag = None
        self.ids: list[str] = []
        self.classes: list[str] = []
        self.attrs: list[tuple[str, str | None, str | None]] = []
        self.nth: int | None = None

    def matches(self, node: Element) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        if self.nth is not None and node.position != self.nth:
            return False
        for ident in self.ids:
            if node.attrs.get("id") != ident:
                return False
        for cls in self.classes:
            if cls not in node.classes:
                return False
        for name, op, value in self.attrs:
            actual = node.attrs.get(name)
            if actual is None:
                return False
            if op is None:
                continue
            if op == "=" and actual != value:
                return False
            if op == "~=" and value not in actual.split():
                return False
            if op == "^=" and not (value and actual.startswith(value)):
                return False
            if op == "$=" and not (value and actual.endswith(value)):
                return False
            if op == "*=" and not (value and value in actual):
                return False
            if op == "|=" and not (actual == value or actual.startswith(value + "-")):
                return False
        return True


class Selector:
    """A compiled selector: compounds joined by descendant or child steps."""

    def __init__(self, text: str):
        self.text = text
        self.steps: list[tuple[str, _Compound]] = []
        combinator, current, pos = " ", None, 0
        source = text.strip()
        while pos < len(source):
            match = _TOKEN.match(source, pos)
            if not match or match.end() == pos:
                raise ValueError(f"unsupported selector {text!r} at {pos}")
            pos = match.end()
            if match.group("ws") is not None:
                if current is not None:
                    self.steps.append((combinator, current))
                    current = None
                    combinator = ">" if ">" in match.group("ws") else " "
                elif ">" in match.group("ws"):
                    combinator = ">"
                continue
            if current is None:
                current = _Compound()
            if match.group("tag"):
                current.tag = None if match.group("tag") == "*" else match.group("tag").lower()
            elif match.group("id"):
                current.ids.append(match.group("id"))
            elif match.group("cls"):
                current.classes.append(match.group("cls"))
            elif match.group("attr"):
                value = match.group("dq")
                if value is None:
                    value = match.group("sq")
                if value is None:
                    value = match.group("bare")
                current.attrs.append((match.group("attr").lower(), match.group("op"), value))
            elif match.group("nth"):
                current.nth = int(match.group("nth"))
        if current is None:
            raise ValueError(f"empty selector {text!r}")
        self.steps.append((combinator, current))

    def _matches_at(self, node: Element, index: int) -> bool:
        combinator, compound = self.steps[index]
        if not compound.matches(node):
            return False
        if index == 0:
            return True
        parent = node.parent
        if combinator == ">":
            return parent is not None and parent.parent is not None and self._matches_at(parent, index - 1)
        while parent is not None and parent.parent is not None:
            if self._matches_at(parent, index - 1):
                return True
            parent = parent.parent
        return False

    def matches(self, node: Element) -> bool:
        return self._matches_at(node, len(self.steps) - 1)

    def select(self, root: Element, first: bool = False) -> list[Element]:
        found = []
        last = self.steps[-1][1]
        cls = last.classes[0] if last.classes else None
        for node in root.elements():
            # Most elements fail on the class or tag alone.
            if (cls is None or cls in node.classes) and (last.tag is None or last.tag == node.tag) and self.matches(node):
                found.append(node)
                if first:
                    break
        return found


# -- text readings ----------------------------------------------------------

def leading_text(node: Element) -> str | None:
    parts = []
    for child in node.children:
        if isinstance(child, Element):
            break
        parts.append(child)
    text = "".join(parts)
    return text or None


def element_text(node: Element) -> str:
    if node.tag in RAW_TEXT_TAGS:
        return ""
    parts: list[str] = []
    # A stack of its own: pages may nest deeper than Python functions can.
    stack: list[Element | str] = node.children[::-1]
    while stack:
        child = stack.pop()
        if not isinstance(child, Element):
            parts.append(child)
        elif child.tag not in RAW_TEXT_TAGS:
            space = [" "] if child.tag in BLOCK_TAGS else []
            stack += [*space, *child.children[::-1], *space]
    return _SPACE_RUN.sub(" ", "".join(parts)).strip()


def inner_html(node: Element, source: str) -> str:
    end = len(source) if node.inner_end is None else node.inner_end
    return source[node.inner_start:end]


def may_match(source: str, selector: Selector) -> bool:
    """False only if no element of the document can match, by its text alone.

    Every class and id that the selector names has to be in the text, unless
    its letters are written as character references.
    """
    names = [name for _, compound in selector.steps for name in [*compound.classes, *compound.ids]
             if name.isascii() and name.isalnum()]
    return all(name in source for name in names) or "&#" in source or "&fjlig" in source


def has_element(root: Element, selector: Selector) -> bool:
    return bool(selector.select(root, first=True))


class _FirstMatch(Exception):
    pass


class _AttributeScanner(_PageParser):
    def __init__(self, compound: "_Compound", attr: str):
        super().__init__()
        self.compound = compound
        self.attr = attr
        self.found: str | None = None

    def handle_starttag(self, tag, attrs):
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        if self.compound.matches(Element(tag, values, None)):
            self.found = values.get(self.attr, "")
            raise _FirstMatch()

    handle_startendtag = handle_starttag


def first_attribute(source: str, selector: Selector, attr: str) -> str | None:
    """``attr`` of the first element matching ``selector``, or None without a match.

    A selector of one compound (no combinators, no ``:nth-child``) depends
    only on the element itself, so the scan stops at the first match instead
    of building the whole tree.
    """
    if not may_match(source, selector):
        return None
    if len(selector.steps) == 1 and selector.steps[0][1].nth is None:
        scanner = _AttributeScanner(selector.steps[0][1], attr)
        try:
            scanner.feed(source)
            scanner.close()
        except _FirstMatch:
            return scanner.found
        return None
    found = selector.select(parse(source), first=True)
    return found[0].attrs.get(attr, "") if found else None
