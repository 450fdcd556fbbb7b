"""Visible text of web pages, laid out as a reader sees it.

A small tree builder supplies the end tags that HTML lets authors leave out. The tree is then
walked once: hidden parts are skipped, blocks get lines of their own, list items get markers, and
table cells are padded to common column widths.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?][^>]*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
#: Elements without content, and those whose content is not markup.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that a browser does not show. Formulas and the labels of drawings are shown, their descriptions are not.
UNSEEN = frozenset("""head script style template noscript iframe object datalist
title desc metadata defs annotation annotation-xml""".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
LINES = frozenset("""address article aside body dd details dialog div dt fieldset figcaption footer form header hr html
li main menu nav option search section summary tr caption legend""".split())
BLOCKS = PARAGRAPHS | LINES
#: An opening tag ends these open elements first, unless one of the enclosing ones lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"tbody", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "li", "div", "button"}) for tag in BLOCKS - {"li", "dt", "dd", "tr", "body", "html", "option"}}
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:!\s*important\s*)?(?=;|$)", re.I)


class Element:
    __slots__ = ("tag", "seen", "content", "lines")

    def __init__(self, tag: str, seen: bool = True):
        self.tag, self.seen, self.content = tag, seen, []
        self.lines: list[str] = []  # of a table, once it is laid out


def _hides(attributes: str) -> bool:
    """Whether an element is hidden from sight by its ``hidden`` attribute or its style."""
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and HIDING.search(unescape(value.strip("\"'"))):
            return True
    return False


def parse(html: str) -> Element:
    """The tree of a page. Stray end tags are ignored, and open elements end with the page."""
    root = Element("#page")
    stack, depth, end = [root], {}, 0
    while found := MARKUP.search(html, end):
        if found.start() > end:
            stack[-1].content.append(unescape(html[end : found.start()]))
        end = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if depth.get(tag):
                _close(stack, depth, tag)
            elif tag == "br":
                stack[-1].content.append(Element("br"))
            continue
        ended, enclosing = ENDS.get(tag, ((), ()))
        if any(depth.get(t) for t in ended):
            outermost = 0
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in enclosing:
                    break
                if stack[k].tag in ended:
                    outermost = k
            while outermost and len(stack) > outermost:
                depth[stack.pop().tag] -= 1
        element = Element(tag, tag not in UNSEEN and not (attributes and _hides(attributes)))
        stack[-1].content.append(element)
        if tag in RAW:
            close = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(html, end)
            element.content.append(unescape(html[end : close.start() if close else len(html)]))
            end = close.end() if close else len(html)
        elif tag not in EMPTY and not attributes.endswith("/"):
            stack.append(element)
            depth[tag] = depth.get(tag, 0) + 1
    stack[-1].content.append(unescape(html[end:]))
    return root


def _close(stack: list[Element], depth: dict[str, int], tag: str) -> None:
    while True:
        ended = stack.pop()
        depth[ended.tag] -= 1
        if ended.tag == tag:
            return


class _Layout:
    """Lines of text, with at most one blank line between them."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False

    def write(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        if self.line and (self.space or text[0].isspace()):
            self.line.append(" ")
        self.line.append(" ".join(words))
        self.space = text[-1].isspace()

    def verbatim(self, text: str) -> None:
        first, *others = text.expandtabs().split("\n")
        self.line.append(first)
        for line in others:
            self.end(always=True)
            self.line.append(line)

    def end(self, blank: bool = False, always: bool = False) -> None:
        """Ends the line, if it has text or ``always``; ``blank`` asks for a blank line after it."""
        text = "".join(self.line).rstrip()
        if text or always:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(text)
            self.blank = False
        self.line, self.space = [], False
        self.blank = self.blank or blank


def render(element: Element) -> str:
    """The visible text below an element, whose tables are laid out already."""
    out, lists = _Layout(), []
    todo: list = [(element, False)]
    preformatted = 0
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            out.verbatim(node) if preformatted else out.write(node)
            continue
        tag = node.tag
        if leaving:
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            preformatted -= tag == "pre"
            if tag in BLOCKS:
                out.end(blank=tag in PARAGRAPHS and not lists)
            continue
        if not node.seen:
            continue
        if tag == "br":
            out.end(always=True)
            continue
        if tag in BLOCKS:
            out.end(blank=tag in PARAGRAPHS and not lists)
        if tag == "table":
            for line in node.lines:
                out.line.append(line)
                out.end()
            out.end(blank=True)
            continue
        if tag in ("ul", "ol", "menu"):
            lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            if lists and lists[-1] is not None:
                lists[-1] += 1
            marker = f"{lists[-1]}." if lists and lists[-1] else "-"
            out.line.append("  " * max(0, len(lists) - 1) + marker + " ")
        elif tag in ("td", "th", "text") and out.line:
            out.space = True
        preformatted += tag == "pre"
        todo.append((node, True))
        todo.extend((child, False) for child in reversed(node.content))
    out.end()
    return "\n".join(out.lines).strip("\n")


def _lay_out_tables(root: Element) -> None:
    """Lays out all visible tables below ``root``, inner ones before those around them."""
    tables, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, Element) and node.seen:
            if node.tag == "table":
                tables.append(node)
            todo.extend(node.content)
    for table in reversed(tables):
        table.lines = _table(table)
        table.content = []


def _table(table: Element) -> list[str]:
    """Lines of a table: cells stand in columns, and a cell's own lines are joined by spaces."""
    rows, loose, todo = [], [], list(reversed(table.content))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            loose += [node.strip()] if node.strip() else []
        elif not node.seen:
            continue
        elif node.tag == "tr":
            cells = [c if isinstance(c, Element) else _wrapped(c) for c in node.content if isinstance(c, Element) or c.strip()]
            rows.append([" ".join(render(_wrapped(c)).split()) for c in cells if c.seen])
        elif node.tag in ("thead", "tbody", "tfoot", "colgroup"):
            todo.extend(reversed(node.content))
        else:
            loose.append(" ".join(render(_wrapped(node)).split()))
    widths: dict[int, int] = {}
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max(widths.get(k, 0), len(cell))
    return [*loose, *("  ".join(c.ljust(widths[k]) for k, c in enumerate(row)).rstrip() for row in rows)]


def _wrapped(*content) -> Element:
    element = Element("#part")
    element.content.extend(content)
    return element


def page_text(html: str | None) -> str | None:
    """The visible text of a page; a null page has none, an empty page has an empty text."""
    if html is None:
        return None
    root = parse(html)
    _lay_out_tables(root)
    return render(root)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and visible ``text`` of every row of ``pages`` (``page_id``, ``html``).

    Null pages give a null text; repeated rows stay repeated; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = pa.array([page_text(html.as_py()) for html in part["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], texts], ["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(extract, f"page_id {kind}, text string")
