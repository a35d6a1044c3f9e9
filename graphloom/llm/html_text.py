"""Visible text of HTML pages, laid out as a reader would see it.

A tree builder turns a page's tags into elements, supplying the tags that
authors may leave out: a new list item, row, cell or paragraph ends the one
before it, and the first content of the page ends its head.  A renderer then walks the tree without recursion, skips what a
browser does not show, and writes the rest: blocks on lines of their own with
blank lines around paragraphs, headings, lists and tables; list items with
their mark and indent; table cells aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not shown.
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas svg datalist title".split())
#: Blocks with a blank line before and after, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset("""html body div section article header footer nav aside main address form fieldset legend
    li dt dd tr caption figcaption details summary hr thead tbody tfoot center option""".split())
#: Elements that can stand directly in a head; any other ends it, as does text.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template".split())
#: A start tag ends the nearest open element of the first set, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
_PARAGRAPH_ENDS = ({"p"}, {"td", "th", "table", "caption", "li", "dd", "button", "blockquote", "div"})
#: A comment ends at its mark, at once if it is empty, or with the page.
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_SPACES = re.compile(r"[ \t\n\f\r]+")


def _style(text: str | None) -> dict[str, str]:
    """The properties of a style attribute, names and values in lower case; the last of a name counts."""
    pairs = (part.partition(":") for part in (text or "").lower().split(";"))
    return {name.strip(): value.replace("!important", "").strip() for name, _, value in pairs}


def _number(text: str | None, least: int, most: int, otherwise: int = 1) -> int:
    """A whole number attribute between ``least`` and ``most``."""
    text = (text or "").strip()
    return min(max(int(text), least), most) if re.fullmatch(r"[+-]?[0-9]{1,9}", text) else otherwise


class Element:
    """``hidden`` elements are not shown at all; ``visible`` says whether text is, and is None where the parent decides."""

    __slots__ = ("tag", "hidden", "visible", "children", "number", "columns", "rows")

    def __init__(self, tag: str, given: dict[str, str | None] | None = None):
        given = given or {}
        style = _style(given.get("style"))
        self.tag = tag
        self.hidden = tag in UNSEEN or "hidden" in given or style.get("display") == "none"
        self.visible = {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility", ""))
        self.number = _number(given.get("start"), -10 ** 9, 10 ** 9)
        self.columns, self.rows = _number(given.get("colspan"), 1, 1000), _number(given.get("rowspan"), 1, 65_534)
        self.children: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page; ``root`` holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.count = Counter({"html": 1})

    def _end(self, tags: set[str], stops: set[str]) -> None:
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in tags:
                    self.count.subtract(e.tag for e in self.open[i:])
                    del self.open[i:]
                    return
                if self.open[i].tag in stops:
                    return

    def _end_head(self) -> None:
        """End a head that is the innermost open element."""
        if self.open[-1].tag == "head":
            self._end({"head"}, set())

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end(*_PARAGRAPH_ENDS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        # A cell's content can't end elements outside its table.
        self._end({tag}, set() if tag in ("table", "body", "html") else {"table"})

    def handle_data(self, data):
        if data.strip(" \t\n\f\r"):
            self._end_head()
        self.open[-1].children.append(data)

    def parse_comment(self, i, report=1):
        return _COMMENT.match(self.rawdata, i).end()

    def parse_html_declaration(self, i):
        # A document type, or unknown markup: all up to the next ">", or to the end of the page.
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)


class Page:
    """Lines of text under construction: of a whole page, or of one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False  # a blank line is due before the next text
        self.space = False  # a space is due before the next word
        self.mark = ""  # the list mark that the next line starts with
        self.indent = 0

    def write(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words.strip(" "):
            if not self.line:
                self._start()
            elif self.space or words[0] == " ":
                self.line.append(" ")
            self.line.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = bool(self.line)

    def write_preformatted(self, text: str) -> None:
        """Add text as it is: its spaces stay, and only its own line breaks break lines."""
        for i, part in enumerate(text.replace("\r\n", "\n").replace("\r", "\n").split("\n")):
            if i:
                if not self.line:
                    self._start()
                self.new_line()
            if part:
                if not self.line:
                    self._start()
                elif self.space:
                    self.line.append(" ")
                self.space = False
                self.line.append(part)

    def write_lines(self, lines: list[str]) -> None:
        """Add lines as they are, below what is there."""
        self.new_line()
        for line in lines:
            self._start()
            self.line.append(line)
            self.new_line()

    def _start(self) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.line = ["  " * self.indent, self.mark] if self.mark or self.indent else [""]
        self.mark = ""

    def new_line(self, blank: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.space, self.blank = [], False, self.blank or blank


class Table:
    """Rows of a table's cells, each a text and the number of columns it spans."""

    def __init__(self):
        self.rows: list[list[tuple[str, int]]] = []
        self.column = 0
        self.held: dict[int, int] = {}  # for how many more rows a cell from above holds a column

    def start_row(self) -> None:
        self._skip_held(to_end=True)
        self.rows.append([])
        self.column = 0

    def add_cell(self, text: str, columns: int, rows: int) -> None:
        self._skip_held()
        self.rows[-1].append((text, columns))
        if rows > 1:
            self.held.update(dict.fromkeys(range(self.column, self.column + columns), rows - 1))
        self.column += columns

    def _skip_held(self, to_end: bool = False) -> None:
        """Leave columns free that cells from above hold, here or in all the rest of the row."""
        while self.held and (self.column in self.held or (to_end and self.column <= max(self.held))):
            left = self.held.pop(self.column, 0) - 1
            if left > 0:
                self.held[self.column] = left
            self.rows[-1].append(("", 1))
            self.column += 1

    def lines(self) -> list[str]:
        """The rows as lines, each column as wide as its widest cell; a row's last cell needs no width."""
        rows = []
        for row in self.rows:
            while row and not row[-1][0]:
                row.pop()
            if row:
                rows.append(row)
        widths = [0] * max((sum(columns for _, columns in row) for row in rows), default=0)
        for several in (False, True):  # cells of several columns only need what those lack
            for row in rows:
                at = 0
                for text, columns in row[:-1]:
                    if several == (columns > 1):
                        widths[at + columns - 1] += max(0, len(text) - sum(widths[at:at + columns]) - 2 * (columns - 1))
                    at += columns
        lines = []
        for row in rows:
            line, at = [], 0
            for text, columns in row:
                line.append(text.ljust(sum(widths[at:at + columns]) + 2 * (columns - 1)))
                at += columns
            lines.append("  ".join(line).rstrip())
        return lines


class Renderer:
    """Writes a tree's visible text; ``pages`` and ``tables`` hold the cells and tables that are open."""

    def __init__(self):
        self.pages, self.tables, self.lists = [Page()], [], []

    def render(self, root: Element) -> str:
        walk = [(root, iter(root.children), True)]
        preformatted = 0
        while walk:
            element, children, visible = walk[-1]
            child = next(children, None)
            if child is None:
                walk.pop()
                preformatted -= element.tag in ("pre", "textarea")
                self._leave(element)
            elif isinstance(child, str):
                if preformatted and visible:
                    first = element.tag in ("pre", "textarea") and child is element.children[0]
                    self.pages[-1].write_preformatted(child.removeprefix("\n") if first else child)
                elif visible:
                    self.pages[-1].write(child)
            elif not child.hidden:
                self._enter(child)
                preformatted += child.tag in ("pre", "textarea")
                walk.append((child, iter(child.children), visible if child.visible is None else child.visible))
        self.pages[0].new_line()
        return "\n".join(self.pages[0].lines)

    def _enter(self, e: Element) -> None:
        page = self.pages[-1]
        if e.tag in BLOCKS or e.tag == "br":
            page.new_line(e.tag in SPACED and not (e.tag in ("ul", "ol") and self.lists) and not page.mark)
        if e.tag == "table":
            self.tables.append(Table())
        elif e.tag == "tr" and self.tables:
            self.tables[-1].start_row()
        elif e.tag in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].start_row()
            self.pages.append(Page())
        elif e.tag in ("ul", "ol"):
            page.indent += bool(self.lists)
            self.lists.append(e)
        elif e.tag == "li":
            ordered = self.lists and self.lists[-1].tag == "ol"
            page.mark = f"{self.lists[-1].number}. " if ordered else "- "
            if ordered:
                self.lists[-1].number += 1

    def _leave(self, e: Element) -> None:
        if e.tag in ("td", "th") and self.tables:
            cell = self.pages.pop()
            cell.new_line()
            self.tables[-1].add_cell(" ".join(line.strip() for line in cell.lines if line), e.columns, e.rows)
        elif e.tag == "table":
            lines = self.tables.pop().lines()
            if lines:
                self.pages[-1].write_lines(lines)
        elif e.tag in ("ul", "ol"):
            self.lists.pop()
            self.pages[-1].new_line()
            self.pages[-1].indent -= bool(self.lists)
        if e.tag in BLOCKS:
            self.pages[-1].new_line(e.tag in SPACED and not self.lists)
            if e.tag == "li":
                self.pages[-1].mark = ""


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for null."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return Renderer().render(builder.root)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text in place of the HTML; a page that is null or shows nothing gives an empty text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([visible_text(h) for h in batch], dtype=object)

    return pages.select(*[c for c in pages.columns if c not in (html, text)], extract(F.col(html)).alias(text))
