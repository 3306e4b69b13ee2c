"""Visible text of web pages, laid out as a browser would show it.

A tree builder reads the markup and supplies the tags that authors may leave
out (``<li>`` ends the item before it, ``<td>`` opens a row). Rendering then
walks the tree: hidden elements are skipped, everything else is kept. Blocks
stand on their own lines with blank lines around paragraphs, list items get
their bullet or number, and the cells of a table line up in columns.

Defined cases: a null or empty page has an empty text; unclosed tags, comments
and quotes are read to their end as browsers do, and stray end tags are
ignored; repeated rows give repeated results; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import read_table

#: Pages rendered at a time within a batch.
STEP = 256
#: Cells wider than this don't widen their column: layout tables hold whole pages.
WIDEST_CELL = 60
#: Lists and tables nested deeper than this are not set in further.
DEEPEST = 32

SPACE = re.compile(r"[ \t\n\f\r]+")
#: A comment, a tag with its attributes, or another declaration.
MARKUP = re.compile(r"""<!--(?:-?>|.*?--!?>|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|$)|<[!?/][^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noembed noframes iframe xmp".split())
HIDDEN = frozenset("audio canvas datalist head iframe link meta noembed noframes noscript object param rp script style template title video".split())
#: Elements on lines of their own; those in SPACED have a blank line around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table ul""".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements that may stand in the head of a page; any other ends it.
HEAD_CONTENT = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
LISTS = frozenset("ol ul menu dir".split())
CELLS = frozenset(("td", "th"))
SECTIONS = frozenset("tbody thead tfoot".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end a paragraph: all blocks but those inside other structures.
ENDS_P = BLOCKS - {"body", "caption", "html", "legend", "optgroup", "option"}

#: What a start tag ends: open elements of the first set, looked for up to one of the second.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(SECTIONS, (SECTIONS | {"tr", "caption"}, {"table"})),
    "rt": ({"rt", "rp"}, {"ruby"}), "rp": ({"rt", "rp"}, {"ruby"}),
    **dict.fromkeys(HEADINGS, (HEADINGS, ENDS_P - HEADINGS)),
}
SCOPE = CELLS | {"table", "caption", "button", "template", "html"}


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


class OpenElements(list):
    """The elements that have no end yet, outermost first, and how many there
    are of each tag, so that tags that aren't open need no search."""

    def __init__(self, root: Element):
        super().__init__([root])
        self.count = Counter([root.tag])

    def add(self, element: Element) -> None:
        self.append(element)
        self.count[element.tag] += 1

    def close(self, tags: frozenset[str] | set[str], limits: frozenset[str] | set[str] = frozenset()) -> None:
        """End the open elements of ``tags`` that no element of ``limits``
        shuts off, and all inside them; of a single tag the innermost."""
        if not any(map(self.count.__getitem__, tags)):
            return
        found = 0
        for i in range(len(self) - 1, 0, -1):
            if self[i].tag in tags:
                found = i
                if len(tags) == 1:
                    break
            elif self[i].tag in limits:
                break
        if found:
            self.count.subtract(element.tag for element in self[found:])
            del self[found:]


def parse(html: str) -> Element:
    """The tree of a page."""
    root = Element("html", {})
    opened, at = OpenElements(root), 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            if opened[-1].tag == "head" and not html[at:found.start()].isspace():
                opened.close({"head"})
            opened[-1].children.append(unescape(html[at:found.start()]))
        at = found.end()
        end, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if tag == "br":
                opened[-1].children.append(Element("br", {}))
            elif tag in HEADINGS:
                opened.close(HEADINGS, SCOPE)
            elif tag not in ("html", "body"):
                opened.close({tag}, {"table"} if tag in CELLS | SECTIONS | {"tr"} else set() if tag == "table" else SCOPE - {tag})
            continue
        if tag in ("html", "body") and any(e.tag == tag for e in opened[:3]):
            continue
        if tag in ENDS_P:
            opened.close({"p"}, SCOPE)
        if tag in IMPLIED_ENDS:
            opened.close(*IMPLIED_ENDS[tag])
        if tag == "body" or opened[-1].tag == "head" and tag not in HEAD_CONTENT:
            opened.close({"head"})
        found_attributes = {}
        if attributes and not attributes.isspace():
            for name, *values in ATTRIBUTE.findall(attributes):
                found_attributes.setdefault(name.lower(), unescape("".join(values)))
        element = Element(tag, found_attributes)
        opened[-1].children.append(element)
        if tag in RAW:
            finish = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            text = html[at:finish.start() if finish else len(html)]
            element.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = finish.end() if finish else len(html)
            at = html.find(">", at) + 1 or len(html)
        elif tag not in VOID:
            opened.add(element)
    if opened[-1].tag == "head":
        opened.close({"head"})
    opened[-1].children.append(unescape(html[at:]))
    return root


class Flow:
    """Lines of text that grow from top to bottom."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", False

    def write(self, text: str) -> None:
        """Add text to the line, with runs of white space as one space."""
        text = SPACE.sub(" ", text)
        self.line += text.lstrip(" ") if not self.line or self.line[-1] == " " else text

    def end_line(self, keep_empty: bool = False) -> None:
        line, self.line = self.line.rstrip(" "), ""
        if line or keep_empty:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def space(self) -> None:
        self.end_line()
        self.gap = True


class Table:
    """Cells by row and column; spans leave the places that they cover empty."""

    def __init__(self):
        self.rows, self.covered = [], {}

    def row(self) -> None:
        self.rows.append({})
        self.covered = {column: left - 1 for column, left in self.covered.items() if left > 1}

    def cell(self, lines: list[str], across: int, down: int) -> None:
        if not self.rows:
            self.row()
        row = self.rows[-1]
        column = max(row, default=-1) + 1
        while column in self.covered and column not in row:
            column += 1
        row[column] = lines
        for covered in range(column + 1, column + across):
            row[covered] = []
        if down > 1:
            self.covered |= dict.fromkeys(range(column, column + across), down)

    def lay_out(self) -> list[str]:
        widths = {}
        for row in self.rows:
            for column, lines in row.items():
                width = max(map(len, lines), default=0)
                if width <= WIDEST_CELL:
                    widths[column] = max(widths.get(column, 0), width)
        shown = []
        for row in self.rows:
            for i in range(max(map(len, row.values()), default=0)):
                line = ""
                for column in range(max(row) + 1):
                    lines = row.get(column, [])
                    line += (lines[i] if i < len(lines) else "").ljust(widths.get(column, 0)) + "  "
                shown.append(line.rstrip(" "))
        return shown


def _span(text: str | None, most: int) -> int:
    return min(max(int(text), 1), most) if text and text.isascii() and text.isdigit() and len(text) < 9 else 1


def _marker(element: Element, counters: list[list]) -> str:
    """The bullet of a list item, or its number in an ordered list."""
    if not counters or counters[-1][0] != "ol":
        return "- "
    value = element.attributes.get("value", "")
    counters[-1][1] = int(value) if value.isascii() and value.isdigit() and len(value) < 9 else counters[-1][1] + 1
    return f"{counters[-1][1]}. "


def render(root: Element) -> str:
    """The visible text of a tree. Walks with a stack of its own: pages nest
    deeper than Python calls may."""
    flows, tables, counters = [Flow()], [], []
    todo: list = [(root, True, False)]
    while todo:
        item, shown, pre = todo.pop()
        flow = flows[-1]
        if callable(item):
            item()
            continue
        if isinstance(item, str):
            if shown and pre:
                first, *more = item.replace("\r\n", "\n").split("\n")
                flow.line += first
                for line in more:
                    flow.end_line(keep_empty=True)
                    flow.line = line
            elif shown:
                flow.write(item)
            continue
        tag, attributes = item.tag, item.attributes
        style = attributes.get("style", "")
        if tag in HIDDEN or "hidden" in attributes or tag == "dialog" and "open" not in attributes or style and NO_DISPLAY.search(style):
            continue
        if style and (visibility := VISIBILITY.search(style)):
            shown = visibility[1].lower() not in ("hidden", "collapse")
        if tag == "br":
            flow.end_line(keep_empty=not flow.line and not flow.gap and bool(flow.lines))
        elif tag == "input":
            if shown and attributes.get("type", "").lower() in ("submit", "button", "reset"):
                flow.write(f" {attributes.get('value', '')} ")
        children = item.children
        if tag == "details" and "open" not in attributes:
            children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
        after = None
        if tag in CELLS and tables:
            flows.append(Flow())

            def after(attributes=attributes):
                cell = flows.pop()
                cell.end_line()
                tables[-1].cell(cell.lines, _span(attributes.get("colspan"), 1000), _span(attributes.get("rowspan"), 65534))
        elif tag == "tr" and tables:
            tables[-1].row()
        elif tag == "table" and len(flows) < DEEPEST:
            flow.space()
            tables.append(Table())

            def after():
                lines = tables.pop().lay_out()
                flows[-1].end_line()
                if lines:
                    flows[-1].put(lines)
                flows[-1].gap = True
        elif tag == "li" and len(flows) < DEEPEST:
            flow.end_line()
            flows.append(Flow())

            def after(marker=_marker(item, counters)):
                own = flows.pop()
                own.end_line()
                if own.lines:
                    first, *more = own.lines
                    flows[-1].put([marker + first, *(" " * len(marker) + line if line else "" for line in more)])
        elif tag in BLOCKS:
            spaced = tag in SPACED and not (tag in LISTS and counters)
            if tag in LISTS:
                start = attributes.get("start", "")
                counters.append([tag, int(start) - 1 if start.isascii() and start.isdigit() and len(start) < 9 else 0])
            flow.space() if spaced else flow.end_line()

            def after(spaced=spaced, tag=tag):
                flows[-1].space() if spaced else flows[-1].end_line()
                if tag in LISTS:
                    counters.pop()
        if after:
            todo.append((after, shown, pre))
        pre = pre or tag in ("pre", "textarea", "xmp")
        todo += [(child, shown, pre) for child in reversed(children)]
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def title_of(root: Element) -> str | None:
    """The text of the first title element near the top of the tree."""
    for element in [root, *root.children, *(c for e in root.children if isinstance(e, Element) for c in e.children)]:
        for child in element.children if isinstance(element, Element) else ():
            if isinstance(child, Element) and child.tag == "title":
                return SPACE.sub(" ", "".join(child.children)).strip()
    return None


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, title, text`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                trees = map(parse, part.column("html").to_pylist())
                titles, found = zip(*((title_of(tree), render(tree)) for tree in trees))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), pa.array(titles, pa.string()), pa.array(found, pa.string())],
                    ["page_id", "title", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        run, f"page_id {kind}, title string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
