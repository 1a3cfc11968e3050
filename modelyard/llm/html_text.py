"""The visible text of web pages, laid out as a browser would.

``TreeBuilder`` reads the markup with the implied tags that HTML allows to
leave out, skips what is not shown, and lays text out while elements close:
paragraphs and headings stand apart by blank lines, list items get marks and
indents, and the cells of a table line up in columns.

Attributes and inline styles decide what shows, as in a page just opened: closed
details and dialogs do not, a select shows its chosen option and a drawing its
labels. Style sheets are not read, and text within attributes is no text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.llm.tables import column
from modelyard.session import read_table

#: A comment, declaration or instruction, or else a tag with its slash, name and attributes. Quotes count only where a
#: value starts, and a tag that never ends takes the rest of the page (its group "rest"), as in a browser.
MARKUP = re.compile(r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)"
                    r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])[^\s>]*+))*+)(?:>|(?P<rest>.*)))", re.S)
ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)([^;]*)", re.I)
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
WHITE, OTHER_WHITE = re.compile(r"[ \t\n\r\f]+"), re.compile(r"[\t\n\r\f]")

VOID = {*"area base br col embed hr img input link meta source track wbr".split()}
#: Elements whose content is no markup.
RAW = {*"script style textarea title xmp iframe noembed noframes".split()}
UNSEEN = {*"head title script style template noscript iframe noembed noframes datalist object audio video canvas rp".split()}
#: Parts of a drawing that are not drawn where they stand, such as definitions.
UNDRAWN = {*"defs desc metadata symbol clippath mask pattern marker".split()}
#: Blocks with a blank line around them, and those that only start a new line.
APART = {*"p h1 h2 h3 h4 h5 h6 ul ol dl menu blockquote pre figure table fieldset xmp".split()}
LINES = {*"html body div article section nav aside header footer main address form li dt dd tr figcaption caption details "
          "summary hgroup center legend search dialog option".split()}
BLOCKS = (APART | LINES) - {"option", "caption", "tr"} | {"hr"}
#: Elements that end a drawing left open.
AFTER_DRAWING = BLOCKS | {*"b big br code em embed i img meta nobr ruby s small span strike strong sub sup tt u var".split()}
#: What a start tag ends: elements that may stay open, and the elements within which they are looked for.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: The widest column of a table. Past a longer cell, the row goes on below it, each cell in its own column.
WIDEST_COLUMN = 120
#: Deeper quotes and lists are not indented any further.
WIDEST_INDENT = 60


def attributes_of(text: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; of repeated ones the first counts."""
    found = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(text))}
    return {name: html.unescape(value) if "&" in value else value for name, value in found.items()}


def display_and_visibility(style: str) -> dict[str, str]:
    """These two properties of a style attribute: the last value, or the last important one."""
    found = DECLARATION.findall(CSS_COMMENT.sub(" ", style))
    return {name.lower(): value.lower() for name, value, rest in sorted(found, key=lambda d: "important" in d[2].lower())}


def number(value: str | None, default: int) -> int:
    found = NUMBER.match(value or "")
    return int(found[1]) if found else default


class Flow:
    """Text in the making: runs of words and the breaks that wait for the next one."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = self.mark = ""

    def apart(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)
        self.space = False

    def add(self, text: str, exact: bool = False) -> None:
        if not exact:
            if "  " in text or OTHER_WHITE.search(text):
                text = WHITE.sub(" ", text)
            if text[0] == " ":
                self.space = True
                text = text[1:]
            if not text:
                return
        if not self.parts:
            self.parts.append(self.indent + self.mark)
        elif self.breaks:
            self.parts.append("\n" * self.breaks + self.indent + self.mark)
        elif self.space:
            self.parts.append(" ")
        if self.mark:
            self.indent, self.mark = self.indent + " " * len(self.mark), ""
        self.breaks, self.space = 0, not exact and text[-1] == " "
        self.parts.append(text.replace("\n", "\n" + self.indent) if exact else text[:-1] if self.space else text)

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Rows of cells, each with its first column and its lines."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.free = 0  # the row's next column
        self.held: dict[int, tuple[int, int]] = {}  # by first column: where a cell from above ends, and its last row

    def row(self) -> None:
        self.free = 0
        self.rows.append([])

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        while self.held.get(self.free, (0, 0))[1] >= len(self.rows):
            self.free = self.held[self.free][0]
        self.rows[-1].append((self.free, columns, text.split("\n")))
        if rows > 1:
            self.held[self.free] = self.free + columns, len(self.rows) + rows - 1
        self.free += columns

    def text(self) -> str:
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, span, lines in row:
                if span == 1:
                    widths[column] = max(widths.get(column, 0), *(len(x) for x in lines if len(x) <= WIDEST_COLUMN), 0)
        known = sorted(c for c, width in widths.items() if width)
        starts = [0, *accumulate(widths[c] + 2 for c in known)]
        out: list[str] = []
        for row in self.rows:
            band: list[list[str]] = []  # the parts of each line
            ends: list[int] = []
            widest = -2
            for column, _, lines in row:
                start = starts[bisect_left(known, column)]
                if lines == [""]:
                    continue
                if widest + 2 > start:  # a longer cell stands in the way
                    out += map("".join, band)
                    band, ends, widest = [], [], -2
                for i, line in enumerate(lines):
                    if i == len(band):
                        band.append([])
                        ends.append(0)
                    if line:
                        band[i] += [" " * (start - ends[i]), line]
                        ends[i] = start + len(line)
                        widest = max(widest, ends[i])
            out += map("".join, band)
        return "\n".join(out)


@dataclass(slots=True)
class Element:
    """An open element: whether it and its content are left out, and how its text shows."""

    tag: str
    gone: bool = False
    content_gone: bool = False
    visible: bool = True
    drawing: str = ""  # "shapes" within a drawing, "label" within its text
    state: object = None


class TreeBuilder:
    """The open branch of the document's tree, and the text of what has closed."""

    def __init__(self):
        self.open = [Element("")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # by tag: where it stands in the open branch
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[list] = []
        self.choices: list[tuple[bool, list]] = []  # of each open select: whether it lists all options, and those so far

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].drawing and tag in AFTER_DRAWING:
            self._end_within({"svg"}, {"foreignobject"})
        if tag in ENDS:
            self._end_within(*ENDS[tag])
        elif tag in BLOCKS and self.places["p"]:
            self._end_within({"p"}, {"td", "th", "button", "object", "foreignobject"})
        if tag in ("select", "input", "textarea"):
            self._end_within({"select"}, {"table"})
        parent, flow = self.open[-1], self.flows[-1]
        if tag in VOID:
            if not parent.content_gone:
                if tag == "br":
                    flow.breaks, flow.space = flow.breaks + 1, False
                elif tag == "hr":
                    flow.apart(2)
            return
        if (parent.drawing or tag == "svg") and attributes.endswith("/"):
            return
        given = attributes_of(attributes) if attributes else {}
        new = self._shown(tag, given, parent)
        if not new.gone:
            self._lay_out(new, given, flow)
        self.places[tag].append(len(self.open))
        self.open.append(new)

    def _shown(self, tag: str, given: dict[str, str], parent: Element) -> Element:
        """The element with what its attributes and its parent say about showing it."""
        style = display_and_visibility(given["style"]) if "style" in given else {}
        closed = "hidden" in given or "popover" in given or tag == "dialog" and "open" not in given
        gone = parent.content_gone
        if tag == "summary" and parent.tag == "details" and not parent.state:
            gone, parent.state = parent.gone, True  # the first summary shows even if the rest is closed
        if tag in UNSEEN or parent.drawing and tag in UNDRAWN:
            gone = True
        elif style.get("display", "none" if closed else "") == "none":
            # A select shows its chosen option even if that is hidden from the list.
            gone = gone or not (tag == "option" and self.choices and not self.choices[-1][0])
        visibility = style.get("visibility")
        visible = visibility in ("visible", "initial") or parent.visible and visibility not in ("hidden", "collapse")
        drawing = parent.drawing
        if tag == "svg":
            drawing = "shapes"
        elif drawing and tag in ("text", "foreignobject"):
            drawing = "label" if tag == "text" else ""
        return Element(tag, gone, gone or tag == "details" and "open" not in given, visible, drawing)

    def _lay_out(self, new: Element, given: dict[str, str], flow: Flow) -> None:
        tag = new.tag
        self._space(new)
        if tag in ("ul", "ol", "menu"):
            self.lists.append([number(given.get("start"), 1) if tag == "ol" else None])
        elif tag == "li":
            new.state = flow.indent
            at = self.lists[-1][0] if self.lists else None
            if at is not None:
                self.lists[-1][0] += 1
            flow.mark = "" if not new.visible else "- " if at is None else f"{at}. "
        elif tag in ("dd", "blockquote"):
            new.state = flow.indent
            flow.indent = (flow.indent + "  ")[:WIDEST_INDENT]
        elif tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].row()
        elif tag in ("td", "th") and self.tables:
            rows = number(given.get("rowspan"), 1)
            # The largest spans that browsers allow; zero rows means all that follow.
            new.state = min(max(number(given.get("colspan"), 1), 1), 1000), min(rows, 65534) if rows > 0 else 65534
            self.flows.append(Flow())
        elif tag == "select":
            self.choices.append(("multiple" in given or number(given.get("size"), 1) > 1, []))
            self.flows.append(Flow())
        elif tag == "option" and self.choices:
            new.state = "selected" in given, "disabled" in given
            self.flows.append(Flow())

    def _space(self, element: Element) -> None:
        """The space before and after an element."""
        tag, flow = element.tag, self.flows[-1]
        if tag in APART:
            flow.apart(1 if self.lists and tag in ("ul", "ol", "menu") else 2)
        elif tag in LINES:
            flow.apart(1)
        elif tag == "text" and element.drawing:
            flow.space = True

    def end(self, tag: str) -> None:
        self._end_within({tag}, {"table"} if tag not in ("table", "html", "body") else set())

    def _end_within(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost element of a single tag, or the outermost of several, that is not beyond one of ``within``."""
        limit = max((self.places[t][-1] for t in within if self.places[t]), default=0)
        if len(tags) == 1:
            found = [p[-1] for t in tags if (p := self.places[t]) and p[-1] > limit]
        else:
            found = [p[bisect_left(p, limit)] for t in tags if (p := self.places[t]) and p[-1] > limit]
        if found:
            self.close(min(found))

    def close(self, place: int = 1) -> None:
        """Close all from this place of the open branch on."""
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            if not element.gone:
                self._finish(element)

    def _finish(self, element: Element) -> None:
        tag, state, flow = element.tag, element.state, self.flows[-1]
        if tag in ("td", "th") and state:
            self.flows.pop()
            self.tables[-1].cell(flow.text(), *state)
        elif tag == "table":
            text = self.tables.pop().text()
            if text:
                flow.add(text, exact=True)
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag in ("li", "dd", "blockquote"):
            flow.indent, flow.mark = state, ""
        elif tag == "option" and state:
            self.flows.pop()
            self.choices[-1][1].append((*state, flow.text()))
        elif tag == "select":
            self.flows.pop()
            all_shown, options = self.choices.pop()
            chosen = [text for selected, _, text in options if selected][-1:]
            chosen = chosen or [text for _, disabled, text in options if not disabled][:1]
            text = "\n".join(text for *_, text in options) if all_shown else "".join(chosen)
            if text:
                self.flows[-1].add(text, exact=all_shown)
        self._space(element)

    def text(self, text: str) -> None:
        around = self.open[-1]
        if not text or around.content_gone or not around.visible or around.drawing == "shapes":
            return
        if "&" in text:
            text = html.unescape(text)
        self.flows[-1].add(text, exact=bool(self.places["pre"] or self.places["textarea"] or self.places["xmp"]))


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees; empty for a null or empty page."""
    page = (page or "").replace("\r\n", "\n")
    tree, at = TreeBuilder(), 0
    while found := MARKUP.search(page, at):
        tree.text(page[at:found.start()])
        at = found.end()
        if not found[2] or found["rest"] is not None:
            continue
        tag = found[2].lower()
        if found[1]:
            tree.end(tag)
            continue
        tree.start(tag, found[3])
        if tag in ("pre", "textarea") and page.startswith("\n", at):
            at += 1
        if tag in RAW and tree.open[-1].tag == tag:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            stop = end.start() if end else len(page)
            tree.text(page[at:stop])
            at = stop
    tree.text(page[at:])
    tree.close()
    return tree.flows[0].text().rstrip()


def extract(df: DataFrame, html_col: str = "html", output_col: str = "text") -> DataFrame:
    """Replace the markup column of ``df`` by the visible text; every row stays."""
    kept = df.select(*[column(c) for c in df.columns if c not in (html_col, output_col)], column(html_col).alias(output_col))
    names = kept.columns

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([visible_text(x.as_py()) for x in part.column(len(names) - 1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names)

    return kept.mapInArrow(run, kept.schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
