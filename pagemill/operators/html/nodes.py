"""From stored pages to nodes: each page becomes an array of its elements and an array of its text nodes.

Only this step runs in Python, on the standard library's ``html.parser``. Markup is repaired the way browsers do in the
common cases: void elements take no children, an end tag closes every element opened after its match, an unmatched one
is ignored, and a start tag may close an open ``<p>``, list item or table cell. Comments, ``<script>`` and ``<style>``
have no text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Elements whose text is not page text.
NON_TEXT = frozenset(("script", "style", "template"))
# Start tags that close an open <p>, as in the HTML parsing rules.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt listing main menu nav ol p pre search section summary "
    "table ul xmp".split()
)
# Boundaries beyond which a start tag does not close an open <p>.
P_SCOPE = frozenset(("button", "table", "td", "th", "caption", "html", "template", "object", "applet", "marquee"))
# Start tags that close an open element of the same family, up to the given boundary elements.
CLOSES_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
}

#: An element: its place in document order, its parent's, its last descendant's, and where its text nodes are.
#: ``classes`` has a space around each class name. The page itself is element 0.
NODES = T.ArrayType(
    T.StructType(
        [T.StructField(name, T.IntegerType()) for name in ("pos", "parent", "last", "text_at", "text_count")]
        + [T.StructField(name, T.StringType()) for name in ("tag", "classes")]
        + [T.StructField("attrs", T.MapType(T.StringType(), T.StringType()))]
    )
)
TEXTS = T.ArrayType(T.StringType())
PAGES_AT_A_TIME = 64


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.nodes = [[0, -1, 0, 0, 0, "#document", "", []]]
        self.open = [self.nodes[0]]
        self.owner = None  # the element that more text would continue the last text node of

    def close_from(self, depth: int) -> None:
        for node in self.open[depth:]:
            node[2], node[4] = len(self.nodes) - 1, len(self.texts) - node[3]
        del self.open[depth:]

    def close_nearest(self, tags, boundary=()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][5] in tags:
                self.close_from(depth)
                return
            if self.open[depth][5] in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self.close_nearest(("p",), P_SCOPE)
        if tag in CLOSES_SIBLING:
            self.close_nearest(*CLOSES_SIBLING[tag])
        values = {name: value or "" for name, value in reversed(attrs)}  # the first of repeated attributes counts
        classes = values.get("class", "").split()
        at = len(self.nodes)
        node = [at, self.open[-1][0], at, len(self.texts), 0, tag, f" {' '.join(classes)} " if classes else "", list(values.items())]
        self.nodes.append(node)
        self.owner = None
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.close_nearest((tag,))

    def handle_data(self, data):
        current = self.open[-1]
        if current[5] in NON_TEXT or not data:
            return
        if self.owner is current:
            self.texts[-1] += data
        else:
            self.texts.append(data)
        self.owner = current

    def handle_comment(self, data):
        self.owner = None


def read_page(html: str | None) -> tuple[list[tuple] | None, list[str] | None]:
    """The elements and text nodes of one page; NULL for a page without HTML."""
    if html is None:
        return None, None
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.close_from(0)
    return [tuple(node) for node in reader.nodes], reader.texts


def page_nodes(pages: DataFrame, *keep: str, html: str = "html") -> DataFrame:
    """The columns ``keep`` of every page with its ``nodes`` and ``texts``; nothing else is sent to Python."""
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("nodes", NODES), T.StructField("texts", TEXTS)])
    node_type, text_type = to_arrow_type(NODES), to_arrow_type(TEXTS)

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, PAGES_AT_A_TIME):
                part = batch.slice(begin, PAGES_AT_A_TIME)
                nodes, texts = zip(*map(read_page, part.column(html).to_pylist()), strict=True)
                columns = [*(part.column(c) for c in keep), pa.array(nodes, node_type), pa.array(texts, text_type)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "nodes", "texts"])

    return pages.select(*dict.fromkeys([*keep, html])).mapInArrow(run, schema)
