"""One pass over page markup into a ``nodes`` array column.

``parse_pages`` runs the standard-library HTML tokenizer inside
``mapInArrow`` (Arrow batches per partition, no shuffle) and adds a column

    nodes: array<struct<node_id, parent_id, end_id, tag, attrs, text,
                        in_body, in_raw>>

in document order.  Text runs are nodes with tag ``#text``.  ``end_id`` is
the id of an element's last descendant, so "inside element e" is the id
range ``(e.node_id, e.end_id]``.  An element's ``text`` is its visible text
(descendant text runs, trimmed, joined by single spaces, script and style
left out); it is left null on ``html``, ``body`` and any element with more
than ``MAX_TEXT_DESCENDANTS`` descendants, so a page's text is not copied
into every wrapper around it.  ``elements`` joins the text runs of such an
element when it is read, so no text is lost.  Everything after this pass is
Spark expressions over the array.

The tree is built the way browsers tolerate sloppy markup: void tags never
open, an end tag closes every element opened after its match, an unmatched
end tag is ignored, and a new paragraph, list item, row or cell closes the
open one it cannot sit inside.  The body starts at its tag or at the first
content that can't stand in the head, and lasts to the end of the page.  Text
that no tag or comment interrupts is one run.
"""

from __future__ import annotations

import sys
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# This module's parser runs inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE = T.StructType([
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("in_body", T.BooleanType()),
    T.StructField("in_raw", T.BooleanType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
])
NODES = T.ArrayType(NODE)

# Elements that never have content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split())
RAW_TAGS = frozenset(("script", "style"))
# Pages parsed per output batch.
PARSE_SLICE_ROWS = 256
# Elements that may stand before the body.
HEAD_TAGS = frozenset("html head title meta link base script style noscript template".split())
# Elements with more descendants than this get their text when it is read.
MAX_TEXT_DESCENDANTS = 512
TEXT_TAG = "#text"

_ARROW_NODE = pa.struct([
    ("node_id", pa.int32()), ("parent_id", pa.int32()), ("end_id", pa.int32()), ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
    ("in_body", pa.bool_()), ("in_raw", pa.bool_()), ("classes", pa.list_(pa.string())),
])


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[int] = []
        self.open_tags: Counter[str] = Counter()
        self.in_body = False
        # Visible text runs so far, and how many there were when each open element began.
        self.words: list[str] = []
        self.words_before: list[int] = []
        self.pending: list[str] = []

    def _in_raw(self) -> bool:
        return any(self.open_tags[tag] for tag in RAW_TAGS)

    def _add(self, tag: str, attrs, text=None) -> int:
        nid = len(self.nodes)
        parent = self.stack[-1] if self.stack else -1
        clean = {}
        for k, v in attrs or ():
            if k not in clean:
                clean[k] = "" if v is None else v
        self.nodes.append({"node_id": nid, "parent_id": parent, "end_id": nid, "tag": tag, "attrs": clean,
                           "text": text, "in_body": self.in_body, "in_raw": tag in RAW_TAGS or self._in_raw(),
                           "classes": clean["class"].split() if clean.get("class") else None})
        return nid

    def _push(self, nid: int) -> None:
        self.stack.append(nid)
        self.open_tags[self.nodes[nid]["tag"]] += 1
        self.words_before.append(len(self.words))

    def _pop(self) -> None:
        nid = self.stack.pop()
        node, first = self.nodes[nid], self.words_before.pop()
        self.open_tags[node["tag"]] -= 1
        node["end_id"] = len(self.nodes) - 1
        if node["tag"] not in ("html", "body") and node["end_id"] - nid <= MAX_TEXT_DESCENDANTS:
            node["text"] = " ".join(self.words[first:])

    def _flush(self) -> None:
        """Close the current text run."""
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        word = text.strip()
        if word and not any(self.open_tags[tag] for tag in ("title", "noscript", "template")) and not self._in_raw():
            self.in_body = True
        self._add(TEXT_TAG, None, text)
        if word and not self.nodes[-1]["in_raw"]:
            self.words.append(word)

    def _close_to(self, tag: str, boundary: frozenset = frozenset()) -> None:
        if not self.open_tags[tag]:
            return
        for pos in range(len(self.stack) - 1, -1, -1):
            t = self.nodes[self.stack[pos]]["tag"]
            if t == tag:
                while len(self.stack) > pos:
                    self._pop()
                return
            if t in boundary:
                return

    def handle_starttag(self, tag, attrs):
        self._flush()
        self.in_body = self.in_body or tag not in HEAD_TAGS
        if tag in CLOSES_P:
            self._close_to("p", frozenset(("div", "td", "th", "li", "body", "table", "section")))
        if tag == "li":
            self._close_to("li", frozenset(("ul", "ol")))
        elif tag in ("td", "th"):
            self._close_to("td", frozenset(("tr", "table")))
            self._close_to("th", frozenset(("tr", "table")))
        elif tag == "tr":
            self._close_to("tr", frozenset(("table",)))
        nid = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self._push(nid)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.nodes[self.stack[-1]]["tag"] == tag:
            self._pop()

    def handle_endtag(self, tag):
        # An end tag with nothing to close is ignored; only those of paragraphs and line breaks become elements.
        if self.open_tags[tag] or tag in ("p", "br"):
            self._flush()
            self._close_to(tag)

    def handle_comment(self, data):
        self._flush()

    def handle_data(self, data):
        self.pending.append(data)

    def finish(self) -> list[dict]:
        self.close()
        self._flush()
        while self.stack:
            self._pop()
        return self.nodes


def parse_html(html: str | None) -> list[dict]:
    """Node list of one document (empty for null or '')."""
    if not html:
        return []
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        return builder.finish()
    except Exception:
        # Keep what was read before a tokenizer failure.
        builder._flush()
        while builder.stack:
            builder._pop()
        return builder.nodes


def _node_rows(nodes: list[dict]) -> list[dict]:
    return [dict(n, attrs=list(n["attrs"].items())) for n in nodes]


def parse_pages(df: DataFrame, html_col: str = "html", out_col: str = "nodes") -> DataFrame:
    """Add ``out_col``, the parsed node array of ``html_col``, in one Arrow pass.

    Filter pages before this step: Spark cannot push filters through it.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, NODES)])
    arrow_type = pa.list_(_ARROW_NODE)

    def run(batches):
        for batch in batches:
            # Node arrays are several times the size of the markup, so the
            # output goes out in small slices.
            for start in range(0, batch.num_rows, PARSE_SLICE_ROWS):
                part = batch.slice(start, PARSE_SLICE_ROWS)
                docs = part.column(html_col).to_pylist()
                nodes = pa.array([_node_rows(parse_html(d)) for d in docs], type=arrow_type)
                yield pa.RecordBatch.from_arrays(part.columns + [nodes], names=part.schema.names + [out_col])

    return df.mapInArrow(run, schema)


# Spark expressions over the node array ------------------------------------

def has_class(node: Column, cls: str) -> Column:
    """The element's class attribute lists ``cls`` (class names are split
    once, when the page is parsed)."""
    return F.coalesce(F.array_contains(node.getField("classes"), cls), F.lit(False))


def is_tag(node: Column, tag: str) -> Column:
    return node.getField("tag") == tag


def inside(node: Column, container: Column) -> Column:
    """``node`` lies inside element ``container``."""
    return (node.getField("node_id") > container.getField("node_id")) & (
        node.getField("node_id") <= container.getField("end_id"))


def tags(nodes: str | Column, pred) -> Column:
    """Like ``elements``, for reading tags and attributes alone: large elements have no text."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.filter(n, lambda x: (x.getField("tag") != TEXT_TAG) & pred(x))


def elements(nodes: str | Column, pred) -> Column:
    """Element nodes matching ``pred`` (a function of a node Column), with their whole texts."""
    return _filled(nodes, tags(nodes, pred))


def _filled(nodes: str | Column, found: Column) -> Column:
    """The elements with the text of large ones joined from their runs."""
    return F.transform(found, lambda e: e.withField(
        "text", F.coalesce(e.getField("text"), F.array_join(text_runs_inside(nodes, e), " "))))


def first_element(nodes: str | Column, pred) -> Column:
    return F.get(_filled(nodes, F.slice(tags(nodes, pred), 1, 1)), 0)


def first_text(nodes: str | Column, pred) -> Column:
    """Visible text of the first element matching ``pred``."""
    return first_element(nodes, pred).getField("text")


def all_texts(nodes: str | Column, pred) -> Column:
    return F.transform(elements(nodes, pred), lambda x: x.getField("text"))


def visible_text(nodes: str | Column) -> Column:
    """Text runs inside body, outside script and style, trimmed, empty ones
    skipped, joined by single spaces in document order."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    runs = F.filter(n, lambda x: (x.getField("tag") == TEXT_TAG) & x.getField("in_body") & ~x.getField("in_raw"))
    trimmed = F.transform(runs, lambda x: F.regexp_replace(x.getField("text"), r"(?U)^\s+|\s+$", ""))
    return F.array_join(F.filter(trimmed, lambda t: t != ""), " ")


def direct_text(nodes: str | Column, element: Column) -> Column:
    """Trimmed text runs that are direct children of ``element``, joined by
    single spaces; null when there are none.  Labels nested in child
    elements (``<div><span>Label</span> value</div>``) are left out."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    runs = F.filter(n, lambda x: (x.getField("tag") == TEXT_TAG)
                    & (x.getField("parent_id") == element.getField("node_id")))
    trimmed = F.filter(F.transform(runs, lambda x: F.regexp_replace(x.getField("text"), r"(?U)^\s+|\s+$", "")),
                       lambda t: t != "")
    return F.when(F.size(trimmed) > 0, F.array_join(trimmed, " "))


def text_runs_inside(nodes: str | Column, element: Column) -> Column:
    """Trimmed, non-empty text runs anywhere inside ``element``, in order."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    runs = F.filter(n, lambda x: (x.getField("tag") == TEXT_TAG) & ~x.getField("in_raw") & inside(x, element))
    return F.filter(F.transform(runs, lambda x: F.regexp_replace(x.getField("text"), r"(?U)^\s+|\s+$", "")),
                    lambda t: t != "")


def subtree(nodes: str | Column, element: Column) -> Column:
    """``element`` and the nodes inside it, cut out of the page's array by id
    range, so that what is looked up in an item scans that item alone."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.slice(n, element.getField("node_id") + 1, element.getField("end_id") - element.getField("node_id") + 1)


def explode_elements(df: DataFrame, pred, nodes: str = "nodes", item: str = "item",
                     item_nodes: str = "item_nodes", pos: str = "pos") -> DataFrame:
    """One row per element matching ``pred``: ``item`` is the element and
    ``item_nodes`` its own ``subtree``.  The page's array is dropped."""
    pieces = F.transform(elements(nodes, pred), lambda e: F.struct(e.alias(item), subtree(nodes, e).alias(item_nodes)))
    keep = [c for c in df.columns if c != nodes]
    # The subtrees are cut before the explode, so no row carries the whole page.
    exploded = df.select(*keep, F.posexplode(pieces).alias(pos, "_piece"))
    return exploded.select(*keep, pos, F.col("_piece").getField(item).alias(item),
                           F.col("_piece").getField(item_nodes).alias(item_nodes))


def parent_of(nodes: str | Column, node: Column, first: Column) -> Column:
    """The parent of ``node`` inside an array cut out by ``explode_elements``
    whose first element is ``first``; null outside it."""
    n = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.get(n, node.getField("parent_id") - first.getField("node_id"))
