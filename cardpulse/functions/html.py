"""Reading web pages with the standard-library HTML parser, one page at a time.

Regular expressions misread real pages (a ``"</p>"`` inside a script string,
links inside comments); the tokenizer of ``html.parser`` treats script and
style contents as raw text and comments as comments. These helpers are small
per-page functions wrapped in Arrow-batched pandas UDFs; Spark spreads the
pages over tasks.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"\s+")
_RAW = {"script", "style"}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


def attributes_as_written(start_tag: str) -> dict[str, str]:
    """Attributes of a start tag's source text, entities left alone; of repeated names the first holds."""
    name = re.match(r"<[^\s/>]*", start_tag)
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(start_tag, name.end()):
        found.setdefault(m[1].lower(), next((v for v in m.groups()[1:] if v is not None), ""))
    return found


class _PageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title: str | None = None
        self._in_title = False
        self._title_buf: list[str] = []
        self.links: list[str] = []
        self._raw = 0
        self._article_depth = 0
        self._article_seen = False
        self._article_done = False
        self.article: list[str] = []
        self._in_body = False
        self._body_seen = False
        self.body: list[str] = []
        self.visible: list[str] = []

    def _add_link(self):
        href = attributes_as_written(self.get_starttag_text()).get("href")
        if href is not None:
            self.links.append(href)

    def handle_starttag(self, tag, attrs):
        if tag in _RAW:
            self._raw += 1
        if tag == "title" and self.title is None and not self._in_title:
            self._in_title = True
        if tag == "a":
            self._add_link()
        if tag == "article" and not self._article_done:
            self._article_depth += 1
            self._article_seen = True
        if tag == "body":
            self._in_body = self._body_seen = True

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self._add_link()

    def handle_endtag(self, tag):
        if tag in _RAW and self._raw:
            self._raw -= 1
        if tag == "title" and self._in_title:
            self._in_title = False
            self.title = "".join(self._title_buf)
        if tag == "article" and self._article_depth:
            self._article_depth -= 1
            if self._article_depth == 0:
                self._article_done = True
        if tag == "body":
            self._in_body = False

    def handle_data(self, data):
        if self._in_title:
            self._title_buf.append(data)
            return
        if self._raw:
            return
        if self._article_depth:
            self.article.append(data)
        if self._in_body:
            self.body.append(data)
        self.visible.append(data)


def read_page(html: str | None) -> _PageReader:
    p = _PageReader()
    if html:
        p.feed(html)
        p.close()
    if p._in_title and p.title is None:
        p.title = "".join(p._title_buf)
    return p


def squeeze(text: str) -> str:
    return _WS.sub(" ", text).strip()


def page_title_and_links(html: str | None) -> tuple[str | None, list[str]]:
    """Title text of the first ``<title>`` (trimmed, None when absent) and every ``<a href>`` in order."""
    p = read_page(html)
    title = p.title.strip() if p.title is not None else None
    return title, p.links


def page_visible_text(html: str | None) -> str:
    """Text of the first ``<article>`` (the body when there is none, the whole page without either),
    without script, style or comments, entities decoded, white space collapsed."""
    p = read_page(html)
    parts = p.article if p._article_seen else p.body if p._body_seen else p.visible
    return squeeze("".join(parts))


#: Elements that never have an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LISTS = {"ul", "ol", "menu"}


class _Element:
    """An open element; ``item`` is the list item that it belongs to, ``text`` gathers what is written inside it."""

    def __init__(self, tag: str, item: dict | None, text: list[str] | None = None) -> None:
        self.tag, self.item, self.text = tag, item, text
        self.items = 0
        self.number = 0


class _BlockReader(HTMLParser):
    """Reads the items of a page's lists with a stack of open elements, closing those whose end tag was left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.lists = 0
        self.items: list[dict] = []

    def _close(self, tag: str, within: set[str]) -> None:
        """Close the innermost ``tag`` and all inside it, unless an element of ``within`` lies between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        if tag == "li":
            self._close("li", _LISTS)
        elif tag == "a":
            self._close("a", _LISTS | {"li"})
        parent = self.open[-1] if self.open else None
        item = parent.item if parent else None
        element = _Element(tag, item)
        if tag == "ul":
            self.lists += 1
            element.number = self.lists
        elif tag == "li":
            element.item = {}
            if parent and parent.tag == "ul":
                parent.items += 1
                element.item |= {"list_no": parent.number, "item_no": parent.items}
                self.items.append(element.item)
        elif item is not None and tag in ("a", "time", "span"):
            written = attributes_as_written(self.get_starttag_text())
            if tag == "a" and "title" not in item:
                element.text = item["title"] = []
                item["href"] = written.get("href", "")
            elif tag == "time":
                item.setdefault("time", written.get("datetime", ""))
            elif tag == "span" and "location" not in item and "event-location" in written.get("class", "").split():
                element.text = item["location"] = []
        self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close(tag, _LISTS if tag == "li" else _LISTS | {"li"} if tag in ("a", "span", "time") else set())

    def handle_data(self, data):
        if self.open and self.open[-1].tag in _RAW:
            return
        for element in self.open:
            if element.text is not None:
                element.text.append(data)


BLOCK_FIELDS = ("title", "href", "time", "location")


def page_list_items(html: str | None) -> list[tuple]:
    """List number, item number, title, href, time and location of every list item with a link."""
    reader = _BlockReader()
    reader.feed(html or "")
    reader.close()
    return [(i["list_no"], i["item_no"], squeeze("".join(i["title"])), i["href"], i.get("time", ""),
             squeeze("".join(i.get("location", [])))) for i in reader.items if "title" in i]


_ITEMS = T.ArrayType(T.StructType([T.StructField("list_no", T.IntegerType()), T.StructField("item_no", T.IntegerType()),
                                   *[T.StructField(f, T.StringType()) for f in BLOCK_FIELDS]]))


@F.pandas_udf(_ITEMS)
def list_items(html: pd.Series) -> pd.Series:
    names = [f.name for f in _ITEMS.elementType]
    return pd.Series([[dict(zip(names, i)) for i in page_list_items(h)] for h in html])


_LINKS = T.StructType([T.StructField("title", T.StringType()),
                       T.StructField("links", T.ArrayType(T.StringType()))])


@F.pandas_udf(_LINKS)
def title_and_links(html: pd.Series) -> pd.DataFrame:
    out = [page_title_and_links(h) for h in html]
    return pd.DataFrame({"title": [t for t, _ in out], "links": [lk for _, lk in out]})


@F.pandas_udf(T.StringType())
def visible_text(html: pd.Series) -> pd.Series:
    return pd.Series([page_visible_text(h) for h in html])
