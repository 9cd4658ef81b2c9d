"""Parse the release table of a download page. Real pages are not valid XML, so Spark's ``xpath`` cannot read them."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_ANCHOR_TYPE = pa.struct(
    {"link_pos": pa.int32(), "label": pa.string(), "href": pa.string()}
)
_ROWS_TYPE = pa.list_(
    pa.struct(
        {"row_pos": pa.int32(), "name": pa.string(), "anchors": pa.list_(_ANCHOR_TYPE)}
    )
)

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes when their end tags are omitted.
_CELLS = {"td", "th", "caption", "colgroup"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_IMPLICITLY_CLOSED_TAGS = {
    "a": {"a"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
    **dict.fromkeys(_SECTIONS, _CELLS | {"tr"} | _SECTIONS),
}


class _FirstTableParser(HTMLParser):
    """Builds the element tree of a page's first table."""

    def __init__(self) -> None:
        super().__init__()
        self.table: Element | None = None
        self._open: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._open:
            self._end(_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            element = SubElement(
                self._open[-1],
                tag,
                {name: value or "" for name, value in reversed(attrs)},
            )
            if tag not in _VOID_TAGS:
                self._open.append(element)
        elif tag == "table" and self.table is None:
            self.table = Element(tag)
            self._open.append(self.table)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})

    def handle_data(self, data: str) -> None:
        if not self._open:
            return
        parent = self._open[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data

    def _end(self, tags) -> None:
        """Close the open elements named in ``tags``, searching the stack only as far as the innermost table."""
        for depth in reversed(range(len(self._open) if tags else 0)):
            tag = self._open[depth].tag
            if tag in tags:
                del self._open[depth:]
                if len(tags) == 1:
                    return
            if tag == "table":
                return


def _parse_table_rows(html: str | None) -> list[dict]:
    parser = _FirstTableParser()
    # Browsers treat "<![...>" as a comment, while the standard library rejects unknown marked sections.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    rows = []
    for row_pos, row in enumerate(
        [] if parser.table is None else parser.table.iter("tr")
    ):
        cells = row.findall("td")
        if len(cells) < 2:
            continue
        name = cells[0].text or next(
            (child.tail for child in cells[0] if child.tail), None
        )
        anchors = [
            {"link_pos": link_pos, "label": anchor.text, "href": anchor.get("href")}
            for link_pos, anchor in enumerate(cells[1].iter("a"))
            if anchor.text
        ]
        if name:
            rows.append({"row_pos": row_pos, "name": name, "anchors": anchors})
    return rows


def extract_first_table_rows(html: Column | str) -> Column:
    """Extract the named rows of a page's first table as ``(row_pos, name, anchors)``, without stripping whitespace.

    A row needs at least two ``td`` cells. Its name is the first text node directly inside the first cell, and its
    anchors are those in the second cell that start with text, as ``(link_pos, label, href)``. Positions are
    0-based and count skipped rows and anchors.
    """

    @arrow_udf(from_arrow_type(_ROWS_TYPE))
    def table_rows(pages: pa.Array) -> pa.Array:
        return pa.array([_parse_table_rows(page.as_py()) for page in pages], _ROWS_TYPE)

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and parses every page again.
    return table_rows.asNondeterministic()(html)
