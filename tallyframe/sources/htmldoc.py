"""Saved HTML result pages, parsed per page on the executors with the standard-library parser.

Markup on the older results site is irregular (upper-case tags, unclosed cells, ``<br>`` and
entities inside names), which regular expressions and XPath handle badly, so one tolerant
pass per page extracts table rows and menu options; everything after is Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallyframe.sources.records import document_rows


class _PageParser(HTMLParser):
    """Collects table rows (cells of ``td`` text) and ``select`` menus (option texts)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.selects: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._option: list[str] | None = None

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None

    def _close_option(self):
        if self._option is not None and self.selects:
            self.selects[-1].append("".join(self._option).strip())
        self._option = None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if tag == "td" and self._row is not None:
                self._cell = []
        elif tag == "br":
            if self._cell is not None:
                self._cell.append(" ")
            if self._option is not None:
                self._option.append(" ")
        elif tag == "select":
            self._close_option()
            self.selects.append([])
        elif tag == "option":
            self._close_option()
            if self.selects:
                self._option = []
        elif tag == "table":
            self._close_row()

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._close_row()
        elif tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._option is not None:
            self._option.append(data)

    def finish(self):
        self.close()
        self._close_row()
        self._close_option()
        return self


def _parse(html):
    p = _PageParser()
    p.feed(html)
    return p.finish()


def table_rows(html):
    """Rows with at least one ``td``: lists of stripped cell texts (``th`` cells are not cells)."""
    if html is None:
        return None
    return [row for row in _parse(html).rows]


def select_options(html):
    """Option labels of every ``select``, in page order."""
    if html is None:
        return None
    return _parse(html).selects


ROW = StructType([StructField("row_pos", IntegerType()), StructField("cells", ArrayType(StringType()))])
OPTION = StructType([StructField("select_pos", IntegerType()), StructField("option_pos", IntegerType()), StructField("label", StringType())])


def html_table_rows(pages: DataFrame, text: str = "html") -> DataFrame:
    """row_pos and cells of every table row that holds a ``td``, beside the other columns of ``pages``."""
    return document_rows(pages, text, lambda html: enumerate(table_rows(html) or ()), ROW)


def html_select_options(pages: DataFrame, text: str = "html") -> DataFrame:
    """select_pos, option_pos and label of every menu option, beside the other columns of ``pages``."""
    def options(html):
        for s, labels in enumerate(select_options(html) or ()):
            yield from ((s, o, label) for o, label in enumerate(labels))

    return document_rows(pages, text, options, OPTION)
