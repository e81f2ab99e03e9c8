"""XML documents held in a column, parsed per document on the executors.

The assembly web service returns XML whose tags vary by feed, so the parsers here work without
a schema: names are local names (namespaces ignored), attributes are ignored, text has its
entities decoded and is never trimmed, and an empty element is the empty string. A task reads one
document at a time and passes its records on as rows; everything after parsing (joins, counts,
windows) is done by Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, MapType, StringType, StructField, StructType

from tallyframe.sources.records import document_rows


def local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def parse(text):
    """The root element, or None when the text is null or not well-formed XML."""
    if text is None:
        return None
    try:
        return ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return None


def _children(elem) -> list:
    return [c for c in elem if isinstance(c.tag, str)]


def _is_scalar(elem) -> bool:
    return not _children(elem)


def _text(elem) -> str:
    return "".join(elem.itertext())


def scalar_fields(elem) -> dict:
    """Child elements without element children, as name -> text; the first of repeated names wins."""
    out = {}
    for child in _children(elem):
        if _is_scalar(child):
            out.setdefault(local_name(child.tag), _text(child))
    return out


def _child_records(root) -> Iterator[tuple]:
    for pos, rec in enumerate(_children(root)):
        fields = {}
        for child in _children(rec):
            fields.setdefault(local_name(child.tag), _text(child))
        yield pos, local_name(rec.tag), fields


def child_records(text):
    """One record per element child of the root: (pos, tag, fields of its child elements)."""
    root = parse(text)
    return None if root is None else list(_child_records(root))


def _leaf_records(root) -> Iterator[tuple]:
    found, waiting = 0, [(root, {})] if _children(root) else []
    while waiting:
        elem, inherited = waiting.pop()
        fields = inherited | scalar_fields(elem)
        inner = [c for c in _children(elem) if not _is_scalar(c)]
        if not inner:
            yield found, local_name(elem.tag), fields
            found += 1
        waiting.extend((child, fields) for child in reversed(inner))


def leaf_records(text):
    """One record per leaf element, each inheriting its ancestors' scalar fields.

    An element none of whose children has element children is a leaf record; its own scalar
    fields are merged over those of its ancestors (a descendant's field replaces an ancestor's
    of the same name). Sibling lists are concatenated in document order. An empty root gives
    nothing; a root with only scalar children is one record.
    """
    root = parse(text)
    return None if root is None else list(_leaf_records(root))


def _nested_records(root, outer: str, inner: str) -> Iterator[tuple]:
    for pos, elem in enumerate(e for e in root.iter() if local_name(e.tag) == outer):
        yield pos, scalar_fields(elem), [scalar_fields(e) for e in elem.iter() if e is not elem and local_name(e.tag) == inner]


def nested_records(text, outer: str, inner: str):
    """One record per ``outer`` element (any depth): its own scalar fields, once, and the scalar
    fields of each ``inner`` element inside it."""
    root = parse(text)
    return None if root is None else list(_nested_records(root, outer, inner))


_FIELDS = MapType(StringType(), StringType())
RECORD = StructType([StructField("pos", IntegerType()), StructField("tag", StringType()), StructField("fields", _FIELDS)])


@pandas_udf(ArrayType(RECORD))
def _leaf_records_udf(texts: pd.Series) -> pd.Series:
    def one(text):
        records = leaf_records(text)
        return None if records is None else [dict(zip(RECORD.names, r)) for r in records]
    return texts.map(one)


def xml_leaf_records(col: Column | str) -> Column:
    """array<struct<pos, tag, fields>> of the document's leaf records; null when not well-formed.

    For a few documents; ``xml_leaf_rows`` reads a table of them.
    """
    return _leaf_records_udf(F.col(col) if isinstance(col, str) else col)


@pandas_udf(BooleanType())
def _well_formed_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([parse(t) is not None for t in texts], dtype=bool)


def xml_well_formed(col: Column | str) -> Column:
    """Whether the text is a well-formed document; false when null."""
    return _well_formed_udf(F.col(col) if isinstance(col, str) else col)


def _flat_rows(docs: DataFrame, text: str, records) -> DataFrame:
    def rows(document):
        root = parse(document)
        for pos, tag, fields in records(root) if root is not None else ():
            yield pos, tag, list(fields.items())

    return document_rows(docs, text, rows, RECORD)


def xml_child_rows(docs: DataFrame, text: str = "body") -> DataFrame:
    """pos, tag and fields of the element children of every document's root, beside the other columns of ``docs``.

    Texts that are not well-formed give no rows.
    """
    return _flat_rows(docs, text, _child_records)


def xml_leaf_rows(docs: DataFrame, text: str = "body") -> DataFrame:
    """pos, tag and fields of every document's leaf records, beside the other columns of ``docs``.

    Texts that are not well-formed give no rows.
    """
    return _flat_rows(docs, text, _leaf_records)


def xml_nested_rows(docs: DataFrame, outer: str, inner: str, keep: tuple[str, ...] = (), text: str = "body") -> DataFrame:
    """A row for each ``inner`` element inside an ``outer`` one, beside the other columns of ``docs``.

    Adds outer_pos, the outer element's fields named in ``keep``, and the inner one's fields as the map ``inner``. An
    outer element without any inner one gives one row with null ``inner``.
    """
    def rows(document):
        root = parse(document)
        for pos, own, inside in _nested_records(root, outer, inner) if root is not None else ():
            kept = [own.get(c) for c in keep]
            for fields in inside or [None]:
                yield pos, *kept, None if fields is None else list(fields.items())

    return document_rows(docs, text, rows, StructType(
        [StructField("outer_pos", IntegerType()), *[StructField(c, StringType()) for c in keep], StructField("inner", _FIELDS)]))
