"""Column functions for XML with an unknown schema.

Spark's ``from_xml`` requires a schema, keeps namespace prefixes and reads ``01`` as 1, so documents are parsed
with the standard library instead, in Arrow batches. That parser never fetches external entities and limits
internal entity expansion. All traversals are iterative, so nesting depth is unlimited.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# JSON key for an element's text when the element also has attributes or children.
TEXT_KEY = "_text"


def xml_as_json(
    document: Column, *, indent: int | None = None, strict: bool = False
) -> Column:
    """Convert XML to ASCII JSON without namespaces. Malformed input returns null, or raises if ``strict``.

    The root tag is the top-level key. Each element becomes an object of its attributes and children, with repeated
    names collected into a list. Its leading text is stored under ``_text``, or replaces the object if there are
    no other keys. Values remain strings: ``<a b="1">x<b>02</b></a>`` becomes ``{"a":{"b":["1","02"],"_text":"x"}}``.
    """
    return _apply_xml_udf(
        document, "string", lambda root: _render_json(root, indent), strict=strict
    )


def extract_xml_paths(document: Column) -> Column:
    """Return an array of every element and attribute ``path``, with its node count and maximum count per parent."""
    return _apply_xml_udf(
        document,
        "array<struct<path:string,nodes:bigint,per_parent:bigint>>",
        _count_paths,
    )


def extract_xml_records(
    document: Column, tag: str, attributes: Sequence[str], children: Sequence[str]
) -> Column:
    """Return an array with one struct of strings per ``tag`` element at any depth, in document order.

    Each struct contains the named attributes unmodified, and the trimmed text of the first child with each name.
    """

    def extract(root: Element) -> list[tuple]:
        records = []
        for element in root.iter():
            if _strip_namespace(element.tag) == tag:
                attribute_values = _get_attributes(element)
                child_texts = {
                    _strip_namespace(child.tag): _text(child)
                    for child in reversed(element)
                }
                records.append(
                    (
                        *map(attribute_values.get, attributes),
                        *map(child_texts.get, children),
                    )
                )
        return records

    fields = ",".join(f"`{name}`:string" for name in (*attributes, *children))
    return _apply_xml_udf(document, f"array<struct<{fields}>>", extract)


def _apply_xml_udf(
    document: Column,
    result_type: str,
    convert: Callable[[Element], Any],
    *,
    strict: bool = False,
) -> Column:
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def convert_document(text: str | None) -> Any:
        try:
            return None if text is None else convert(fromstring(text))
        except ParseError as error:
            if strict:
                raise ValueError(f"malformed XML: {error}") from error
            return None

    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(convert_document, documents.to_pylist()),
            arrow_type,
            size=len(documents),
        )

    # Mark the UDF nondeterministic so the optimizer does not repeat the parse for every filter on the result.
    return arrow_udf(read_xml, data_type).asNondeterministic()(document)


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _text(element: Element) -> str:
    return (element.text or "").strip()


def _get_attributes(element: Element) -> dict[str, str]:
    return {_strip_namespace(name): value for name, value in element.items()}


def _convert_element(element: Element) -> str | dict[str, Any]:
    """Convert a single element to a string or dict, leaving its children as ``Element`` objects."""
    members: dict[str, list] = {
        name: [value] for name, value in _get_attributes(element).items()
    }
    for child in element:
        members.setdefault(_strip_namespace(child.tag), []).append(child)
    text = _text(element)
    if text and members:
        members[TEXT_KEY] = [text]
    return (
        {
            name: values if len(values) > 1 else values[0]
            for name, values in members.items()
        }
        or text
        or {}
    )


def _render_json(root: Element, indent: int | None) -> str:
    """Serialize the tree to JSON iteratively, using a stack of ``(prefix, value, depth)``."""

    def new_line(depth: int) -> str:
        return "" if indent is None else "\n" + " " * (indent * depth)

    colon = ":" if indent is None else ": "
    chunks = []
    stack: list[tuple[str, Any, int]] = [("", {_strip_namespace(root.tag): root}, 0)]
    while stack:
        prefix, value, depth = stack.pop()
        chunks.append(prefix)
        value = _convert_element(value) if isinstance(value, Element) else value
        if isinstance(value, str) or value == {}:
            chunks.append(json.dumps(value))
        elif value is not None:
            is_object = isinstance(value, dict)
            opening, closing = "{}" if is_object else "[]"
            stack.append((new_line(depth) + closing, None, depth))
            for index, item in reversed(list(enumerate(value))):
                key, item = (
                    (json.dumps(item) + colon, value[item]) if is_object else ("", item)
                )
                stack.append(
                    (
                        ("," if index else opening) + new_line(depth + 1) + key,
                        item,
                        depth + 1,
                    )
                )
    return "".join(chunks)


def _count_paths(root: Element) -> list[tuple[str, int, int]]:
    root_path = f"/{_strip_namespace(root.tag)}"
    node_counts = Counter([root_path])
    max_per_parent = Counter([root_path])
    stack = [(root_path, root)]
    while stack:
        path, element = stack.pop()
        children = [
            (f"{path}/{_strip_namespace(child.tag)}", child) for child in element
        ]
        subpaths = [f"{path}/@{_strip_namespace(name)}" for name in element.attrib] + [
            subpath for subpath, _ in children
        ]
        for subpath, count in Counter(subpaths).items():
            node_counts[subpath] += count
            max_per_parent[subpath] = max(max_per_parent[subpath], count)
        stack += children
    return [(path, count, max_per_parent[path]) for path, count in node_counts.items()]
