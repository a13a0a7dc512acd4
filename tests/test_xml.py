"""Test XML conversion and profiling against known examples, generated documents and a reference DOM parser."""

import json
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

import pytest
from pyspark.sql.functions import col, lit, size

from ratoon.feeds import queries
from ratoon.functions.xml import xml_as_json, extract_xml_paths
from tests.support import run_duckdb_query, collect_rows, get_sample_dir

# The malformed documents are synthetic test data.
EXAMPLES = {
    "<a> x </a>": '{"a":"x"}',
    "<a/>": '{"a":{}}',
    "<a>\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}</a>": '{"a":{}}',
    '<a k="1">x</a>': '{"a":{"k":"1","_text":"x"}}',
    "<a><b>01</b><B/><b>2</b><b/></a>": '{"a":{"b":["01","2",{}],"B":{}}}',
    '<n:a xmlns:n="u" n:k="1"><n:b>x</n:b></n:a>': '{"a":{"k":"1","b":"x"}}',
    '<a xmlns:n="u" k="1" j="" n:k="2"/>': '{"a":{"k":"2","j":""}}',
    '<a b="1">x<b>02</b>z</a>': '{"a":{"b":["1","02"],"_text":"x"}}',
    "<a>x<_text>y</_text><b/></a>": '{"a":{"_text":"x","b":{}}}',
    "<a>oil <!-- note -->low<![CDATA[ <5% ]]></a>": '{"a":"oil low <5%"}',
    '<a>é"\\/&#9;\x7f🚜</a>': '{"a":"\\u00e9\\"\\\\/\\t\\u007f\\ud83d\\ude9c"}',
    '<?xml version="1.0" encoding="Shift_JIS"?><a>é</a>': '{"a":"\\u00e9"}',
    '<!DOCTYPE a [<!ENTITY e "inner">]><a>&e;</a>': '{"a":"inner"}',
    "<a><b></a>": None,
    "<n:a/>": None,
    "<a/><a/>": None,
    "": None,
    None: None,
}


def convert(spark, bodies, **options):
    df = spark.createDataFrame([(body,) for body in bodies], "body string").coalesce(1)
    return [row[0] for row in df.select(xml_as_json(col("body"), **options)).collect()]


def test_examples_convert_to_expected_json(spark):
    assert dict(zip(EXAMPLES, convert(spark, EXAMPLES), strict=True)) == EXAMPLES


def test_strict_mode_raises(spark):
    with pytest.raises(Exception, match="malformed XML"):
        convert(spark, ["<a/>", "<a>"], strict=True)


def test_rejects_external_entities_and_entity_expansion_attacks(spark, tmp_path):
    # The XXE and billion laughs payloads are synthetic test data.
    (tmp_path / "local.txt").write_text("contents")
    xxe_payload = f'<!DOCTYPE a [<!ENTITY e SYSTEM "{(tmp_path / "local.txt").as_uri()}">]><a>&e;</a>'
    entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(10)
    )
    assert convert(
        spark, [xxe_payload, f'<!DOCTYPE a [<!ENTITY e0 "ha">{entities}]><a>&e10;</a>']
    ) == [None, None]


def test_handles_deeply_nested_documents(spark):
    depth = 2500
    document = "<a>" * depth + "x" + "</a>" * depth
    assert convert(spark, [document]) == ['{"a":' * depth + '"x"' + "}" * depth]
    assert (
        spark.range(1).select(size(extract_xml_paths(lit(document)))).first()[0]
        == depth
    )


def random_element(rng, name, depth):
    """Return a random JSON value and the equivalent XML element."""
    text = rng.choice(["01", 'a "b"', "<é&>", "x\ny"])
    if depth == 0 or rng.random() < 0.3:
        return text, f"<{name}> {escape(text)}\n</{name}>"
    value = {key: text for key in rng.sample("pqr", rng.randrange(3))}
    attributes = "".join(f" {key}={quoteattr(text)}" for key in value)
    inner_xml = ""
    for child_name in rng.sample("abcd", rng.randrange(4)):
        siblings = [
            random_element(rng, child_name, depth - 1) for _ in range(rng.randint(1, 3))
        ]
        values, xml_fragments = zip(*siblings, strict=True)
        value[child_name] = list(values) if len(values) > 1 else values[0]
        inner_xml += "lost".join(xml_fragments)
    return value, f"<{name}{attributes}>{inner_xml}</{name}>"


@pytest.mark.parametrize(("indent", "separators"), [(None, (",", ":")), (2, None)])
def test_generated_documents_convert_to_expected_json(spark, indent, separators):
    rng = random.Random(5)
    values, bodies = zip(
        *(random_element(rng, "root", 4) for _ in range(200)), strict=True
    )
    expected = [
        json.dumps({"root": value}, indent=indent, separators=separators)
        for value in values
    ]
    assert convert(spark, bodies, indent=indent) == expected


@pytest.fixture(params=["untidy", "sf0.1"])
def folder(request, untidy):
    return untidy if request.param == "untidy" else get_sample_dir(request.param)


def documents(data_dir, condition):
    """Yield ``(request_id, feed, DOM tree)`` for each distinct well-formed XML response, oldest first."""
    sql = f"SELECT DISTINCT fetched_at, request_id, feed, body FROM api_exchanges WHERE {condition} ORDER BY ALL"
    for _, request_id, feed, body in run_duckdb_query(data_dir, sql).fetchall():
        with suppress(ExpatError):
            yield request_id, feed, minidom.parseString(body or "")


def get_leading_text(element):
    leading_nodes = takewhile(
        lambda node: not isinstance(node, minidom.Element), element.childNodes
    )
    return "".join(
        node.data for node in leading_nodes if isinstance(node, minidom.Text)
    ).strip()


def children(element, name=None):
    return [
        node
        for node in element.childNodes
        if isinstance(node, minidom.Element) and name in (None, node.localName)
    ]


def assert_matches_element(value, element):
    """Check a converted value against its DOM element, key by key."""
    attributes = [
        node
        for node in element.attributes.values()
        if not node.name.startswith("xmlns")
    ]
    names = list(
        dict.fromkeys(node.localName for node in attributes + children(element))
    )
    if not names:
        assert value == (get_leading_text(element) or {})
        return
    text = get_leading_text(element)
    assert list(value) == names + (["_text"] if text and "_text" not in names else [])
    if text:
        assert value.pop("_text") == text
    for name, field_values in value.items():
        field_values = (
            field_values
            if isinstance(field_values, list) and len(field_values) > 1
            else [field_values]
        )
        if attribute_values := [
            node.value for node in attributes if node.localName == name
        ]:
            assert field_values.pop(0) == attribute_values[-1]
        for child_value, child in zip(
            field_values, children(element, name), strict=True
        ):
            assert_matches_element(child_value, child)


def test_converted_response_bodies_match_dom(spark, folder):
    json_by_request_id = dict(queries.xml_to_json(spark, folder).collect())
    for request_id, _, document in documents(folder, "true"):
        ((name, value),) = json.loads(json_by_request_id.pop(request_id)).items()
        assert name == document.documentElement.localName
        assert_matches_element(value, document.documentElement)
    assert set(json_by_request_id.values()) == {None}


def test_ticket_records_match_log_replay(spark, folder):
    def parse_field(ticket, name, parser):
        with suppress(IndexError, ValueError):
            return parser(get_leading_text(children(ticket, name)[0]))

    latest, version_counts = {}, Counter()
    for request_id, _, document in documents(
        folder, "feed = 'weighbridge' AND status_code = 200"
    ):
        for ticket in document.getElementsByTagNameNS("*", "ticket"):
            if ticket.hasAttribute("no"):
                ticket_no = ticket.getAttribute("no")
                weighed_at = parse_field(ticket, "weighed", datetime.fromisoformat)
                latest[ticket_no] = (
                    parse_field(ticket, "cell", int),
                    weighed_at,
                    parse_field(ticket, "net", int),
                    request_id,
                )
                version_counts[ticket_no] += 1
    expected = Counter(
        (ticket_no, *fields, version_counts[ticket_no])
        for ticket_no, fields in latest.items()
    )
    assert collect_rows(queries.xml_ticket_records(spark, folder)) == expected


def test_path_profile_matches_dom_node_counts(spark, folder):
    def get_path(node):
        return (
            f"{get_path(node.parentNode)}/{node.localName}" if node.parentNode else ""
        )

    node_counts = Counter()
    for request_id, feed, document in documents(folder, "body_format = 'xml'"):
        for element in document.getElementsByTagName("*"):
            node_counts[feed, get_path(element), request_id, element.parentNode] += 1
            for attribute in element.attributes.values():
                if not attribute.name.startswith("xmlns"):
                    node_counts[
                        feed,
                        f"{get_path(element)}/@{attribute.localName}",
                        request_id,
                        element,
                    ] += 1
    expected = Counter()
    for feed, path in {key[:2] for key in node_counts}:
        path_counts = {
            key: count for key, count in node_counts.items() if key[:2] == (feed, path)
        }
        expected[
            feed,
            path,
            len({key[2] for key in path_counts}),
            sum(path_counts.values()),
            max(path_counts.values()),
        ] += 1
    assert collect_rows(queries.xml_path_profile(spark, folder)) == expected
