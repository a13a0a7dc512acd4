"""Tests for response capture and parsing. All hosts, bodies and malformed data are synthetic; no network is used."""

import io
import json
import time
from datetime import date, datetime
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.request import HTTPHandler

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ratoon.feeds import queries
from ratoon.feeds.capture import capture_raw_responses, capture_xml
from ratoon.feeds.weather import WeatherReadings
from ratoon.feeds.weighbridge import write_tickets
from ratoon.sources.http import HttpClient, Response, from_recording, over_network
from ratoon.sources.tables import ParquetFolder
from tests.support import expected_rows, make_records, collect_rows, write_tables


def make_response(request_id, body, **overrides):
    return {
        "request_id": request_id,
        "feed": "weather",
        "body_format": "json",
        "url": "http://feed.invalid/x",
        "method": "GET",
        "headers": None,
        "payload": None,
        "fetched_at": "2023-06-01",
        "status_code": 200,
        "body": body,
    } | overrides


@pytest.fixture
def log_of(spark, tmp_path):
    return lambda *exchanges: ParquetFolder(
        spark, write_tables(tmp_path / "data", api_exchanges=exchanges)
    )["api_exchanges"]


@pytest.fixture
def host_answers(monkeypatch):
    """Provide a helper that stubs urllib with raw response bytes and returns the list of recorded requests."""

    def stub_response(raw_response):
        sent_requests = []

        def fake_http_open(handler, request):
            sent_requests.append(request)
            response = HTTPResponse(
                SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
            )
            response.begin()
            response.msg = response.reason
            return response

        monkeypatch.setattr(HTTPHandler, "http_open", fake_http_open)
        return sent_requests

    return stub_response


@pytest.mark.parametrize("status", [200, 503])
def test_network_transport_sends_full_request_and_preserves_error_body(
    host_answers, status
):
    sent_requests = host_answers(
        b"HTTP/1.1 %d X\r\nContent-Type: text/html; charset=latin-1\r\n\r\n caf\xe9\r\n"
        % status
    )
    headers = [{"name": "X-Tag", "value": "a"}, None, {"name": "x-tag", "value": "b"}]
    response = over_network(
        make_response(1, None, method="PUT", payload="é", headers=headers), 7
    )
    assert response == (status, " café\r\n")
    (request,) = sent_requests
    assert (request.method, request.data, request.timeout) == ("PUT", "é".encode(), 7)
    assert request.get_header("X-tag") == "a, b"


def test_credentials_are_not_forwarded_on_redirect(host_answers):
    sent_requests = host_answers(
        b"HTTP/1.1 302 Found\r\nLocation: http://other.invalid/\r\n\r\n"
    )
    # The token is a dummy value.
    over_network(
        make_response(
            1, None, headers=[{"name": "Authorization", "value": "Bearer made-up"}]
        ),
        7,
    )
    assert [request.has_header("Authorization") for request in sent_requests[:2]] == [
        True,
        False,
    ]


def test_network_transport_times_out_at_deadline(host_answers, monkeypatch):
    host_answers(b"HTTP/1.1 200 OK\r\n\r\nslow")
    monkeypatch.setattr(time, "monotonic", iter(range(0, 1000, 8)).__next__)
    with pytest.raises(TimeoutError):
        over_network(make_response(1, None), 7)


def test_network_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="only http"):
        over_network(make_response(1, None, url="file:///etc/hostname"), 1)


def test_capture_sends_each_request_once_and_continues_on_errors(log_of, tmp_path):
    marker_dir = tmp_path / "receipts"
    marker_dir.mkdir()

    def echo_request(request, timeout):
        (marker_dir / f"{request['request_id']}-{time.time_ns()}").touch()
        if request["method"] == "GET":
            raise TimeoutError("too slow")
        return Response(
            418, f" {request['payload']} {request['headers'][0]['value']} {timeout}\n"
        )

    post_request = make_response(
        2, None, method="POST", payload="p", headers=[{"name": "Accept", "value": "h"}]
    )
    requests_df = log_of(make_response(1, None), post_request, post_request)
    captured_df = capture_raw_responses(
        requests_df, str(tmp_path), HttpClient(echo_request, timeout=3)
    )
    assert collect_rows(captured_df.drop("url")) == expected_rows(
        (1, None, None, "TimeoutError: too slow"), (2, 418, " p h 3\n", None)
    )
    assert captured_df.count() == len(list(marker_dir.iterdir())) == 2
    assert (
        capture_raw_responses(
            requests_df.where("request_id = 1"),
            str(tmp_path),
            HttpClient(from_recording),
        ).count()
        == 1
    )


def test_xml_capture_ignores_status_code_and_quarantines_invalid_bodies(
    log_of, tmp_path
):
    requests_df = log_of(
        make_response(1, '<a b="1"/>', status_code=500),
        make_response(2, "<a>"),
        make_response(3, None, status_code=None),
    )
    clean_df, quarantine_df = capture_xml(
        requests_df, str(tmp_path), HttpClient(from_recording)
    )
    assert collect_rows(clean_df.drop("url")) == expected_rows(
        (1, 500, '{\n  "a": {\n    "b": "1"\n  }\n}')
    )
    assert collect_rows(quarantine_df, "request_id", "body", "reason") == expected_rows(
        (2, "<a>", "malformed_xml"), (3, None, "no_body")
    )


def test_captured_and_stored_xml_convert_to_same_json(spark, untidy):
    stored_json = dict(queries.xml_to_json(spark, untidy).collect())
    captured_rows = queries.http_capture_xml(spark, untidy).collect()
    assert any(row.json_field for row in captured_rows) and len(
        {row.request_id for row in captured_rows}
    ) == len(captured_rows)
    for row in captured_rows:
        assert row.json_field == (
            stored_json[row.request_id]
            and json.dumps(json.loads(stored_json[row.request_id]), indent=2)
        )


def test_keeps_latest_reading_regardless_of_load_order(spark, log_of, tmp_path):
    def make_reading(day, **measurements):
        return {"station": "S", "day": f"2023-02-{day}", **measurements}

    invalid_readings = [
        7,
        None,
        json.dumps(make_reading("09")),
        {"day": "2023-02-01", "station": 5},
        make_reading("30"),
    ]
    exchanges_df = log_of(
        make_response(
            9,
            json.dumps(
                [
                    make_reading("01", rain_mm=1, temp_c=20),
                    make_reading("02", rain_mm=2),
                    *invalid_readings,
                ]
            ),
        ),
        make_response(
            2,
            json.dumps(
                [
                    make_reading("01", rain_mm=3),
                    make_reading("01", rain_mm="4", temp_c=21),
                ]
            ),
            fetched_at="2023-06-02",
        ),
        make_response(3, json.dumps([make_reading("03")])[:-1]),
        make_response(4, json.dumps([make_reading("04")]), status_code=500),
        make_response(5, "[]"),
        make_response(
            6, '[{"station":"S","day":"2023-02-06","rain_mm":1,"rain_mm":6}]'
        ),
    )
    readings = WeatherReadings(spark, str(tmp_path))
    for batch_df in (
        exchanges_df.where(col("request_id") < 9),
        exchanges_df.where(col("request_id") > 2),
    ):
        readings.load(batch_df)
    assert collect_rows(readings.read().drop("station")) == expected_rows(
        (date(2023, 2, 1), None, 21, 2),
        (date(2023, 2, 2), 2, None, 9),
        (date(2023, 2, 6), 6, None, 6),
    )
    assert collect_rows(
        readings.quarantine(), "request_id", "place", "reason"
    ) == expected_rows(
        *((9, position, "not_an_object") for position in (2, 3, 4)),
        (9, 5, "no_station"),
        (9, 6, "no_real_day"),
        (3, None, "not_a_json_array"),
    )


def ticket(ticket_number, net_kg, cell="007"):
    fields = f"<w:cell>{cell}</w:cell><weighed> 2023-05-01T08:00:00\n</weighed><net>{net_kg}</net><net>1</net>"
    return f'<w:ticket no="{ticket_number}">{fields}</w:ticket>'


def make_weighbridge_response(request_id, *tickets, **overrides):
    return make_response(
        request_id,
        f'<all xmlns:w="urn:w">{"".join(tickets)}</all>',
        feed="weighbridge",
        **overrides,
    )


def test_keeps_latest_version_of_each_ticket(log_of, tmp_path):
    corrected_response = make_weighbridge_response(
        1, ticket("A", 20), ticket("A", "030"), fetched_at="2023-06-02"
    )
    exchanges_df = log_of(
        make_weighbridge_response(
            9,
            ticket("A", 10),
            ticket("a", "n/a", cell=""),
            "<ticket/>",
            '<Ticket no="X"/>',
        ),
        corrected_response,
        corrected_response,
        make_weighbridge_response(2),
        make_weighbridge_response(3, "<cut"),
        make_weighbridge_response(4, ticket("B", 5), status_code=500),
    )
    tickets_df, quarantine_df = write_tickets(exchanges_df, str(tmp_path))
    weighed_at = datetime(2023, 5, 1, 8)
    assert collect_rows(tickets_df) == expected_rows(
        ("A", 7, weighed_at, 30, 1, 3), ("a", None, weighed_at, None, 9, 1)
    )
    assert collect_rows(quarantine_df, "request_id", "reason") == expected_rows(
        (9, "no_ticket_number"), (3, "malformed_xml")
    )


def test_cane_yield_is_tonnes_per_harvested_hectare(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        api_exchanges=[
            make_weighbridge_response(
                1,
                ticket("A", 1),
                ticket("A", 150_000),
                ticket("B", 50_500),
                ticket("C", 9, "8"),
            )
        ],
        locations=make_records(
            "id kind parent_id description",
            (1, "layer", None, "Hill"),
            (2, "layer", 1),
            (3, "layer", 2),
            (7, "cell_agr", 3),
        ),
        work_orders=make_records(
            "id type_work_order_id", (1, queries.HARVEST_TYPE_ID), (2, 3)
        ),
        work_order_entries=make_records(
            "id work_order_id execution_date",
            (1, 1, "2023-05-31"),
            (2, 2, "2023-05-02"),
        ),
        cell_entries=make_records(
            "id work_order_entry_id cell_agr_id total_area", (1, 1, 7, 3), (2, 2, 7, 50)
        ),
    )
    may = date(2023, 5, 1)
    assert collect_rows(queries.cane_yield(spark, data_dir)) == expected_rows(
        (1, "Hill", may, 2, 200.5, 3, 66.83), (None, None, may, 1, 0.009, 0, None)
    )


def test_form_payloads_are_url_encoded_and_sent_in_small_partitions(spark):
    requests_df = spark.range(100).selectExpr(
        "id AS request_id",
        "'https://host.example' AS url",
        "if(id = 0, array(named_struct('name', 'CONTENT-type', 'value', 'text/plain')), NULL) AS headers",
        "map('a b', array('é&*', NULL, '', '~'), 'none', NULL) AS payload",
    )
    client = HttpClient(
        lambda request, _: Response(200, request["payload"]),
        requests_per_task=10,
        keep_sent=True,
    )
    responses_df = client.send(requests_df).withColumn("task", spark_partition_id())
    expected_body = "a+b=%C3%A9%26%2A&a+b=&a+b=~"
    assert collect_rows(responses_df, "body", "content_type") == {
        (expected_body, "text/plain"): 1,
        (expected_body, "application/x-www-form-urlencoded"): 99,
    }
    assert max(collect_rows(responses_df, "task").values()) < 25


def test_batching_limits_concurrency_and_sends_each_request_once(log_of):
    def respond_with_timing(request, timeout):
        start = time.time()
        time.sleep(0.1)
        return Response(200, json.dumps([start, time.time()]))

    client = HttpClient(
        respond_with_timing,
        requests_per_task=2,
        connections_per_task=1,
        tasks_at_once=2,
    )
    requests_df = log_of(*(make_response(i % 12, None) for i in range(16)))
    responses_df = client.send(requests_df)
    assert collect_rows(responses_df, "request_id") == expected_rows(
        *((request_id,) for request_id in range(12))
    )
    assert collect_rows(responses_df, "body") == collect_rows(responses_df, "body")
    intervals = [json.loads(row.body) for row in responses_df.collect()]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )
    assert client.send(requests_df.where("false")).isEmpty()
