"""Send a DataFrame of HTTP requests from the executors."""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratoon.workspace import generate_temp_path

RESPONSE_SCHEMA = (
    "request_id bigint, url string, status_code int, body string, error string"
)
SENT_REQUEST_SCHEMA = "sent_body string, content_type string"

FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"

# Keep the output Arrow batches small, since a single response body can be large.
RESPONSES_PER_BATCH = 256

# These headers are not forwarded on redirects.
CREDENTIAL_HEADERS = ("authorization", "cookie")


class Response(NamedTuple):
    status_code: int | None
    body: str | None


# Takes a request row and a timeout in seconds.
Transport = Callable[[Mapping[str, Any], float], Response]


def over_network(request: Mapping[str, Any], timeout: float) -> Response:
    """Send the request over the network. HTTP error statuses are returned as responses rather than raised."""
    deadline = time.monotonic() + timeout
    try:
        response = urlopen(_build_request(request), timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        # The socket timeout applies per read, so a slowly streamed response also needs an overall deadline.
        while chunk := response.read1(1 << 16):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete answer within {timeout} s")
        return Response(
            response.status, _decode(body, response.headers.get_content_charset())
        )


def from_recording(request: Mapping[str, Any], timeout: float) -> Response:
    """Replay the ``status_code`` and ``body`` recorded in the request row, without a network call."""
    return Response(request["status_code"], request["body"])


def _with_text_payload(request: Mapping[str, Any]) -> Mapping[str, Any]:
    """Return the request with a struct or map payload form-encoded. Lists become repeated keys; nulls are omitted."""
    payload = request.get("payload")
    if payload is None or isinstance(payload, str):
        return request
    fields = payload.items() if isinstance(payload, Mapping) else payload
    pairs = [
        (name, item)
        for name, value in fields
        for item in (value if isinstance(value, list) else [value])
    ]
    headers = request["headers"] or []
    if _content_type(request) is None:
        headers = [*headers, {"name": "Content-Type", "value": FORM_CONTENT_TYPE}]
    return {
        **request,
        "headers": headers,
        "payload": urlencode([pair for pair in pairs if pair[1] is not None]),
    }


def _normalize_headers(request: Mapping[str, Any]) -> dict[str, str]:
    """Return the headers keyed by lowercase name, joining the values of repeated headers with commas."""
    headers = defaultdict(list)
    for header in request["headers"] or []:
        if header and header["name"] and header["value"] is not None:
            headers[header["name"].lower()].append(header["value"])
    return {name: ", ".join(values) for name, values in headers.items()}


def _content_type(request: Mapping[str, Any]) -> str | None:
    return _normalize_headers(request).get("content-type")


def _build_request(request: Mapping[str, Any]) -> Request:
    if urlsplit(request["url"]).scheme not in ("http", "https"):
        raise ValueError("only http and https addresses are fetched")
    payload = request["payload"]
    http_request = Request(
        request["url"],
        None if payload is None else payload.encode(),
        method=request["method"],
    )
    # Response bodies are stored as text, so request them uncompressed.
    for name, value in (
        _normalize_headers(request) | {"accept-encoding": "identity"}
    ).items():
        add_header = (
            http_request.add_unredirected_header
            if name in CREDENTIAL_HEADERS
            else http_request.add_header
        )
        add_header(name, value)
    return http_request


def _decode(body: bytearray, charset: str | None) -> str:
    try:
        return body.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """Distributed HTTP client. Each running task has at most ``connections_per_task`` requests in flight.

    A task sends about ``requests_per_task`` requests, which bounds how many are resent if it fails. With
    ``keep_sent``, responses also include the request body and content type.

    ``tasks_at_once`` limits concurrency so that a large cluster does not overload the server: requests are sent in
    waves of at most that many tasks, and each wave's responses are written before the next starts.
    """

    transport: Transport = over_network
    timeout: float = 30.0
    requests_per_task: int = 500
    connections_per_task: int = 4
    keep_sent: bool = False
    tasks_at_once: int | None = None

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per distinct ``request_id``.

        Input rows also need ``method``, ``url``, ``headers`` and ``payload``. A payload is a string, or a struct or
        map of form fields.

        A request that gets no response keeps its row, with the cause in ``error``. Requests are sent each time the
        result is evaluated, and again on task retries, so write it to storage before using it. The exception is
        when ``tasks_at_once`` is set: this call then sends the requests eagerly and materializes the responses.
        """
        # Requests are small but slow, so derive the partition count from the row count rather than the data size.
        num_tasks = max(1, math.ceil(requests_df.count() / self.requests_per_task))
        if self.tasks_at_once is None:
            return self._in_tasks(requests_df, num_tasks)
        num_waves = math.ceil(num_tasks / self.tasks_at_once)
        return self._in_waves(requests_df, num_waves, math.ceil(num_tasks / num_waves))

    def _in_waves(
        self, requests_df: DataFrame, num_waves: int, tasks_per_wave: int
    ) -> DataFrame:
        spark = requests_df.sparkSession
        temp_dir = generate_temp_path(requests_df.sparkSession, "request_waves")
        bucketed_df = requests_df.withColumn(
            "wave", pmod(xxhash64("request_id"), lit(num_waves))
        )
        bucketed_df.repartition("wave").write.partitionBy("wave").parquet(
            f"{temp_dir}/requests"
        )
        staged_df = spark.read.schema(bucketed_df.schema).parquet(
            f"{temp_dir}/requests"
        )
        for wave in range(num_waves):
            responses_df = self._in_tasks(
                staged_df.where(col("wave") == wave).drop("wave"), tasks_per_wave
            )
            responses_df.write.parquet(f"{temp_dir}/responses", mode="append")
        return spark.read.schema(responses_df.schema).parquet(f"{temp_dir}/responses")

    def _in_tasks(self, df: DataFrame, num_tasks: int) -> DataFrame:
        schema = StructType.fromDDL(
            f"{RESPONSE_SCHEMA}, {SENT_REQUEST_SCHEMA}"
            if self.keep_sent
            else RESPONSE_SCHEMA
        )
        arrow_schema = to_arrow_schema(schema)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.connections_per_task) as pool:
                for batch in batches:
                    for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                        rows = batch.slice(offset, RESPONSES_PER_BATCH).to_pylist()
                        yield pa.RecordBatch.from_pylist(
                            list(pool.map(self._exchange, rows)), arrow_schema
                        )

        return (
            df.repartition(num_tasks, "request_id")
            .dropDuplicates(["request_id"])
            .mapInArrow(send_partition, schema)
        )

    def _exchange(self, request: Mapping[str, Any]) -> dict[str, Any]:
        request = _with_text_payload(request)
        sent = (
            {"sent_body": request["payload"], "content_type": _content_type(request)}
            if self.keep_sent
            else {}
        )
        try:
            result = self.transport(request, self.timeout)._asdict()
        except (OSError, HTTPException, ValueError) as error:
            result = {"error": f"{type(error).__name__}: {error}"}
        return {
            "request_id": request["request_id"],
            "url": request["url"],
            **result,
            **sent,
        }
