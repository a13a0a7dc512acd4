"""Send requests and store each response as one envelope row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ratoon.functions.text import first_matching_name
from ratoon.functions.xml import xml_as_json
from ratoon.lake.envelope import JSON_FIELD
from ratoon.lake.quarantine import QuarantineSplit, write_with_quarantine
from ratoon.sources.http import HttpClient
from ratoon.storage import StoragePath
from ratoon.workspace import materialize, save_result


def capture_raw_responses(
    requests: DataFrame, output: str, client: HttpClient
) -> DataFrame:
    """Write each raw response body to ``output/responses`` as ``json_field``, regardless of status or content.

    The returned DataFrame reads from the written table, so actions on it do not resend requests. A rerun overwrites
    the table, but only after all requests have been sent.
    """
    responses = _fetch_responses(requests, client, f"{output}/responses")
    return save_result(
        responses.withColumnRenamed("body", JSON_FIELD), output, "responses"
    )


def capture_xml(
    requests: DataFrame, output: str, client: HttpClient
) -> QuarantineSplit:
    """Write each XML body to ``output/converted`` as indented JSON, and quarantine all other bodies unchanged."""
    responses = _fetch_responses(requests, client, f"{output}/converted")
    converted = responses.withColumn(JSON_FIELD, xml_as_json(col("body"), indent=2))
    conversion_failed = col(JSON_FIELD).isNull()
    validated = converted.withColumns(
        {
            "reason": rejection_reason(conversion_failed),
            "body": when(conversion_failed, col("body")),
        }
    )
    clean, quarantine = write_with_quarantine(validated, output, "converted")
    return QuarantineSplit(clean.drop("body", "error"), quarantine.drop(JSON_FIELD))


def rejection_reason(is_malformed: Column) -> Column:
    """Return the reason for rejecting a response, or null if it is valid."""
    return first_matching_name(
        {"no_body": col("body").isNull(), "malformed_xml": is_malformed}
    )


def _fetch_responses(
    requests: DataFrame, client: HttpClient, target_path: str
) -> DataFrame:
    """Fetch responses, materializing them if ``target_path`` exists so a failed fetch leaves its data intact."""
    responses = client.send(requests)
    return (
        materialize(responses, "responses")
        if StoragePath(requests.sparkSession, target_path).exists()
        else responses
    )
