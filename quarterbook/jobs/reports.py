"""Jobs that publish reports for downstream consumers."""

from pyspark.sql import DataFrame

from quarterbook.jobs import JobResult, publishing
from quarterbook.plans import serving
from quarterbook.sinks.tables import write_table


def publish_table(df: DataFrame, output_dir: str) -> JobResult:
    """Publish any report as the Parquet folder ``table``."""
    with publishing(df.sparkSession, output_dir) as path:
        return JobResult(path, write_table(df, f"{path}/table"), {})


def publish_pages(
    requests: DataFrame, operators: DataFrame, output_dir: str
) -> JobResult:
    """Serve the list requests and publish the valid responses as JSON Lines in ``responses``."""
    with publishing(requests.sparkSession, output_dir) as path:
        responses = write_table(
            serving.serve_list_requests(requests, operators), f"{path}/table"
        )
        serving.build_page_payloads(responses).write.json(
            f"{path}/responses", ignoreNullFields=False
        )
        return JobResult(path, responses, {})
