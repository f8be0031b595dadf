"""Write anomaly alert payloads to an outbox folder and optionally post them to a chat webhook."""

from datetime import date
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from bookmart.plans import alerts
from bookmart.scratch import materialize
from bookmart.sources.warehouse import Warehouse

POST_TIMEOUT_SECONDS = 10


def write_alert(
    warehouse: Warehouse,
    outbox: str,
    run_date: date,
    lookback_days: int = alerts.LOOKBACK_DAYS,
    lines_per_page: int | None = None,
) -> DataFrame:
    """Write the alert to the next numbered folder in the outbox, one payload per line.

    Returns a single message, or one message per page if `lines_per_page` is set.
    """
    anomalies = warehouse.read("anomalies_daily")
    if (
        lines_per_page
        and not alerts.recent_anomalies(anomalies, run_date, lookback_days).isEmpty()
    ):
        messages = alerts.alert_pages(
            anomalies, run_date, lines_per_page, lookback_days
        )
    else:
        messages = alerts.alert_message(anomalies, run_date, lookback_days)
    messages = materialize(messages)
    if "page" in messages.columns:
        messages = messages.orderBy("page")
    warehouse.files.create_edition(outbox, messages.select("payload").write.text)
    return messages


def post_payload(webhook_url: str, payload: str) -> None:
    """POST a JSON payload to an incoming chat webhook. Raises if the request is rejected."""
    request = Request(
        webhook_url, payload.encode(), {"Content-Type": "application/json"}
    )
    urlopen(request, timeout=POST_TIMEOUT_SECONDS).close()
