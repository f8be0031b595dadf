"""Call the weather archive API from the executors and save the responses for loading.

Failed requests are also recorded and do not affect other requests. The load job later reports
each failure with its city.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, xxhash64

from bookmart.functions.times import timestamp_literal
from bookmart.sources.files import FileSystem
from bookmart.sources.weather import write_responses

TIMEOUT_SECONDS = 30
MAX_CONNECTIONS = 4

# Maps each API query parameter to the request column that supplies its value.
_QUERY_PARAMS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "start_date": "start_date",
    "end_date": "end_date",
    "daily": "daily",
    "timezone": "time_zone",
}


def fetch_weather(
    requests: DataFrame,
    url: str,
    folder: str,
    now: datetime,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Send the `plans.weather.archive_requests` requests and write the responses to a new folder.

    At most `connections` requests run concurrently, regardless of cluster size.
    """
    query = " || '&' || ".join(
        f"'{p}=' || url_encode(string({c}))" for p, c in _QUERY_PARAMS.items()
    )
    urls_df = requests.select("city", concat(lit(f"{url}?"), expr(query)).alias("url"))

    def http_get(request_url: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(request_url, timeout=TIMEOUT_SECONDS) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_batches(batches: Iterator) -> Iterator:
        for batch in batches:
            statuses, bodies = zip(*map(http_get, batch["url"]))
            yield batch.assign(http_status=statuses, body=bodies)

    schema = "city string, url string, http_status int, body string"
    responses = (
        urls_df.repartition(connections)
        .mapInPandas(fetch_batches, schema)
        .withColumn("fetched_at", timestamp_literal(now))
        .withColumn("response_id", xxhash64("city", "url", "fetched_at"))
        .drop("url")
    )
    FileSystem(requests.sparkSession).create(
        folder, partial(write_responses, responses)
    )
