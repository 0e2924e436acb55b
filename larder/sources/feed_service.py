"""Fetch multiple feeds and days from the out-of-stock service in a single Spark job."""

import json
import logging
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from urllib import request
from urllib.error import HTTPError

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.calendar import day_array
from larder.sources import feed
from larder.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (method, url, headers, payload, timeout in seconds) -> response body
Transport = Callable[[str, str, Mapping[str, str], str, float], str]

_RESPONSE_COLUMNS = ["feed_id", "ds", "fetched_at", "body", "error"]
_RESPONSE_SCHEMA = (
    "feed_id bigint, ds date, fetched_at timestamp_ntz, body string, error string"
)
_RESPONSES_PER_BATCH = 256
_REQUEST_FAILURE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
)


def send_over_http(
    method: str, url: str, headers: Mapping[str, str], payload: str, timeout: float
) -> str:
    """Send an HTTP request and return the response body, which may be the service's "no data" message.

    Raise HTTPError only for statuses unrelated to the data: auth failures, timeouts, throttling and server errors.
    """
    try:
        response = request.urlopen(
            request.Request(url, payload.encode(), dict(headers), method=method),
            timeout=timeout,
        )
    except HTTPError as exc:
        if (
            exc.code in _REQUEST_FAILURE_STATUSES
            or exc.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            exc.close()
            raise
        response = exc
    with response:
        return response.read().decode()


@dataclass(frozen=True)
class FeedService:
    """Client for the out-of-stock service. In `data_url`, `{feed_id}` is a placeholder for the requested feed.

    Access tokens expire, so each is reused for at most `token_seconds`.
    """

    login_url: str
    data_url: str
    username: str
    password: str = field(repr=False)
    timeout_seconds: float = 10
    token_seconds: float = 60
    transport: Transport = send_over_http

    def log_in(self) -> str:
        """Authenticate and return an access token."""
        body = self._send(
            "POST",
            self.login_url,
            {"username": self.username, "password": self.password},
        )
        try:
            return json.loads(body)["access_token"]
        except (ValueError, KeyError, TypeError):
            raise PermissionError(
                f"{self.login_url} gave {self.username!r} no access token"
            ) from None

    def tokens(self) -> Iterator[str]:
        """Yield an access token for each request, logging in again once `token_seconds` have elapsed."""
        while True:
            refresh_at = time.monotonic() + self.token_seconds
            token = self.log_in()
            yield token
            while time.monotonic() < refresh_at:
                yield token

    def fetch(self, token: str, feed_id: int, day: date) -> str:
        """Fetch the raw response body for one feed and day."""
        url = self.data_url.replace("{feed_id}", str(feed_id))
        return self._send(
            "GET", url, {"date": day.isoformat()}, Authorization=f"JWT {token}"
        )

    def _send(
        self, method: str, url: str, payload: Mapping[str, str], **headers: str
    ) -> str:
        headers = {"Content-Type": "application/json", **headers}
        return self.transport(
            method, url, headers, json.dumps(payload), self.timeout_seconds
        )


def build_requests(feeds: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one (feed_id, ds) request for each combination of feed and day."""
    return feeds.select("feed_id", F.explode(day_array(days)).alias("ds"))


def pull(requests: DataFrame, service: FeedService, connections: int = 8) -> DataFrame:
    """Fetch each distinct (feed_id, ds) once and return the responses with `status` and `error` columns.

    At most `connections` requests run concurrently, and each task logs in separately. A failed
    login fails the job; a failed request only produces a response with status 'failed' and a null body.
    The result is materialized, so later actions on it never resend the requests.
    """

    def fetch_response(token: str, feed_id: int, day: date) -> tuple:
        body = error = None
        try:
            body = service.fetch(token, feed_id, day)
        except (OSError, HTTPException, UnicodeError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        return feed_id, day, datetime.now(UTC).replace(tzinfo=None), body, error

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = service.tokens()
        for batch in batches:
            for chunk in batched(
                zip(batch["feed_id"], batch["ds"], strict=True), _RESPONSES_PER_BATCH
            ):
                yield pd.DataFrame(
                    [fetch_response(next(tokens), *key) for key in chunk],
                    columns=_RESPONSE_COLUMNS,
                )

    fetched = (
        requests.select("feed_id", "ds")
        .distinct()
        .repartitionByRange(connections, "feed_id", "ds")
        .sortWithinPartitions("feed_id", "ds")
        .mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    )
    status = feed.response_status(F.col("body"))
    response_id = F.xxhash64("feed_id", "ds", "fetched_at")
    error_metrics = Observation()
    fetched = fetched.observe(
        error_metrics, F.count("error").alias("count"), F.min("error").alias("example")
    )
    responses = materialize(
        fetched.select(
            response_id.alias("response_id"), *_RESPONSE_COLUMNS, status.alias("status")
        )
    )
    if error_metrics.get["count"]:
        logger.warning(
            "%(count)d requests to the stock service failed, as with %(example)s",
            error_metrics.get,
        )
    return responses
