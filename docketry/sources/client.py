"""HTTP client used by download tasks to query the feed."""

import gzip
import json
import logging
import os
import re
import time
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import Request, getproxies, urlopen

from docketry.sources.protocol import (
    ID_FIELD,
    LONG_PATTERN,
    HTTP_OK,
    BACKOFF_SECONDS,
    RETRYABLE_STATUSES,
    TIMEOUT_SECONDS,
    TOKEN_HEADER,
)

logger = logging.getLogger(__name__)

TOKEN_ENV_VAR = "DOCKETRY_APP_TOKEN"
ACCEPT_ENCODING_HEADER = {"Accept-Encoding": "gzip"}
TRANSPORT_ERRORS = (OSError, HTTPException, EOFError, zlib.error)

Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]


class FeedError(RuntimeError):
    """Raised when a feed request required by the download fails."""


class Attempt(NamedTuple):
    """The result of a single request attempt. `records` is None if the attempt failed."""

    requested_at: datetime
    elapsed_ms: int
    http_status: int | None
    body: str | None
    records: list[dict] | None


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET and return (status, body), or (None, None) if no complete response is received."""
    request = Request(url, headers=ACCEPT_ENCODING_HEADER)
    for name, value in headers.items():
        # Don't forward headers on redirects, which could leak the token to another host.
        request.add_unredirected_header(name, value)
    try:
        with _open_url(request, timeout) as response:
            return response.status, _text(response)
    except TRANSPORT_ERRORS:
        return None, None


class KeepAliveTransport:
    """A transport that reuses connections within a task. Proxies and redirects use `http_get`."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], HTTPConnection] = {}

    def __reduce__(self) -> tuple:
        return type(self), ()

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> tuple[int | None, str | None]:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme in getproxies():
            return http_get(url, headers, timeout)
        if (scheme, host) not in self._connections:
            connection_cls = HTTPSConnection if scheme == "https" else HTTPConnection
            self._connections[scheme, host] = connection_cls(host, timeout=timeout)
        connection = self._connections[scheme, host]
        try:
            connection.request(
                "GET", f"{path}?{query}", headers={**ACCEPT_ENCODING_HEADER, **headers}
            )
            response = connection.getresponse()
            result = response.status, _text(response)
        except TRANSPORT_ERRORS:
            connection.close()
            return None, None
        return (
            http_get(url, headers, timeout) if response.status // 100 == 3 else result
        )


@dataclass(frozen=True)
class FeedClient:
    """A client for the feed API that retries transient failures with backoff.

    The token is optional. If omitted, each executor reads `TOKEN_ENV_VAR` from its own
    environment, which keeps the secret out of serialised Spark tasks.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = TIMEOUT_SECONDS
    transport: Transport = field(default_factory=KeepAliveTransport)
    sleep: Callable[[float], None] = time.sleep

    def count(self, resource_id: str) -> int:
        """Return a resource's record count, as reported by the feed."""
        last_attempt = self._request(resource_id, {"$select": "count(*)"})[-1]
        values = [*last_attempt.records[0].values()] if last_attempt.records else []
        if len(values) != 1 or parse_long(values[0]) is None:
            raise FeedError(
                f"Cannot count {resource_id}: status {last_attempt.http_status}, {last_attempt.body!r}"
            )
        return parse_long(values[0])

    def page(
        self, resource_id: str, offset: int, limit: int, fields: Sequence[str] = ()
    ) -> list[Attempt]:
        """Fetch one page ordered by ID and return all attempts. Empty `fields` selects all."""
        query = {"$limit": limit, "$offset": offset, "$order": ID_FIELD}
        return self._request(
            resource_id, query | ({"$select": ",".join(fields)} if fields else {})
        )

    def page_after(self, resource_id: str, after_id: int, limit: int) -> list[Attempt]:
        """Fetch the page after `after_id`, including record IDs, and return all attempts."""
        keyset_query = {
            "$select": f"{ID_FIELD},*",
            "$where": f"{ID_FIELD} > {after_id}",
        }
        return self._request(
            resource_id, keyset_query | {"$limit": limit, "$order": ID_FIELD}
        )

    def _request(self, resource_id: str, query: Mapping[str, object]) -> list[Attempt]:
        url = f"{self.base_url.rstrip('/')}/{quote(resource_id, safe='')}.json?{urlencode(query)}"
        attempts = []
        for delay in BACKOFF_SECONDS:
            if delay:
                status = attempts[-1].http_status
                logger.warning(
                    "Retrying in %d s after status %s from %s", delay, status, url
                )
                self.sleep(delay)
            attempts.append(self._attempt(url))
            if not _is_retryable(attempts[-1]):
                break
        return attempts

    def _attempt(self, url: str) -> Attempt:
        token = self.token or os.environ.get(TOKEN_ENV_VAR)
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        status, body = self.transport(
            url, {TOKEN_HEADER: token} if token else {}, self.timeout
        )
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        records = _parse_records(body) if status == HTTP_OK and body else None
        return Attempt(requested_at, elapsed_ms, status, body, records)


def parse_long(value: object) -> int | None:
    """Parse a count or ID from a number or numeric string. Return None if it is invalid."""
    return int(value) if re.fullmatch(LONG_PATTERN, str(value)) else None


def _text(response: HTTPResponse | HTTPError) -> str:
    content = response.read()
    if response.headers.get("Content-Encoding") == "gzip":
        content = gzip.decompress(content)
    return content.decode("utf-8", errors="replace")


def _open_url(request: Request, timeout: float) -> HTTPResponse | HTTPError:
    """Send the request and return the response without raising on HTTP error statuses."""
    try:
        return urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        return error_response


def _is_retryable(attempt: Attempt) -> bool:
    return attempt.records is None and attempt.http_status in (
        None,
        HTTP_OK,
        *RETRYABLE_STATUSES,
    )


def _parse_records(body: str) -> list[dict] | None:
    """Parse a response body into records, or return None if it is malformed.

    `parse_constant=int` rejects NaN and Infinity, which are not valid JSON.
    """
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    records = payload if isinstance(payload, list) else [payload]
    return records if all(isinstance(record, dict) for record in records) else None
