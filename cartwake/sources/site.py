"""Live and recorded clients for the shop's website. Both take a DataFrame of URLs and return one row per attempt."""

import random
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartwake.schemas import PAGE_RESPONSES

# Crawler retry policy: the maximum attempts per page and the HTTP statuses that are not retried.
MAX_ATTEMPTS = 3
HTTP_OK = 200
NON_RETRYABLE_STATUSES = (HTTP_OK, 403, 404)

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Site(Protocol):
    def responses(self, urls_df: DataFrame) -> DataFrame:
        """Return the request attempts for each distinct `url`, with the `schemas.PAGE_RESPONSES` schema."""


@dataclass(frozen=True)
class RecordedSite:
    """A client that replays a table of recorded responses without network access."""

    recording: DataFrame

    def responses(self, urls_df: DataFrame) -> DataFrame:
        return self.recording.join(urls_df, "url", "left_semi")


class _AllowlistRedirectHandler(urllib.request.HTTPRedirectHandler):
    def __init__(self, is_allowed: Callable[[str], bool]):
        self._allows = is_allowed

    def redirect_request(self, request, body, status, reason, headers, redirect_url):
        if not self._allows(redirect_url):
            return None
        return super().redirect_request(
            request, body, status, reason, headers, redirect_url
        )


@dataclass(frozen=True)
class LiveSite:
    """A rate-limited HTTP client that runs `concurrency` tasks, each sending one request at a time.

    URLs come from untrusted events, so requests are restricted to `domains` and their subdomains.
    `handlers` are added to the URL opener, for example to use a proxy. Durations are in seconds.
    """

    domains: Sequence[str]
    concurrency: int = 10
    pause: tuple[float, float] = (0.2, 0.5)
    timeout: float = 10.0
    back_off: float = 1.0
    handlers: Sequence[urllib.request.BaseHandler] = ()

    def responses(self, urls_df: DataFrame) -> DataFrame:
        """Fetch the URLs lazily. Every evaluation repeats the requests, so persist any derived results."""
        arrow_schema = to_arrow_schema(PAGE_RESPONSES)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self.tries(url)), arrow_schema
                    )

        return urls_df.repartition(self.concurrency, "url").mapInArrow(
            fetch_partition, PAGE_RESPONSES
        )

    def allows(self, url: str) -> bool:
        try:
            parts = urlsplit(url)
        except ValueError:
            return False
        is_allowed_domain = f".{parts.hostname}".endswith(
            tuple(f".{domain.lower()}" for domain in self.domains)
        )
        return (
            is_allowed_domain
            and parts.scheme in ("http", "https")
            and parts.username is None
        )

    def tries(self, url: str) -> Iterator[dict]:
        """Request a page and yield each attempt, stopping on a non-retryable status or after `MAX_ATTEMPTS`."""
        if not self.allows(url):
            yield {"url": url, "attempt": 1}
            return
        for attempt in range(1, MAX_ATTEMPTS + 1):
            time.sleep(
                random.uniform(*self.pause) + (self.back_off if attempt > 1 else 0)
            )
            status, html = self._get(url)
            yield {"url": url, "attempt": attempt, "status": status, "html": html}
            if status in NON_RETRYABLE_STATUSES:
                return

    def _get(self, url: str) -> tuple[int | None, str | None]:
        opener = urllib.request.build_opener(
            _AllowlistRedirectHandler(self.allows), *self.handlers
        )
        try:
            with opener.open(
                quote(url, safe=_URL_SAFE_CHARS), timeout=self.timeout
            ) as response:
                status = response.status
                body = response.read()
                charset = response.headers.get_content_charset()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None
        try:
            return status, body.decode(charset or "utf-8", "replace")
        except LookupError:
            return status, body.decode("utf-8", "replace")


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
