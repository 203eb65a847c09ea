"""Fetch the files in a manifest from live HTTP hosts or a table of recorded responses.

Both implementations return one metadata row per URL, with the columns ``available``, ``error``,
``is_web_page``, ``size_bytes`` and ``sha256``. Payloads are stored separately, so that selecting
the files to land does not shuffle their content.
"""

import hashlib
import http.client
import ssl
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, octet_length, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.text import is_web_page
from epilake.operators.joins import join_shared_payloads
from epilake.operators.partitioning import repartition_if_small
from epilake.session import get_task_slots
from epilake.sources.scratch import materialize
from epilake.sources.task_files import TaskFolder, iter_chunks

HTTP_OK = 200

_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}
_WHITE_SPACE = bytes(range(0x21))
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_DOWNLOAD_SCHEMA = schemas.schema(
    url=schemas.TEXT,
    error=schemas.TEXT,
    available=schemas.BOOLEAN,
    is_web_page=schemas.BOOLEAN,
    size_bytes=schemas.LONG,
    sha256=schemas.TEXT,
)


@dataclass(frozen=True)
class RecordedHosts:
    """Replays responses from a table with one ``http_status`` and ``body`` per ``url``."""

    responses: DataFrame

    def answer(self, urls_df: DataFrame, download_folder: TaskFolder) -> DataFrame:
        """Return metadata for all recorded responses. URLs without a response have no row."""
        is_available = (col("http_status") == HTTP_OK) & col("body").isNotNull()
        metadata_columns = alias_columns(
            available=is_available,
            error=when(
                ~is_available, format_string("HTTP %d without a file", "http_status")
            ),
            is_web_page=is_web_page("body"),
            size_bytes=octet_length("body").cast("bigint"),
            sha256=sha2("body", 256),
        )
        return self.responses.select("url", *metadata_columns)

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Add a ``content`` column with the response body for each ``url``."""
        content = col("body").cast("binary").alias("content")
        successful_df = self.responses.where(col("http_status") == HTTP_OK)
        payloads_df = repartition_if_small(successful_df, "url").select("url", content)
        return join_shared_payloads(payloads_df, files_df, "url", "sink_file_name")


class _HttpsOnlyRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Rejects redirects that downgrade from HTTPS, which would bypass certificate verification."""

    def redirect_request(self, request, body, status, message, headers, target):
        if request.type == "https" and urlsplit(target).scheme != "https":
            return None
        return super().redirect_request(request, body, status, message, headers, target)


def secure_opener() -> urllib.request.OpenerDirector:
    """Build an unauthenticated opener that verifies certificates and supports only HTTP and HTTPS.

    The default opener also handles ``file:`` URLs, which would let a manifest read executor disks.
    """
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler(),
        urllib.request.HTTPHandler(),
        urllib.request.HTTPSHandler(context=ssl.create_default_context()),
        _HttpsOnlyRedirectHandler(),
        urllib.request.HTTPDefaultErrorHandler(),
        urllib.request.HTTPErrorProcessor(),
        urllib.request.UnknownHandler(),
    ):
        opener.add_handler(handler)
    return opener


def encode_url(url: str) -> str:
    """Percent-encode unsafe characters in a URL, such as spaces and non-ASCII characters."""
    return quote(url, _URL_PUNCTUATION)


def get_download_name(url: str) -> str:
    """Return the file name of a URL's payload in the download folder."""
    return hashlib.sha256(url.encode()).hexdigest()


@dataclass(frozen=True)
class HttpHosts:
    """Downloads files on the executors, streaming them to storage regardless of size."""

    timeout_seconds: float = 60
    attempts: int = 3
    first_pause_seconds: float = 1
    connections_per_task: int = 4
    make_opener: Callable[[], urllib.request.OpenerDirector] = secure_opener

    def answer(self, urls_df: DataFrame, download_folder: TaskFolder) -> DataFrame:
        """Download each distinct ``url`` once, reporting failures in the ``error`` column.

        Responses can change between requests, so the results are materialized before use.
        """
        distinct_df = _repartition_by_task_slots(
            urls_df.select("url").dropna().distinct()
        )
        results_df = distinct_df.mapInArrow(
            partial(self._download_all, download_folder), _DOWNLOAD_SCHEMA
        )
        return materialize(results_df, "answers")

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Add a null ``content`` column to indicate that the payload is in the download folder."""
        return _repartition_by_task_slots(files_df).withColumn(
            "content", lit(None).cast("binary")
        )

    def _download_all(
        self, download_folder: TaskFolder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        download = partial(self._download, self.make_opener(), download_folder)
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            for batch in batches:
                results = list(pool.map(download, batch["url"].to_pylist()))
                yield pa.RecordBatch.from_pylist(
                    results, to_arrow_schema(_DOWNLOAD_SCHEMA)
                )

    def _download(self, opener, download_folder: TaskFolder, url: str) -> dict:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            inspector = _PayloadInspector()
            try:
                download_folder.write(
                    get_download_name(url),
                    inspector.measure(self._receive(opener, url)),
                )
                return {"url": url, "available": True, **inspector.summary()}
            except _DownloadError as error:
                last_error = error
            if not last_error.worth_retrying:
                break
        return {"url": url, "available": False, "error": str(last_error)}

    def _receive(self, opener, url: str) -> Iterator[bytes]:
        """Yield the body in chunks. Only host errors are caught; storage errors fail the task."""
        try:
            with opener.open(encode_url(url), timeout=self.timeout_seconds) as response:
                if response.status != HTTP_OK:
                    raise _DownloadError(
                        f"HTTP {response.status}", worth_retrying=False
                    )
                yield from iter_chunks(response)
                if response.length:
                    raise http.client.IncompleteRead(b"", response.length)
        except urllib.error.HTTPError as error:
            error.close()
            raise _DownloadError(
                f"HTTP {error.code}", error.code in _RETRYABLE_STATUS_CODES
            ) from error
        except (OSError, ValueError, http.client.HTTPException) as error:
            cause = error.reason if isinstance(error, urllib.error.URLError) else error
            is_permanent = isinstance(cause, (str, ValueError, http.client.InvalidURL))
            raise _DownloadError(str(cause), worth_retrying=not is_permanent) from error


def _repartition_by_task_slots(files_df: DataFrame) -> DataFrame:
    """Repartition to one partition per task slot.

    Spark sizes partitions by bytes, so it would otherwise give a million short URLs to one task.
    """
    return files_df.repartition(get_task_slots(files_df.sparkSession))


class _DownloadError(Exception):
    def __init__(self, message: str, worth_retrying: bool):
        super().__init__(message)
        self.worth_retrying = worth_retrying


class _PayloadInspector:
    """Computes the size, checksum and ``is_web_page`` flag of a streamed response body."""

    def __init__(self):
        self._digest = hashlib.sha256()
        self._size = 0
        self._first_byte = b""

    def measure(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            self._digest.update(chunk)
            self._size += len(chunk)
            self._first_byte = self._first_byte or chunk.lstrip(_WHITE_SPACE)[:1]
            yield chunk

    def summary(self) -> dict:
        return {
            "is_web_page": self._first_byte == b"<",
            "size_bytes": self._size,
            "sha256": self._digest.hexdigest(),
        }


Hosts = RecordedHosts | HttpHosts
