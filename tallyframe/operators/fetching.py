"""Fetching request URLs into documents-table rows, in parallel with bounded load on the source.

Requests are spread over ``parallelism`` partitions, so at most that many requests are in
flight at once, and each task waits at least ``min_interval`` seconds between its requests.
The transport is any picklable callable ``(url, attempt) -> (status, body, error)``: a plain HTTP
client for live sites, or a folder of saved responses. Every response, failed or not, becomes a row,
and a failed URL is offered again by :func:`retry_requests` until its attempts run out.
"""

from __future__ import annotations

import functools
import posixpath
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

import pandas as pd
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["url", "site", "election", "kind", "level", "code", "unit", "attempts"]
DOCUMENT_SCHEMA = ("fetch_id bigint, site string, election string, kind string, level string, code string, "
                   "unit bigint, url string, status string, attempts int, error string, body string, "
                   "fetched_at timestamp")


class HttpTransport:
    """GET over HTTP(S); non-2xx answers and network failures are error rows. Each further attempt at a
    url waits longer for its answer."""

    def __init__(self, timeout: float = 10.0, user_agent: str = "tallyframe"):
        self.timeout = timeout
        self.user_agent = user_agent

    def __call__(self, url: str, attempt: int = 1):
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout * attempt) as resp:
                return "ok", resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return "error", e.read().decode("utf-8", errors="replace") or None, f"HTTP {e.code}"
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return "error", None, type(e).__name__


@functools.lru_cache
def _file_system(root: str):
    """The file system holding ``root`` and the folder's path on it."""
    return pyarrow.fs.FileSystem.from_uri(root)


class FolderTransport:
    """Answers from saved responses: ``{root}/{host}{path}``; a missing file is HTTP 404.

    ``root`` is a folder that every executor reaches: an absolute path or a file system URI.
    """

    def __init__(self, root: str):
        self.root = root

    def path_for(self, url: str) -> str:
        parts = urllib.parse.urlsplit(url)
        return posixpath.join(_file_system(self.root)[1], parts.netloc, parts.path.lstrip("/"))

    def save(self, url: str, body: str) -> None:
        """Stores ``body`` as the answer to ``url``."""
        path = self.path_for(url)
        files = _file_system(self.root)[0]
        files.create_dir(posixpath.dirname(path), recursive=True)
        with files.open_output_stream(path) as f:
            f.write(body.encode("utf-8"))

    def __call__(self, url: str, attempt: int = 1):
        try:
            with _file_system(self.root)[0].open_input_stream(self.path_for(url), compression=None) as f:
                return "ok", f.read().decode("utf-8"), None
        except FileNotFoundError:
            return "error", None, "HTTP 404"
        except OSError as e:
            return "error", None, type(e).__name__


def fetch_id(url: str, attempt: int) -> int:
    """A stable id for one attempt at one URL (so a re-run task writes the same id)."""
    return xxhash.xxh64_intdigest(f"{url}\u0000{attempt}") & ((1 << 63) - 1)


# A task hands its responses on once they hold this many characters, so its memory stays bounded.
HELD_CHARACTERS = 8_000_000


def _fetch_batches(transport, min_interval: float):
    columns = [c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")]

    def run(batches):
        last = 0.0
        for pdf in batches:
            out, held = [], 0
            for rec in pdf.itertuples(index=False):
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                attempt = int(rec.attempts) if pd.notna(rec.attempts) else 1
                status, body, error = transport(rec.url, attempt)
                out.append({"fetch_id": fetch_id(rec.url, attempt), "site": rec.site, "election": rec.election,
                            "kind": rec.kind, "level": rec.level, "code": rec.code,
                            "unit": None if pd.isna(rec.unit) else int(rec.unit), "url": rec.url,
                            "status": status, "attempts": attempt, "error": error, "body": body,
                            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)})
                held += len(body or "")
                if held >= HELD_CHARACTERS:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=columns)
    return run


def fetch_documents(requests: DataFrame, transport, parallelism: int = 20, min_interval: float = 0.0) -> DataFrame:
    """One documents-table row per request, fetched by ``parallelism`` concurrent tasks."""
    reqs = requests
    for c in REQUEST_COLUMNS:
        if c not in reqs.columns:
            reqs = reqs.withColumn(c, F.lit(1).cast("int") if c == "attempts" else F.lit(None).cast(
                "bigint" if c == "unit" else "string"))
    reqs = reqs.select(*REQUEST_COLUMNS).repartition(parallelism, "url")
    return reqs.mapInPandas(_fetch_batches(transport, min_interval), DOCUMENT_SCHEMA)


def retry_requests(failed: DataFrame) -> DataFrame:
    """Requests for failed URLs that may be tried again, with the attempt number incremented."""
    return failed.where(F.col("retry")).select(
        "url", "site", "election", "kind", "level", "code", F.lit(None).cast("bigint").alias("unit"),
        (F.coalesce(F.col("attempts_made"), F.lit(0)) + 1).cast("int").alias("attempts"))


def exhausted(failed: DataFrame) -> DataFrame:
    """Failed URLs whose attempts have run out: the failure record of the crawl."""
    return failed.where(~F.col("retry"))


def retry_round(log: DataFrame, transport, failed_urls, parallelism: int = 20,
                min_interval: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """One retry round over a fetch log: new rows for URLs that may be tried again, and the
    failure record of URLs whose attempts have run out.

    ``failed_urls`` is the function that lists a log's failed URLs with ``attempts_made`` and
    ``retry`` (see the fetch-log jobs); the new rows are appended to the log by the caller.
    """
    failed = failed_urls(log)
    return fetch_documents(retry_requests(failed), transport, parallelism, min_interval), exhausted(failed)
