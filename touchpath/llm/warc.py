"""Write web pages to dictionary-compressed WARC archives and read them back.

Records are compressed individually to allow random access. A dictionary trained on a sample of
records recovers most of the lost compression ratio. Archives are written with Spark's own writer, so
they support any storage Spark does, and failed or retried tasks leave no partial or duplicate files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, sha2, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchpath.llm import warc_format
from touchpath.llm.arrays import iter_chunks
from touchpath.llm.steps import bounded_sample, only, without
from touchpath.llm.warc_format import Record
from touchpath.operators.skew import salted_join
from touchpath.sources.files import Folder
from touchpath.sources.scratch import materialize

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Placeholder for pages without a URL, since every record requires a target URI.
NO_URL = "about:blank"

RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "refers_to_record string, stated_digest string, payload binary, payload_digest string"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. A task rolls over to a new
    file after ``archive_bytes``. The dictionary is trained once on the driver, from at most
    ``sample_pages`` pages, each truncated to ``sample_chars`` characters.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 32 * 2**20
    dictionary_bytes: int = 112 * 2**10
    sample_pages: int = 1_000
    sample_chars: int = 32_768
    level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    archived_at: datetime | None = None,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Among pages with identical payloads, the largest id becomes the response record and the others
    become revisit records. Null HTML is written as an empty payload. Whitespace, control and non-ASCII
    characters in URLs are percent-encoded. Duplicate rows each get a record, and empty input creates
    a directory with no archives.
    """
    warc_date = (
        (archived_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.where("page_id is not null").selectExpr(
        "cast(page_id as long)",
        f"coalesce(nullif(url, ''), '{NO_URL}') as url",
        "coalesce(html, '') as html",
    )
    target = Folder(pages.sparkSession, output_dir)
    samples = _sample_records(pages, warc_date, archiving)
    if not samples:
        target.create()
        return
    dictionary = warc_format.train_dictionary(
        samples, archiving.dictionary_bytes, archiving.level
    )
    archives = _build_archives(
        _with_revisit_targets(pages, archiving.min_revisit_bytes),
        dictionary,
        warc_date,
        archiving,
    )
    # The text writer emits each value's raw bytes plus a line separator, so use a skippable frame as the separator.
    writer = archives.selectExpr("cast(archive as string)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    for name in target.names("part-*.txt"):
        target.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all archived records with their locations. Revisits have a null ``payload`` and ``payload_digest``."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for offset, length, record in warc_format.read_archive(
                    memoryview(content.as_buffer()).cast("B")
                ):
                    rows.append(
                        {
                            "archive": path,
                            "offset": offset,
                            "length": length,
                            **_record_to_dict(record),
                        }
                    )
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= 2**22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(archive_dir)
    )
    return files.select("path", "content").mapInArrow(parse_archives, RECORD_SCHEMA)


def archive_index(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` page.

    Size and digest are computed from the stored payload, which for a revisit is that of the referenced
    response. Both are null if the response is missing or does not match the record's declared digest.
    """
    index = materialize(
        records.withColumn("payload", F.length("payload").cast("long")).drop("url")
    )
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id as response",
        "payload_digest as stated_digest",
        "payload_digest",
        "payload",
        "page_id as original",
    )
    references = index.selectExpr(
        "page_id",
        "record_type",
        "coalesce(refers_to_record, record_id) as response",
        "stated_digest",
    )
    return salted_join(
        references, responses.distinct(), ["response", "stated_digest"], "left"
    ).selectExpr(
        "page_id",
        "payload as payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, null) as refers_to",
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the id and URL of the page each row revisits, if any. Groups digests, not full payloads."""
    eligible = pages.where(octet_length("html") >= min_revisit_bytes)
    digests = materialize(
        eligible.select("page_id", "url", unhex(sha2("html", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        expr("max(struct(page_id, url)) as original"), expr("count(*) as n")
    )
    revisits = salted_join(
        digests.drop("url"), originals.where("n > 1"), ["digest"]
    ).where("page_id < original.page_id")
    revisits = materialize(revisits.select("page_id", "digest", "original").distinct())
    duplicates = only(pages, revisits, "page_id").withColumn(
        "digest", unhex(sha2("html", 256))
    )
    duplicates = duplicates.join(revisits, ["page_id", "digest"], "left").drop("digest")
    return without(pages, revisits, "page_id").unionByName(
        duplicates, allowMissingColumns=True
    )


def _sample_records(
    pages: DataFrame, warc_date: str, archiving: ArchiveConfig
) -> list[bytes]:
    sampled = only(
        pages,
        bounded_sample(pages.select("page_id"), archiving.sample_pages),
        "page_id",
    )
    truncated_columns = [
        substring(column, 1, archiving.sample_chars).alias(column)
        for column in ("url", "html")
    ]
    rows = (
        sampled.select("page_id", *truncated_columns)
        .dropDuplicates(["page_id"])
        .collect()
    )
    return [_build_record(warc_date, *row).serialised() for row in sorted(rows)]


def _build_archives(
    pages: DataFrame, dictionary: bytes, warc_date: str, archiving: ArchiveConfig
) -> DataFrame:
    """Return one row per archive file, holding its full binary content."""

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = warc_format.record_compressor(dictionary, archiving.level)
        header_frame = warc_format.dictionary_frame(dictionary)
        frames = bytearray()
        for chunk in iter_chunks(batches, "html"):
            for page in chunk.to_pylist():
                frames += compressor.compress(
                    _build_record(warc_date, **page).serialised()
                )
                if len(frames) >= archiving.archive_bytes:
                    yield pa.record_batch({"archive": [header_frame + frames]})
                    frames.clear()
        if frames:
            yield pa.record_batch({"archive": [header_frame + frames]})

    return pages.mapInArrow(compress_pages, "archive binary")


def _build_record(
    warc_date: str, page_id: int, url: str, html: str, original: dict | None = None
) -> Record:
    payload = html.encode()
    record_id, target_uri = _record_id_and_uri(warc_date, page_id, url)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return Record(fields, HTTP_HEADER % len(payload) + payload)
    original_id, original_uri = _record_id_and_uri(warc_date, **original)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
    }
    return Record(fields | revisit_fields, HTTP_HEADER % len(payload))


def _record_id_and_uri(warc_date: str, page_id: int, url: str) -> tuple[str, str]:
    """Return a page's record id and header-safe URL. The id is deterministic, so any task can compute it."""
    target_uri = quote(url, safe=punctuation)
    return (
        f"<{uuid5(NAMESPACE_URL, f'{target_uri} {warc_date} {page_id}').urn}>",
        target_uri,
    )


def _record_to_dict(record: Record) -> dict:
    fields = record.fields
    payload = record.payload if fields["WARC-Type"] == "response" else None
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "stated_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        or None,
        "payload": payload,
        "payload_digest": (
            None if payload is None else warc_format.payload_digest(payload)
        ),
    }
