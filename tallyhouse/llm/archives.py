"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

Archives are passed as a DataFrame with a ``path`` column. Tasks stream the files, so payloads are
never shuffled. If a ``content`` column is present, as produced by Spark's ``binaryFile`` source, it
is used instead, which supports any storage that Spark can read.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import warc
from tallyhouse.llm.arc import ArcRecord, CorruptSpan, read_arc
from tallyhouse.llm.archive_files import open_archive, write_archive
from tallyhouse.llm.stores import store
from tallyhouse.operators.joins import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join,
    repartition_for_fanout,
)
from tallyhouse.sources.files import Folder

MIN_REVISIT_BYTES = 1000

_BATCH_BYTES = 8 << 20

_CAPTURE_SCHEMA = """path string, offset long, version int, record_id string, url string, date string,
    http_headers string, payload_bytes long, payload_digest string, problem string"""
_MANIFEST_SCHEMA = (
    "source string, path string, records long, revisits long, damaged long"
)
_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_headers string, payload binary"""


def list_captures(archives: DataFrame) -> DataFrame:
    """Return one metadata row per ARC record or corrupt span, without payloads."""
    return _flat_map_files(
        _deduplicate_files(archives), _read_captures, _CAPTURE_SCHEMA
    )


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    preference: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a WARC file for each ARC file, and return their manifest.

    The version block becomes a ``warcinfo`` record, an HTTP capture a ``response``, and any other
    capture a ``resource``. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: one is kept and the rest become ``revisit`` records referring to it. The kept
    response has the highest ``preference``, an expression over :func:`list_captures`. With a tie or
    no preference, the earliest date is chosen, then the smallest record id.

    Ids and file names are deterministic, so retries are idempotent. Empty payloads and archives are
    converted normally, and each task holds one record in memory at a time. Corrupt spans are
    skipped and counted. Duplicate paths are converted once, null paths are skipped, extra columns
    are ignored, and empty input produces an empty manifest.
    """
    files = _deduplicate_files(archives)
    captures = store(list_captures(archives))
    revisits = store(_find_revisits(captures, preference, min_revisit_bytes))
    folder = Folder(archives.sparkSession, output_dir).location
    tasks = files.join(revisits, "path", "left")
    return store(
        _flat_map_files(
            tasks, partial(_convert_archive, folder=folder), _MANIFEST_SCHEMA
        )
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Read WARC records, validating each against its declared length and block digest."""
    return _flat_map_files(
        _deduplicate_files(archives), _read_warc_records, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    Non-revisit records resolve to themselves. A revisit resolves to its ``refers_to`` record, or
    null if that is missing. The row count is preserved even if ``record_id`` is null or duplicated.
    The input is materialized first, so drop any payloads that are not needed.
    """
    materialized = store(records.drop("original"))
    join_keys = ["refers_to"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit)
    non_revisits = materialized.where(~is_revisit).withColumn(
        "original", struct(*columns)
    )
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", "original"
    ).dropDuplicates(join_keys)
    resolved = salted_join(
        find_hot_keys(revisits, join_keys),
        revisits,
        originals,
        join_keys,
        "record_id",
        "left",
    )
    return non_revisits.unionByName(resolved)


def _deduplicate_files(archives: DataFrame) -> DataFrame:
    """Drop null and duplicate paths. Repartition, as Spark underestimates the work per path."""
    columns = [name for name in ("path", "content") if name in archives.columns]
    return repartition_for_fanout(
        archives.select(columns).dropna(subset="path"), "path"
    ).dropDuplicates(["path"])


def _find_revisits(
    captures: DataFrame, preference: Column | None, min_bytes: int
) -> DataFrame:
    """Collect each archive's duplicate record offsets and the original that each refers to."""
    dedup_keys = ["payload_digest", "payload_bytes"]
    original = struct("date", "record_id", "url")
    eligible = captures.where(
        (col("http_headers") != "") & (col("payload_bytes") >= min_bytes)
    )
    priority = lit(0) if preference is None else preference
    groups = store(
        eligible.groupBy(*dedup_keys, priority.alias("liked"))
        .agg(F.min(original).alias("original"), count("*").alias("copies"))
        .groupBy(dedup_keys)
        .agg(
            F.max(struct("liked", "original"))["original"].alias("original"),
            F.sum("copies").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        salted_join(
            find_hot_keys_from_counts(groups, dedup_keys, "copies"),
            eligible,
            groups,
            dedup_keys,
            deal_by="record_id",
        )
        .where(col("record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("offset", "original")).alias("revisits"))
    )


def _flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each file and emit the resulting rows in size-bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in (
            row for batch in batches for file in batch.to_pylist() for row in func(file)
        ):
            rows.append(row)
            estimated_bytes += len(row.get("payload") or b"") + 1000
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(process_partition, ddl)


def _read_captures(file: dict) -> Iterator[dict]:
    with open_archive(file["path"], file.get("content")) as stream:
        for record in read_arc(stream):
            location = {"path": file["path"], "offset": record.offset}
            if isinstance(record, CorruptSpan):
                yield location | {"problem": record.problem}
                continue
            headers, payload = warc.split_http(record.block)
            yield location | _build_warc_identity(file["path"], record) | {
                "version": record.version,
                "http_headers": headers.decode(errors="replace"),
                "payload_bytes": len(payload),
                "payload_digest": warc.sha1_hex(payload),
            }


def _convert_archive(file: dict, folder: str) -> Iterator[dict]:
    source = file["path"]
    counts = Counter(records=0, damaged=0)
    originals = {
        revisit["offset"]: revisit["original"] for revisit in file["revisits"] or []
    }
    stem = re.sub(r"^[._]+|(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
    output_path = f"{folder}/{stem}-{warc.sha1_hex(source.encode())[:16]}.warc.gz"

    def convert_records(records: Iterable[ArcRecord | CorruptSpan]) -> Iterator[bytes]:
        for record in records:
            counts["damaged" if isinstance(record, CorruptSpan) else "records"] += 1
            if isinstance(record, ArcRecord):
                yield _to_warc_record(
                    record,
                    _build_warc_identity(source, record),
                    originals.get(record.offset),
                )

    with open_archive(source, file.get("content")) as stream:
        write_archive(output_path, convert_records(read_arc(stream)))
    yield {"source": source, "path": output_path, "revisits": len(originals), **counts}


def _build_warc_identity(path: str, record: ArcRecord) -> dict[str, str]:
    """Return a record's id, date and URL in WARC format. The id derives from its source location."""
    url = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), record.url)
    date = record.date
    record_uuid = uuid5(NAMESPACE_URL, f"{path} {record.offset} {date} {url}")
    return {
        "record_id": f"<{record_uuid.urn}>",
        "date": f"{date.isoformat()}Z",
        "url": url,
    }


def _to_warc_record(
    record: ArcRecord, identity: dict[str, str], original: dict | None
) -> bytes:
    fields = {"WARC-Record-ID": identity["record_id"], "WARC-Date": identity["date"]}
    if record.url.startswith("filedesc:"):
        warcinfo = (
            f"format: WARC File Format 1.1\r\nconverted-from: {identity['url']}\r\n"
        )
        warcinfo += f"arc-version: {record.version}\r\n"
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return warc.format_record(fields, warcinfo.encode())

    headers, payload = warc.split_http(record.block)
    has_mime_type = re.fullmatch(r"[\w.+-]+/[ -~]+", record.content_type)
    content_type = record.content_type if has_mime_type else "application/octet-stream"
    fields |= {
        "WARC-Type": "response" if headers else "resource",
        "WARC-Target-URI": identity["url"],
        "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": warc.labelled_digest(payload),
        "Content-Type": warc.HTTP_RESPONSE_CONTENT_TYPE if headers else content_type,
    }
    if original is None:
        return warc.format_record(fields, record.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return warc.format_record(fields, headers)


def _read_warc_records(file: dict) -> Iterator[dict]:
    with open_archive(file["path"], file.get("content")) as stream:
        for fields, block in warc.read_warc(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = warc.split_http(block) if is_http else (b"", block)
            yield {
                "path": file["path"],
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": warc.hex_digest(fields.get("warc-payload-digest")),
                "http_headers": headers.decode(errors="replace"),
                "payload": payload,
            }
