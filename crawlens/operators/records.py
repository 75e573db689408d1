"""Archive records: validation, WAT parsing and attaching records to pages.

A page's record is the first record with its URL in the sibling archive file of its
capture.  In the records tables the "file" is a column, so "open each file once" becomes
one scan of the records joined to all wanted (file, url) pairs at once; at scale the
join's runtime Bloom filter drops records of unwanted pages before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.functions.text import crawl_of_path, is_truncated, is_valid_utf8, sibling_path, term_frequency
from crawlens.session import stored


# ---------------------------------------------------------------- text (WET) records

def wet_status(records: DataFrame) -> DataFrame:
    """Adds ``status`` to every text record: the first of no_uri, truncated, bad_utf8,
    duplicate (an earlier conversion record of the same URL in the same file), ok.

    No payload is shuffled: see ``repeated_pages``."""
    conversion = F.col("warc_type") == "conversion"
    repeated = repeated_pages(records.where(conversion & F.col("target_uri").isNotNull()))
    status = (
        F.when(~conversion | F.col("target_uri").isNull(), F.lit("no_uri"))
        .when(is_truncated(F.col("payload"), F.col("content_length")), F.lit("truncated"))
        .when(~is_valid_utf8(F.col("payload")), F.lit("bad_utf8"))
        .when(F.col("first_no") < F.col("record_no"), F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return records.join(repeated, ["file", "target_uri"], "left").select(*records.columns, status.alias("status"))


def repeated_pages(records: DataFrame) -> DataFrame:
    """(file, target_uri, first_no) of the pages that have several of these records.

    Only keys are grouped.  The pages found are few and stored first, so that Spark knows
    their size and sends them to the records, instead of shuffling every payload."""
    keyed = records.groupBy("file", "target_uri").agg(F.min("record_no").alias("first_no"), F.max("record_no").alias("last_no"))
    return stored(keyed.where("first_no < last_no").drop("last_no"), "repeated-pages")


def page_inputs(topic_pages: DataFrame) -> DataFrame:
    """One row per (crawl, url) with its smallest page archive file and the sibling paths."""
    pages = topic_pages.groupBy("crawl", "url").agg(F.min("warc_filename").alias("warc_filename"))
    return pages.select(
        "crawl",
        "url",
        "warc_filename",
        sibling_path(F.col("warc_filename"), "wet").alias("wet_file"),
        sibling_path(F.col("warc_filename"), "wat").alias("wat_file"),
    )


def fetch_text(pages: DataFrame, wet: DataFrame) -> DataFrame:
    """(crawl, url, text) for each page whose first text record is complete UTF-8.

    The join key (file, url) also clusters the aggregation that picks the first record,
    so the records are shuffled once, and only records of wanted pages are kept."""
    recs = wet.where((F.col("warc_type") == "conversion") & F.col("target_uri").isNotNull()).select(
        "file", "target_uri", "record_no", "payload", "content_length"
    )
    joined = pages.select("crawl", "url", "wet_file").join(
        recs, (F.col("wet_file") == F.col("file")) & (F.col("url") == F.col("target_uri"))
    )
    first = joined.groupBy("wet_file", "url", "crawl").agg(
        F.min_by(F.struct("payload", "content_length"), F.col("record_no")).alias("r")
    )
    usable = ~is_truncated(F.col("r.payload"), F.col("r.content_length")) & is_valid_utf8(F.col("r.payload"))
    return first.where(usable).select("crawl", "url", F.col("r.payload").cast("string").alias("text"))


def score_pages(pages: DataFrame, wet: DataFrame, terms: Iterable[str]) -> DataFrame:
    """(crawl, url, word_frequency) of each page with usable text, as ``fetch_text`` finds it.

    Texts are scored where they are read, so only numbers are shuffled."""
    text = F.col("payload").cast("string")
    usable = ~is_truncated(F.col("payload"), F.col("content_length")) & is_valid_utf8(F.col("payload"))
    scored = wet.where((F.col("warc_type") == "conversion") & F.col("target_uri").isNotNull()).select(
        "file", "target_uri", "record_no", F.when(usable, term_frequency(text, terms)).alias("word_frequency")
    )
    joined = pages.select("crawl", "url", "wet_file").join(scored, (F.col("wet_file") == F.col("file")) & (F.col("url") == F.col("target_uri")))
    first = joined.groupBy("wet_file", "url", "crawl").agg(F.min_by("word_frequency", "record_no").alias("word_frequency"))
    return first.where(F.col("word_frequency").isNotNull()).select("crawl", "url", "word_frequency")


def unfetched_pages(pages: DataFrame, wet: DataFrame) -> DataFrame:
    """Pages without usable text and why: file_missing, record_missing or unreadable.

    Works on a payload-free projection (lengths and a validity flag are computed in the
    scan), so no page text is shuffled."""
    light = wet.select(
        "file",
        "target_uri",
        "record_no",
        (F.col("warc_type") == "conversion").alias("conversion"),
        (is_truncated(F.col("payload"), F.col("content_length")) | ~is_valid_utf8(F.col("payload"))).alias("unreadable"),
    )
    files = light.select(F.col("file").alias("present_file")).distinct()
    conv = light.where(F.col("conversion") & F.col("target_uri").isNotNull())
    matched = pages.join(
        conv, (F.col("wet_file") == F.col("file")) & (F.col("url") == F.col("target_uri")), "left"
    )
    per_page = matched.groupBy("crawl", "url", "warc_filename", "wet_file").agg(
        F.min_by(F.col("unreadable"), F.col("record_no")).alias("first_unreadable"),
        F.count("record_no").alias("n_records"),
    )
    with_file = per_page.join(files, F.col("wet_file") == F.col("present_file"), "left")
    reason = (
        F.when(F.col("present_file").isNull(), F.lit("file_missing"))
        .when(F.col("n_records") == 0, F.lit("record_missing"))
        .when(F.col("first_unreadable"), F.lit("unreadable"))
    )
    return with_file.select("crawl", "url", "warc_filename", reason.alias("reason")).where(F.col("reason").isNotNull())


# ------------------------------------------------------------ metadata (WAT) records

def parsed_envelope(payload: Column) -> Column:
    return F.from_json(payload, schemas.WAT_ENVELOPE)


def json_ok(payload: Column) -> Column:
    """Whether the payload is exactly one JSON object: not cut off, nothing after it, no single quotes."""
    alone = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(payload).isNotNull() & (F.size(alone) == 1), F.lit(False))


def wat_status(records: DataFrame) -> DataFrame:
    """Adds ``status`` (no_uri, truncated, bad_json, ok) and ``envelope_type`` to every
    metadata record.  No shuffle: every check looks at one record."""
    status = (
        F.when((F.col("warc_type") != "metadata") | F.col("target_uri").isNull(), F.lit("no_uri"))
        .when(F.octet_length("payload") < F.col("content_length"), F.lit("truncated"))
        .when(~json_ok(F.col("payload")), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    env_type = F.get_json_object(F.col("payload"), "$.Envelope.WARC-Header-Metadata.WARC-Type")
    return records.withColumn("status", status).withColumn(
        "envelope_type", F.when(F.col("status") == "ok", env_type)
    )


def parse_wat(records: DataFrame) -> DataFrame:
    """The fields the link jobs read, one row per metadata record."""
    env = F.col("j.Envelope")
    response = env["Payload-Metadata"]["HTTP-Response-Metadata"]
    html = response["HTML-Metadata"]
    ok = json_ok(F.col("payload"))
    return (
        records.where(F.col("warc_type") == "metadata")
        .withColumn("j", parsed_envelope(F.col("payload")))
        .select(
            "file",
            "record_no",
            "target_uri",
            F.when(ok, env["WARC-Header-Metadata"]["WARC-Type"]).alias("envelope_type"),
            F.when(ok, env["WARC-Header-Metadata"]["WARC-Target-URI"]).alias("header_uri"),
            F.when(ok & html.isNotNull(), F.lit(True))
            .when(ok & response.isNotNull(), F.lit(False))
            .alias("has_html"),
            F.when(ok & html["Links"].isNotNull(), F.size(html["Links"])).cast("int").alias("n_links"),
            ok.alias("parse_ok"),
        )
    )


def response_records(records: DataFrame) -> DataFrame:
    """Metadata records whose envelope describes a page response (payload kept)."""
    env_type = F.get_json_object(F.col("payload"), "$.Envelope.WARC-Header-Metadata.WARC-Type")
    return records.where((F.col("warc_type") == "metadata") & json_ok(F.col("payload")) & (env_type == "response"))


def first_responses(records: DataFrame) -> DataFrame:
    """Per (file, target_uri), the response record with the smallest record_no; no payload is shuffled."""
    responses = response_records(records).select("file", "target_uri", "record_no", "payload")
    joined = responses.join(repeated_pages(responses), ["file", "target_uri"], "left")
    return joined.where(F.col("first_no").isNull() | (F.col("record_no") == F.col("first_no"))).select(responses.columns)


def fetch_metadata(pages: DataFrame, wat: DataFrame) -> DataFrame:
    """(crawl, url, record_no, payload): each page's first response record in its sibling
    metadata file; a request record before it is skipped."""
    resp = response_records(wat).select("file", "target_uri", "record_no", "payload")
    joined = pages.select("crawl", "url", "wat_file").join(
        resp, (F.col("wat_file") == F.col("file")) & (F.col("url") == F.col("target_uri"))
    )
    first = joined.groupBy("wat_file", "url", "crawl").agg(
        F.min_by(F.struct("record_no", "payload"), F.col("record_no")).alias("r")
    )
    return first.select("crawl", "url", F.col("r.record_no").alias("record_no"), F.col("r.payload").alias("payload"))


def with_crawl_of_file(df: DataFrame) -> DataFrame:
    return df.withColumn("crawl", crawl_of_path(F.col("file")))
