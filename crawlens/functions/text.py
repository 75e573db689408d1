"""Expressions over crawl ids, archive paths and page text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CRAWL_PREFIX = "CC-MAIN-"


def crawl_name(crawl_id: str) -> str:
    """``2020-24`` -> ``CC-MAIN-2020-24``; names that already carry the prefix pass through."""
    return crawl_id if crawl_id.startswith(CRAWL_PREFIX) else CRAWL_PREFIX + crawl_id


def strip_prefix(crawl: str) -> str:
    """``CC-MAIN-2020-24`` -> ``2020-24``; bare ids pass through."""
    return crawl[len(CRAWL_PREFIX):] if crawl.startswith(CRAWL_PREFIX) else crawl


def crawl_id(name: Column) -> Column:
    """``CC-MAIN-2020-24`` -> ``2020-24``."""
    return F.regexp_replace(name, "^" + CRAWL_PREFIX, "")


def crawl_of_path(path: Column) -> Column:
    """The crawl id inside an archive path ``crawl-data/CC-MAIN-<id>/segments/...``."""
    return F.regexp_extract(path, CRAWL_PREFIX + "([0-9]{4}-[0-9]{2})", 1)


def _replace_first(col: Column, old: str, new: str) -> Column:
    pos = F.instr(col, old)
    return F.when(
        pos > 0,
        F.concat(F.substring(col, F.lit(1), pos - 1), F.lit(new), F.substring(col, pos + len(old), 1 << 30)),
    ).otherwise(col)


def sibling_path(warc_filename: Column, kind: str) -> Column:
    """Path of the text (``wet``) or metadata (``wat``) file that belongs to a page archive.

    The first ``/warc/`` becomes ``/<kind>/`` and ``warc.gz`` becomes ``warc.<kind>.gz``;
    both replacements are literal and case-sensitive.
    """
    if kind not in ("wet", "wat"):
        raise ValueError(f"kind must be 'wet' or 'wat', not {kind!r}")
    return F.replace(_replace_first(warc_filename, "/warc/", f"/{kind}/"), F.lit("warc.gz"), F.lit(f"warc.{kind}.gz"))


def term_hits(text: Column, terms: Iterable[str]) -> Column:
    """Non-overlapping, left-to-right occurrences of each term in the lower-cased text, summed.

    Removing every occurrence and dividing the lost length by the term length counts the
    same non-overlapping matches as a left-to-right scan, without a regular expression.
    """
    lowered = F.lower(text)
    total = F.lit(0).cast("long")
    for term in terms:
        if not term:
            raise ValueError("terms must be non-empty")
        lost = F.length(lowered) - F.length(F.replace(lowered, F.lit(term), F.lit("")))
        total = total + (lost / F.lit(len(term))).cast("long")
    return total


def space_pieces(text: Column) -> Column:
    """Number of pieces when the text is split at every single space; ``''`` gives 1."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + F.lit(1)


def term_frequency(text: Column, terms: Iterable[str]) -> Column:
    """Topic-term hits per space-separated piece; may exceed 1 since matches are substrings."""
    return (term_hits(text, terms).cast("double") / space_pieces(text).cast("double")).alias("word_frequency")


def is_valid_utf8(payload: Column) -> Column:
    """Whether raw bytes are valid UTF-8."""
    return F.is_valid_utf8(payload.cast("string"))


def is_truncated(payload: Column, content_length: Column) -> Column:
    """Whether the stored payload is shorter than the length its header declares."""
    return F.octet_length(payload) < content_length


def letter_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, as an array."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower)
