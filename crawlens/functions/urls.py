"""URL expressions: link resolution against a base URL, validity and host names.

Resolution follows RFC 3986 section 5.2 as browsers and crawlers apply it: a link with a
scheme other than the base's is kept verbatim, tabs, line breaks and leading spaces are
dropped from any other, and so are empty queries and fragments.  Everything is written
with built-in functions so that resolving hundreds of links per page stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"


def authority(url: Column) -> Column:
    """The authority after ``//`` (with or without a scheme before it); ``''`` when absent."""
    return F.regexp_extract(url, rf"^(?:{_SCHEME})?//([^/?#]*)", 1)


def is_parsable(link: Column) -> Column:
    """False for links a URL parser rejects: brackets in the authority that do not enclose
    an IPv6 literal, as in ``http://[bad``."""
    auth = authority(link)
    bracketed = auth.contains("[") | auth.contains("]")
    ipv6 = auth.rlike(r"^(?:[^@\[\]]*@)?\[[0-9A-Fa-f:.]+\](?::[0-9]*)?$")
    return ~(bracketed & ~ipv6)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 for a path that starts with ``/``: drops ``.``, pops on ``..``."""
    segments = F.split(path, "/", -1)
    body = F.slice(segments, 2, 1 << 30)
    kept = F.aggregate(
        body,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    trailing = F.element_at(segments, -1).isin(".", "..") & (F.size(kept) > 0)
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(trailing, F.lit("/")).otherwise(F.lit("")))


def _without_empty_parts(url: Column) -> Column:
    """Drops a query or fragment that holds nothing."""
    return F.regexp_replace(F.regexp_replace(url, r"^([^?#]*)\?(?=#|$)", "$1"), r"^([^#]*)#$", "$1")


def with_resolved(df: DataFrame, base: str, link: str, out: str) -> DataFrame:
    """Adds column ``out``: ``link`` resolved against the absolute URL in ``base``.

    An empty link gives the base as it is.  A link with a host keeps its path unchanged;
    empty segments inside a path that is merged with the base's vanish.  The parts of both
    URLs are computed as named intermediate columns, one projection after another, so the
    optimizer keeps each part as one shared value instead of copying a large expression
    into every place that uses it.
    """
    b, lk = F.col(base), F.col(link)
    scheme_of = lambda url: F.lower(F.regexp_extract(url, f"^({_SCHEME})", 1))
    staged = df.withColumn("_rs_link", F.regexp_replace(lk, r"^[\x00-\x20]+|[\t\r\n]", ""))
    staged = staged.withColumns({"_rs_scheme": scheme_of(b), "_rs_own": scheme_of(F.col("_rs_link"))})
    scheme, own = F.col("_rs_scheme"), F.col("_rs_own")
    rest = F.substring(F.col("_rs_link"), F.length(own) + 1, F.lit(1 << 30))
    staged = staged.withColumns({"_rs_verbatim": (lk == "") | ((own != "") & (own != scheme)), "_rs_host": rest.rlike("^//[^/?#]"), "_rs_rest": F.regexp_replace(rest, "^//(?=[/?#]|$)", "")})
    rest = F.col("_rs_rest")
    form = (
        F.when(F.col("_rs_verbatim"), F.lit("verbatim"))
        .when(F.col("_rs_host"), F.lit("host"))
        .when(rest.rlike(r"^\??(#|$)"), F.lit("same"))
        .when(rest.startswith("?"), F.lit("query"))
        .when(rest.startswith("/"), F.lit("absolute"))
        .otherwise(F.lit("relative"))
    )
    staged = staged.withColumn("_rs_form", form)
    # Absolute links (most of them) need no parts of the base: skip the expressions.
    form, needs = F.col("_rs_form"), ~F.col("_rs_form").isin("verbatim", "host")
    staged = staged.withColumns({
        "_rs_auth": F.when(needs, F.regexp_extract(b, rf"^{_SCHEME}(//[^/?#]*)", 1)),
        "_rs_bpath": F.when(needs, F.regexp_extract(b, rf"^(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)", 1)),
        "_rs_bquery": F.when(form == "same", F.regexp_extract(b, r"^[^?#]*(\?[^#]*)", 1)),
        "_rs_path": F.when(needs, F.regexp_extract(rest, r"^([^?#]*)", 1)),
        "_rs_tail": F.when(needs, F.regexp_extract(rest, r"^[^?#]*(.*)$", 1)),
    })
    merged = F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace("_rs_bpath", "[^/]*$", ""), F.col("_rs_path")), "/+", "/")
    staged = staged.withColumn("_rs_pin", F.when(form == "absolute", F.col("_rs_path")).when(form == "relative", merged))
    pin = F.col("_rs_pin")
    # Only paths with a dot segment need the segment-by-segment rewrite.
    has_dots = pin.rlike(r"(^|/)\.\.?(/|$)")
    staged = staged.withColumn("_rs_pout", F.when(pin.isNull() | ~has_dots, pin).otherwise(remove_dot_segments(pin)))
    auth, tail, bpath = F.col("_rs_auth"), F.col("_rs_tail"), F.col("_rs_bpath")
    joined = (
        F.when(form == "host", F.concat(scheme, rest))
        .when(form == "same", F.concat(scheme, auth, bpath, F.col("_rs_bquery"), F.regexp_replace(tail, r"^\?", "")))
        .when(form == "query", F.concat(scheme, auth, bpath, tail))
        .otherwise(F.concat(scheme, auth, F.col("_rs_pout"), tail))
    )
    staged = staged.withColumn("_rs_joined", F.when(form != "verbatim", joined))
    final = F.when(lk == "", b).when(form == "verbatim", lk).otherwise(_without_empty_parts(F.col("_rs_joined")))
    temps = [c for c in staged.columns if c.startswith("_rs_")]
    return staged.withColumn(out, final).drop(*temps)


def http_host(url: Column) -> Column:
    """Lower-cased host of an ``http(s)://`` URL without user info or port; null otherwise."""
    auth = F.regexp_extract(url, r"^(?i:https?)://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(url.rlike(r"^(?i:https?)://"), F.lower(host))
