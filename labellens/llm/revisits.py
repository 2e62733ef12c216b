"""Reconstruct full responses for a crawl's "304 Not Modified" revisits, which have no stored body.

A revisit takes its body from the latest prior full response for the same canonical URL, provided
that their validators match, and updates that response's headers as an HTTP cache would (RFC 9111).

The as-of join never sorts all captures of a URL in one task. It partitions distinct timestamps by
URL and day, and forward-fills each day's last response using a table with one row per URL and day.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from labellens.llm.frames import aggregate_for_skew_join
from labellens.operators.relational import join_skewed
from labellens.runtime import checkpointed

# Connection-specific headers (RFC 9110, 7.6.1), and headers that describe the stored body.
_HOP_BY_HOP_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization "
    "proxy-connection te trailer transfer-encoding upgrade"
).split()
_BODY_HEADERS = ["content-encoding", "content-length", "content-range"]

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = "^(utm_[^=]*|gclid|fbclid)(=|$)"

_URL_PARTS_PATTERN = (
    r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]*)?([^?#>]*)(?:\?([^#>]*))?"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
_MICROS_PER_DAY = 86_400_000_000


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL by lowercasing its scheme and host and sorting its query parameters.

    The default port, the fragment and tracking parameters are dropped. ``http`` and ``https`` stay
    distinct, since validators apply to a single resource. Returns null for a blank URL.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    origin = translate(origin, ascii_uppercase, ascii_lowercase)
    parameters = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(
        regexp_replace(origin, _DEFAULT_PORT_PATTERN, "$1$2"),
        regexp_replace(path, "^$", "/"),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(trim(url) != "", concat_ws("?", base_url, query))


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Find the latest prior response time (``source_at``) for each URL and revisit timestamp."""
    timestamps = captures.groupBy("canonical_url", "fetched_at").agg(
        expr("max(if(is_revisit, NULL, fetched_at)) AS responded_at"),
        expr("bool_or(is_revisit) AS is_revisit"),
    )
    timestamps = timestamps.withColumn(
        "day", expr(f"unix_micros(fetched_at) DIV {_MICROS_PER_DAY}")
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy("canonical_url").orderBy("day").rowsBetween(*preceding_rows)
    )
    same_day_window = (
        Window.partitionBy("canonical_url", "day")
        .orderBy("fetched_at")
        .rowsBetween(*preceding_rows)
    )
    latest_response_at = F.max("responded_at")
    daily_latest = timestamps.groupBy("canonical_url", "day").agg(
        latest_response_at.alias("responded_at")
    )
    forward_filled = daily_latest.select(
        "canonical_url",
        "day",
        latest_response_at.over(prior_days_window).alias("carried"),
    )
    joined = timestamps.join(forward_filled, ["canonical_url", "day"])
    source_times = joined.withColumn(
        "source_at", coalesce(latest_response_at.over(same_day_window), "carried")
    )
    revisits = source_times.filter("is_revisit")
    return aggregate_for_skew_join(
        revisits, ["canonical_url", "fetched_at"], source_at=F.max("source_at")
    )


def _get_header(headers: str, name: str) -> str:
    return f"get(filter({headers}, header -> header.name = '{name}'), 0).value"


def _validators_match(revisit_headers: str, stored_headers: str) -> str:
    """Build a SQL predicate that checks whether a 304's validators match the stored response.

    The predicate is null if the 304 has no validator. ``ETag`` takes precedence over
    ``Last-Modified``. A strong ETag matches only an identical strong ETag.
    """
    etag = _get_header(revisit_headers, "etag")
    stored_etag = _get_header(stored_headers, "etag")
    date = _get_header(revisit_headers, "last-modified")
    stored_date = _get_header(stored_headers, "last-modified")
    etag_matches = f"{etag} <=> {stored_etag} OR {etag} <=> 'W/' || {stored_etag}"
    return f"""CASE WHEN {etag} IS NOT NULL THEN {etag_matches}
                    WHEN {date} IS NOT NULL THEN {date} <=> {stored_date} END"""


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Upsert the 304's headers into the stored ones by name, except hop-by-hop and body headers."""
    connection = array_join(
        F.filter(revisit_headers, lambda header: header["name"] == "connection").value,
        ",",
    )
    excluded_names = concat(
        lit(_HOP_BY_HOP_HEADERS + _BODY_HEADERS), split(lower(connection), r"\s*,\s*")
    )
    updated_names = array_except(revisit_headers["name"], excluded_names)
    return concat(
        F.filter(
            stored_headers,
            lambda header: ~array_contains(updated_names, header["name"]),
        ),
        F.filter(
            revisit_headers,
            lambda header: array_contains(updated_names, header["name"]),
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the not-modified revisits in the output of `labellens.llm.warc.parse_archives`.

    Each revisit yields a row with ``record_id``, ``canonical_url``, ``fetched_at`` and ``outcome``:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` the response body;
    - ``validator_mismatch``: the page has changed, so there is no fallback to an older response;
    - ``no_validator``: the revisit has no validator to identify the version it confirms;
    - ``no_earlier_response``: there is no strictly earlier, untruncated response with status 200;
    - ``unusable``: the revisit is missing its URL or timestamp.

    ``source_record_id`` and ``source_at`` identify the candidate response. Timestamp ties are
    broken by the greatest record id, so responses are deduplicated; duplicate revisits each produce
    a row. Responses without a URL or timestamp, revisits with other profiles, and other columns are
    ignored.
    """
    is_revisit = expr(
        "warc_type = 'revisit' AND (status = 304 OR endswith(profile, 'server-not-modified'))"
    )
    is_full_response = expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NULL"
    )
    keyed = records.withColumn("canonical_url", canonical_url(col("url")))
    captures = checkpointed(
        keyed.filter(is_revisit | is_full_response).selectExpr(
            *(
                "record_id",
                "canonical_url",
                "fetched_at",
                "warc_type = 'revisit' AS is_revisit",
            ),
            "if(warc_type = 'revisit', headers, NULL) AS fresh",
        )
    )
    responses = (
        keyed.filter(is_full_response)
        .groupBy("canonical_url", col("fetched_at").alias("source_at"))
        .agg(F.max(struct("record_id", "headers", "payload")).alias("source"))
    )
    has_join_keys = expr("canonical_url IS NOT NULL AND fetched_at IS NOT NULL")
    revisits = captures.filter("is_revisit")
    source_times = _find_latest_prior_response(captures.filter(has_join_keys))
    with_source_time = checkpointed(
        revisits.filter(has_join_keys).join(
            source_times, ["canonical_url", "fetched_at"]
        )
    )
    joined = (
        join_skewed(with_source_time, responses, ["canonical_url", "source_at"], "left")
        .unionByName(revisits.filter(~has_join_keys), allowMissingColumns=True)
        .withColumn("agree", expr(_validators_match("fresh", "source.headers")))
    )
    is_match = col("agree")
    outcome = (
        when(~has_join_keys, "unusable")
        .when(col("source_at").isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )
    return joined.select(
        *("record_id", "canonical_url", "fetched_at", outcome.alias("outcome")),
        *(col("source.record_id").alias("source_record_id"), "source_at"),
        when(is_match, _merge_headers(col("fresh"), col("source.headers"))).alias(
            "headers"
        ),
        when(is_match, col("source.payload")).alias("payload"),
    )
