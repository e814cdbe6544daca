"""URL parsing and construction. Malformed URLs never raise an exception."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Default pattern provider URLs, keyed by the Spark config that overrides each one.
ADDRESSES = {
    "spark.findaid.patternLibrary": "https://www.patterns.example/library/",
    "spark.findaid.patternDetails": "https://api.patterns.example/patterns.json?ids=",
}

# The only query parameter treated as a secret. All others, including `token`, are part of the request's identity.
CREDENTIAL = "access_token"


def _configured_url(config_key: str) -> Column:
    return F.lit(SparkSession.active().conf.get(config_key, ADDRESSES[config_key]))


def pattern_url(permalink: Column | str) -> Column:
    """Return a pattern's public URL, or null if the permalink is null."""
    return F.concat(_configured_url("spark.findaid.patternLibrary"), permalink)


def pattern_details_url(ids: Column | str) -> Column:
    """Build the details request URL for an array of pattern id strings."""
    return F.concat(
        _configured_url("spark.findaid.patternDetails"), F.array_join(ids, "+")
    )


def last_segment(url: Column | str) -> Column:
    """Return the text after the last slash: empty for a trailing slash, or the whole URL if there is no slash."""
    return F.substring_index(url, "/", -1)


def strip_query(url: Column | str) -> Column:
    """Truncate the URL at the first `?`, removing the query string and any access token in it."""
    return F.substring_index(url, "?", 1)


def url_host(url: Column | str) -> Column:
    """Extract the URL's netloc, preserving user info, port and case. Return an empty string if there is none."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)


def strip_credentials(params: Column | str) -> Column:
    """Remove the access token from an array of (name, value) structs. The client adds it only at request time."""
    return F.filter(params, lambda pair: pair["name"] != CREDENTIAL)


def form_encode(text: Column | str) -> Column:
    """Form-encode text, preserving exactly the RFC 3986 unreserved characters. `url_encode` differs on `~` and `*`."""
    return F.regexp_replace(
        F.regexp_replace(F.url_encode(text), "%7E", "~"), r"\*", "%2A"
    )


def encode_params(params: Column | str) -> Column:
    """Encode an array of (name, value) structs as `name=value&...`, in order, skipping pairs that contain a null."""

    def encode_pair(pair: Column) -> Column:
        return F.concat(
            form_encode(pair["name"]), F.lit("="), form_encode(pair["value"])
        )

    return F.array_join(F.transform(params, encode_pair), "&")


def with_query(base_url: Column | str, params: Column | str) -> Column:
    """Append the encoded query parameters, if any, to `base_url`."""
    return F.concat_ws("?", base_url, F.nullif(encode_params(params), F.lit("")))
