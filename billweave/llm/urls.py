"""Column expressions for parsing URLs and extracting canonical link and meta refresh targets from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
# Comments and scripts are matched but not captured, so tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters.

    Returns an empty string if there is no host.
    """
    return translate(_extract(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def address(url: Column) -> Column:
    """Normalize a URL into a key that identifies its page, or return null if it has no host.

    Strips the scheme, credentials, default port, trailing slash, tracking parameters and fragment.
    """
    host_port = regexp_replace(host(url), r"^.*@|\.?(:80|:443)?$", "")
    query_params = split(_extract(url, r"^[^?#]*\?([^#]*)"), "&")
    query = array_join(
        F.filter(query_params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    return when(
        host(url) != "",
        concat(host_port, regexp_replace(path(url), "/$", ""), lit("?"), query),
    )


def to_bare_host_url(url: Column) -> Column:
    """Strip the ``www.`` or ``m.`` prefix from a URL's host, or return null if it has neither.

    By convention, these hosts mirror the bare host.
    """
    mirror_pattern = r"(?i)^([^/?#]*://)(?:www|m)\.(?=[^/?#.]+\.)"
    return when(url.rlike(mirror_pattern), regexp_replace(url, mirror_pattern, "$1"))


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_url = _extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1), "")
    return F.filter(transform(tags, extract_target), lambda target: target != "")


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve a link target against the ``base`` URL and return an absolute URL."""
    origin = _extract(base, "^(.*?://[^/?#]*)")
    base_dir = when(target.startswith("/"), "").otherwise(
        concat(_extract(path(base), "^(.*)/"), lit("/"))
    )
    resolved_path = aggregate(
        split(concat(base_dir, _extract(target, "^([^?#]*)")), "/"),
        lit(""),
        _apply_path_segment,
    )
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit("https:"), target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), concat(origin, path(base), target))
        .otherwise(
            concat(
                origin,
                regexp_replace(resolved_path, "^/*", "/"),
                _extract(target, "([?#].*)"),
            )
        )
    )


def _apply_path_segment(so_far: Column, step: Column) -> Column:
    child_path = concat(so_far, lit("/"), step)
    return (
        when(step == ".", so_far)
        .when(step == "..", _extract(so_far, "^(.*)/"))
        .otherwise(child_path)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    return btrim(
        _extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)"""), lit("\"'")
    )


def _extract(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
