"""Text rules of the catalog and the export feed, as Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels the export feed prints; the shop imports them verbatim.
BUY_PREFIX = "Купить "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_slug(url: Column | str) -> Column:
    """Text after the last '/', query string included; '' after a trailing '/'."""
    return F.substring_index(_col(url), "/", -1)


def sanitize_quotes(text: Column | str) -> Column:
    """Double quotes become single quotes, as the shop's importer requires."""
    return F.translate(_col(text), '"', "'")


def keywords(name: Column | str) -> Column:
    """Tags from a name: each single space becomes ', '."""
    return F.replace(_col(name), F.lit(" "), F.lit(", "))


def variant_label(size: Column | str, colors: Column | str) -> Column:
    """'size, colors' with commas and spaces stripped from both ends."""
    return F.btrim(F.concat(_col(size), F.lit(", "), _col(colors)), F.lit(", "))


def option_set(text: Column | str) -> Column:
    """'<{text}>', or '' when the text is empty."""
    return F.replace(F.concat(F.lit("<{"), _col(text), F.lit("}>")), F.lit("<{}>"), F.lit(""))


def availability_flag(available: Column | str) -> Column:
    return F.when(_col(available), F.lit(1)).otherwise(F.lit(0))


def sales_summary(name: Column | str) -> Column:
    return F.concat(F.lit(BUY_PREFIX), _col(name))


def absolute_link(base: str, href: Column | str) -> Column:
    """Plain concatenation of a base and an href (no URL resolution)."""
    return F.concat(F.lit(base), F.coalesce(_col(href), F.lit("")))


def progress_pct(done: Column | str, total: Column | str) -> Column:
    """done / total * 100 in double precision, rounded half up; NULL for 0 pages."""
    ratio = F.try_divide(_col(done).cast("double"), _col(total).cast("double"))
    return F.round(ratio * F.lit(100.0)).cast("int")


def progress_label(done: Column | str, total: Column | str) -> Column:
    """Monitor label such as '23 из 40 (57%)'."""
    return F.format_string("%d из %d (%d%%)", _col(done), _col(total),
                           F.coalesce(progress_pct(done, total), F.lit(0)))


def last_page(labels: Column | str) -> Column:
    """Listing page count from pager labels: the second-to-last label as an integer.

    1 without a pager; NULL (a failure) for a single label or a label that is
    not an integer.
    """
    a = _col(labels)
    second_last = F.regexp_replace(F.try_element_at(a, F.lit(-2)), r"(?U)^\s+|\s+$", "")
    as_int = F.when(second_last.rlike(r"^[+-]?[0-9]+$"), second_last.try_cast("int"))
    return F.when(F.size(a) == 0, F.lit(1)).when(F.size(a) == 1, F.lit(None)).otherwise(as_int)


def pagination_prefix(hrefs: Column | str, url: Column | str, base: str) -> Column:
    """Base plus the first pager href up to its final 'Page=' before digits.

    The category URL itself without a pager; NULL (a failure) when the first
    href does not end in 'Page=' followed by digits, in any letter case.
    """
    a = _col(hrefs)
    first = F.try_element_at(a, F.lit(1))
    matched = F.regexp_extract(first, r"(?is)^(.*page=)[0-9]+$", 1)
    return (F.when(F.size(a) == 0, _col(url))
             .when(first.isNull() | (matched == ""), F.lit(None))
             .otherwise(F.concat(F.lit(base), matched)))


def breadcrumb_title(crumbs: Column | str) -> Column:
    """Crumbs without NULLs, then without the first ('home'), joined by ','."""
    kept = F.filter(F.array_compact(_col(crumbs)), lambda x, i: i > 0)
    return F.array_join(kept, ",")


def crumb_count(crumbs: Column | str) -> Column:
    """Number of crumbs left after dropping NULLs and the first one."""
    return F.greatest(F.size(F.array_compact(_col(crumbs))) - 1, F.lit(0))
