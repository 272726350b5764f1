"""Path and pattern expressions over string columns (all JVM-side).

Paths are absolute, ``/``-separated, without scheme.  ``/`` is the root.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_slash(col: Column | str) -> Column:
    """Remove one trailing ``/`` (the root ``/`` stays)."""
    return F.regexp_replace(_c(col), "(?<=.)/$", "")


def parent(col: Column | str) -> Column:
    """Text before the last ``/``; ``/`` for top-level paths; null for ``/``."""
    c = _c(col)
    p = F.regexp_extract(c, r"^(.*)/[^/]*$", 1)
    return F.when(c == "/", F.lit(None)).when(p == "", F.lit("/")).otherwise(p)


def name(col: Column | str) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_c(col), r"([^/]*)$", 1)


def depth(col: Column | str) -> Column:
    """Number of segments; ``/`` has 0."""
    c = _c(col)
    return F.when(c == "/", F.lit(0)).otherwise(F.size(F.split(c, "/")) - 1).cast("int")


def first_segment(col: Column | str) -> Column:
    return F.regexp_extract(_c(col), r"^/([^/]*)", 1)


def ancestors(col: Column | str, include_self: bool = False) -> Column:
    """Array of the proper ancestors of a path, root first (``/`` included);
    with ``include_self`` the path itself is appended."""
    c = _c(col)
    segs = F.split(c, "/")
    n = F.size(segs) - 1  # segments after the leading empty one
    upto = n if include_self else n - 1
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(upto, F.lit(1))),
        lambda i: F.concat(F.lit("/"), F.array_join(F.slice(segs, 2, i), "/")))
    inner = F.when(upto >= 1, prefixes).otherwise(F.array().cast("array<string>"))
    root = F.array(F.lit("/"))
    out = F.when(c == "/", F.array().cast("array<string>") if not include_self else root)
    return out.otherwise(F.concat(root, inner))


def has_wildcard(col: Column | str) -> Column:
    c = _c(col)
    return c.contains("*") | c.contains("?")


def glob_to_regex(pattern: str) -> str:
    """Java regex for a path glob: ``*`` any run of non-``/`` characters,
    ``?`` exactly one such character, everything else literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_regex(col: Column | str) -> Column:
    """Column version of :func:`glob_to_regex`: literal runs are quoted with
    ``\\Q...\\E`` and the wildcards replaced."""
    c = _c(col)
    quoted = F.concat(F.lit("\\Q"), F.regexp_replace(c, r"\\E", r"\\E\\\\E\\Q"), F.lit("\\E"))
    star = F.regexp_replace(quoted, r"\*", r"\\E[^/]*\\Q")
    qmark = F.regexp_replace(star, r"\?", r"\\E[^/]\\Q")
    return F.concat(F.lit("^"), qmark, F.lit("$"))


def name_form_regex(form: str) -> str:
    """Java regex for a name form: ``*`` any run of characters, ``@`` one or
    more characters that are not upper case, the rest literal; whole name."""
    out = []
    for ch in form:
        if ch == "*":
            out.append(".*")
        elif ch == "@":
            out.append(r"\P{Lu}+")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"
