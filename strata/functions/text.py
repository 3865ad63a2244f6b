"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters or digits in any script, or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(col: Column) -> Column:
    """Upper-case the first character of each run of letters or digits, lower-case the rest.

    ``o'varn-lin`` becomes ``O'Varn-Lin``. Spark's ``initcap`` only starts a
    new word after white space, so the text is split into alternating runs,
    each run is capitalised, and the runs are joined again.
    """
    runs = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")
    )


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing spaces (tabs stay)."""
    return F.trim(col)


def url_domain(url: Column) -> Column:
    """Host part of a URL: drop a case-sensitive ``http://``/``https://``, keep text before the first ``/``.

    A port is kept and a relative path such as ``/home`` gives ``''``.
    """
    return F.regexp_extract(url, r"^(?:https?://)?([^/]*)", 1)


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def normalised_email(col: Column) -> Column:
    """Email compared case-insensitively and without surrounding spaces."""
    return F.lower(F.trim(col))


def label_lookup(value: Column, table: dict[str, tuple[str, ...]], default: str | None) -> Column:
    """Map ``value`` to the first label whose list contains it, else ``default``."""
    expr = None
    for label, members in table.items():
        cond = value.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else value
    return expr.otherwise(fallback) if expr is not None else fallback
