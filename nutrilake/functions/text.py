"""Product-name cleaning and the organic flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutrilake.schemas import NAME_EXTRA_LETTERS, ORGANIC_WORDS


def name_pattern(extra_letters: str = NAME_EXTRA_LETTERS) -> str:
    """A regular expression matching every character a clean name drops."""
    return "[^A-Za-z0-9 ,.\\-" + extra_letters + "]"


def clean_name(name: Column, extra_letters: str = NAME_EXTRA_LETTERS) -> Column:
    """Delete every character outside the allowed alphabet; nothing is trimmed."""
    return F.regexp_replace(name, name_pattern(extra_letters), "")


def is_organic(keywords: Column, clean: Column, words=ORGANIC_WORDS) -> Column:
    """Keywords hold one of ``words`` exactly, or the clean name contains one.

    The test is case-sensitive, so ``probiotic`` counts and ``Bio`` does not.
    """
    in_keywords = F.coalesce(
        F.exists(keywords, lambda k: k.isin(list(words))), F.lit(False)
    )
    in_name = F.lit(False)
    for w in words:
        in_name = in_name | F.coalesce(clean.contains(w), F.lit(False))
    return in_keywords | in_name
