"""String expressions: Unicode-aware trimming, path pieces and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is ASCII-only; (?U) switches it to Unicode white space.  Python's
# str.isspace() also counts the four ASCII separator controls \x1c-\x1f.
_WS = r"(?U)[\s\x{1c}-\x{1f}]"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (like Python's str.strip())."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def remove_ws(c: Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(c, f"{_WS}+", "")


def file_name(path: Column) -> Column:
    """Part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def strip_csv(name: Column) -> Column:
    """A file name without one trailing '.csv'."""
    return F.regexp_replace(name, r"\.csv$", "")


def file_stem(path: Column) -> Column:
    """File name without its last extension (Path.stem)."""
    name = file_name(path)
    return F.when(F.instr(F.substring(name, 2, 1 << 30), ".") > 0,
                  F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)).otherwise(name)


def parent_dir_name(path: Column) -> Column:
    """Name of the directory directly holding the file ('' at top level)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def parent_dir(path: Column) -> Column:
    """Directory part of a path, without the trailing '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def title_case(c: Column) -> Column:
    """Python str.title(): a letter that starts the text or follows a
    non-letter is upper-cased, every other letter lower-cased."""
    chars = F.split(c, "")
    return F.array_join(
        F.transform(
            chars,
            # element_at is 1-based, so element i is the previous character
            lambda ch, i: F.when(
                (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
            ).otherwise(F.lower(ch)),
        ),
        "",
    )
