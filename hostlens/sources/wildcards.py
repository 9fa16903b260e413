"""Glob pattern expansion for selecting rotated logs or uploads from directories with mixed content.

Within a path segment, ``*`` matches any text, ``?`` a single character, ``[0-4]`` a character in a range
and ``{web,db}`` either alternative. Matching is case-sensitive, and file names are never treated as patterns.
"""

import re
from collections.abc import Iterable
from fnmatch import fnmatchcase
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hostlens.sources.filesystem import list_folder, to_qualified_uris
from hostlens.sources.tables import create_small_table
from hostlens.sources.text_files import HIDDEN_PREFIXES, scan_lines

_LITERAL_PREFIX_PATTERN = re.compile(r"(?:[^*?\[{]*/)?")
_BRACE_GROUP_PATTERN = re.compile(r"\{([^{}]*)\}")


class Wildcards:
    """Expands glob patterns, listing only the directories they can match and caching each listing."""

    def __init__(self, spark: SparkSession):
        self._listing = cache(partial(list_folder, spark))

    def expand(self, pattern: str, base_path: str = "") -> dict[str, list[str]]:
        """Map each matching file to itself and each matching directory to the non-hidden files directly in it.

        ``base_path`` is a literal prefix prepended to the pattern, such as ``/data/``.
        """
        pattern = pattern.rstrip("/")
        literal_prefix = _LITERAL_PREFIX_PATTERN.match(pattern).group()
        *parent_segments, last_segment = filter(
            None, pattern.removeprefix(literal_prefix).split("/")
        )
        dirs = [base_path + literal_prefix]
        for segment in parent_segments:
            dirs = [
                f"{path}/" for path, is_dir in self._matches(dirs, segment) if is_dir
            ]
        return {
            path: self._files(path) if is_dir else [path]
            for path, is_dir in self._matches(dirs, last_segment)
        }

    def _matches(self, dirs: Iterable[str], segment: str) -> list[tuple[str, bool]]:
        patterns = _expand_alternatives(segment)
        return [
            (directory + name, is_dir)
            for directory in dirs
            for name, is_dir in self._listing(directory or ".")
            if any(fnmatchcase(name, pattern) for pattern in patterns)
        ]

    def _files(self, directory: str) -> list[str]:
        names = [name for name, is_dir in self._listing(f"{directory}/") if not is_dir]
        return [
            f"{directory}/{name}"
            for name in names
            if not name.startswith(HIDDEN_PREFIXES)
        ]


def _expand_alternatives(segment: str) -> list[str]:
    """Apply brace expansion to a path segment, returning one pattern per combination of alternatives."""
    if not (match := _BRACE_GROUP_PATTERN.search(segment)):
        return [segment]
    prefix = segment[: match.start()]
    suffix = segment[match.end() :]
    return [
        pattern
        for option in match[1].split(",")
        for pattern in _expand_alternatives(prefix + option + suffix)
    ]


def expand_wildcards(
    spark: SparkSession, patterns: Iterable[str]
) -> dict[str, list[str]]:
    """Expand a job's input patterns, such as ``/var/log/messages*``, using ``Wildcards.expand``.

    Raises ``ValueError`` if any pattern has no matches.
    """
    wildcards = Wildcards(spark)
    matches = {pattern: wildcards.expand(str(pattern)) for pattern in patterns}
    if unmatched := [pattern for pattern, paths in matches.items() if not paths]:
        raise ValueError(f"nothing matches {unmatched}")
    return {path: files for paths in matches.values() for path, files in paths.items()}


def count_matching_lines(
    spark: SparkSession, base_dir: str, patterns: Iterable[str]
) -> DataFrame:
    """Count the lines in each matching file under ``base_dir``, as ``pattern``, relative ``path`` and ``n_lines``.

    A pattern that matches no files yields one row with a null path and 0 lines. Only matching files
    are opened, and each is read once even if several patterns match it.
    """
    root = f"{str(base_dir).rstrip('/')}/"
    wildcards = Wildcards(spark)
    matches = {
        pattern: list(chain(*wildcards.expand(pattern, root).values()))
        for pattern in patterns
    }
    files = sorted(set(chain(*matches.values())))
    uris = dict(zip(files, to_qualified_uris(spark, files)))
    rows = [
        (pattern, file.removeprefix(root), uris[file])
        for pattern, paths in matches.items()
        for file in paths
    ]
    rows += [(pattern, None, None) for pattern, paths in matches.items() if not paths]
    return (
        create_small_table(spark, rows, "pattern string, path string, file_uri string")
        .join(scan_lines(spark, files).groupBy("file_uri").count(), "file_uri", "left")
        .select("pattern", "path", coalesce("count", lit(0)).alias("n_lines"))
    )
