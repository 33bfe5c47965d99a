"""Allow and block lists for web addresses, matched in a trie.

A rule is a host with a path, such as ``example.com/en/``. It fits the host
and all of its subdomains, where the address's path starts with the rule's.
The rules form a trie over the host's labels from the right and then the
path's segments, so that the deepest match is the most specific rule, whether
it allows or blocks. The trie is built once and broadcast; lists of rules are
written by people and stay small beside the pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.storage import table

#: (verdict, host with path) of each entry.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Rules by host labels (last label first), then by path segments.

    A node is a dict. Host labels and path segments are its str keys, the step
    from host to path is the key ``PATH``. ``ENDS`` holds the rules that end
    here as (unfinished last segment, rule, verdict), longest segment first.
    """

    PATH, ENDS = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule must allow or block, not {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *whole, rest = (slash + path).split("/")
            node = node.setdefault(self.PATH, {})
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = [e for e in node.get(self.ENDS, []) if e[0] != rest]
            node[self.ENDS] = sorted([*ends, (rest, rule, verdict)], key=lambda e: -len(e[0]))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the most specific rule that fits, host before path; else None."""
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if self.PATH in node:
                hosts.append(node[self.PATH])
        segments = path.split("/")
        for node in reversed(hosts):
            found = None
            for segment in segments:
                found = next((e for e in node.get(self.ENDS, ()) if segment.startswith(e[0])), found)
                node = node.get(segment)
                if node is None:
                    break
            if found:
                return found[1], found[2]
        return None


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The most specific rule decides; a later rule replaces an equal earlier
    one. Addresses that no rule fits, NULL and malformed ones among them, have
    a NULL rule and the verdict ``default``. Columns of ``pages`` with the
    names of the added ones are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.match(h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    address = F.col(url)
    kept = [F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(address).alias("host"), url_path(address).alias("path"))
    judged = parts.withColumn("_judged", match("host", "path"))
    return judged.select(*parts.columns, "_judged.rule", "_judged.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on the address of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
