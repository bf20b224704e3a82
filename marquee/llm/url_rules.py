"""URL filters: many rules, of which each URL meets only the few that share its rarest words.

A rule is written as text with three marks: `||` at the start stands for the beginning of the host or of any
part of it after a dot, `*` for anything, and `^` for a separator or the end.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of

_TOKEN = re.compile("[a-z0-9]+")
_PARTS = re.compile(r"([^?#/]*)([^?#]*)(.*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Addresses to refuse where no site rule speaks: gambling, adult, spam and advertising sites, logins, carts
# and downloads.
BLOCKED_PATTERNS = (
    "||casino-", "||poker-", "||free-bets", "||adult-", "||porn-", "||cheap-pills", "||spam-", "||ads-", "||ads.",
    "/wp-login.php^", "/login^", "/signin^", "/cart^", "/checkout^", "/ads/", "*.exe^", "*.zip^", "*.apk^",
)


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str) -> tuple[str, str, str]:
    """Host (ASCII letters in lower case), path, and the rest; all empty without `://`."""
    _, mark, address = url.partition("://")
    host, path, rest = _PARTS.match(address).groups() if mark else ("", "", "")
    return host.translate(_LOWER), path, rest


def pattern_regex(pattern: str) -> re.Pattern:
    body = pattern.removeprefix("||")
    written = "".join({"*": ".*", "^": r"(?:[^A-Za-z0-9_.%-]|$)"}.get(c, re.escape(c)) for c in body)
    return re.compile((r"^(?:[^/?#]*\.)?" if body != pattern else "") + written, re.DOTALL)


def whole_tokens(pattern: str) -> list[str]:
    """The words that every URL matching `pattern` has as whole words, in lower case."""
    body = pattern.removeprefix("||")
    text = (" " if body != pattern else "*") + body.translate(_LOWER) + "*"
    return [m[0] for m in _TOKEN.finditer(text) if text[m.start() - 1] != "*" and text[m.end()] != "*"]


def tokens_of(host: str, path: str, rest: str) -> set[str]:
    return set(_TOKEN.findall((host + path + rest).translate(_LOWER)))


class RuleIndex:
    """Patterns by their rarest whole word; those without one are tried on every URL."""

    def __init__(self, patterns: list[str], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, re.Pattern]]] = defaultdict(list)
        self.always: list[tuple[int, re.Pattern]] = []
        for i, pattern in enumerate(patterns):
            tokens = whole_tokens(pattern)
            rarest = min(tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            (self.always if rarest is None else self.by_token[rarest]).append((i, pattern_regex(pattern)))

    def matching(self, host: str, path: str, rest: str) -> list[int]:
        """Numbers of the patterns that match, in order."""
        candidates = list(self.always)
        for token in tokens_of(host, path, rest):
            candidates += self.by_token.get(token, ())
        address = host + path + rest
        return sorted(i for i, regex in candidates if regex.search(address))


def count_tokens(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs have each of `tokens`."""
    def found(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([list(tokens & tokens_of(*split_url(u))) for u in texts_of(batch, "url")], pa.list_(pa.string()))]

    exploded = add_columns(pages.select("url"), "tokens array<string>", found).select(F.explode("tokens").alias("token"))
    return {r["token"]: r["n"] for r in exploded.groupBy("token").agg(F.count("*").alias("n")).collect()}


def judge_urls(pages: DataFrame, site_rules: list[SiteRule], patterns: tuple[str, ...] = BLOCKED_PATTERNS) -> DataFrame:
    """Add `host`, `path`, `rule`, `pattern` and `verdict` for the `url` of each page.

    The longest site rule that fits decides and is named in `rule`. Where none fits, the first matching
    pattern blocks the page and is named in `pattern`; the others are allowed. A null URL, or one without
    `://`, has an empty host and path and is allowed. Rules and patterns are given by the caller and go to
    every task; how rare their words are is counted over all pages.
    """
    rules = sorted(set(site_rules), key=lambda r: (-len(r.name), r.name, r.verdict))
    written = [f"||{r.host}{r.path}" for r in rules] + list(patterns)
    index = RuleIndex(written, count_tokens(pages, {t for p in written for t in whole_tokens(p)}))

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for url in texts_of(batch, "url"):
            host, path, rest = split_url(url)
            first = next(iter(index.matching(host, path, rest)), None)
            rule = rules[first] if first is not None and first < len(rules) else None
            pattern = written[first] if first is not None and rule is None else None
            rows.append((host, path, rule and rule.name, pattern, rule.verdict if rule else "block" if pattern else "allow"))
        return [pa.array([r[k] for r in rows], pa.string()) for k in range(5)]

    return add_columns(pages, "host string, path string, rule string, pattern string, verdict string", judge)
