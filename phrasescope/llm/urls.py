"""URL rules matched by one bit-parallel automaton.

All rules are compiled into a single Shift-And machine whose states are packed
into 64-bit words. One step advances every rule over every URL of a batch:
``state = (state << 1) & accepts[byte] | state & loops[byte]``. The cost depends on
the length of the URL and the number of state words, not on the number of rules
that match.

A rule is a glob over ``host + path``. ``*`` stands for any text within the
host, ``**`` for any text at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasescope.llm import textscan

#: (verdict, host/path). A rule covers its host, all subdomains, and the paths that start with its path.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Globs that block a URL which no site rule covers: link farms and gambling sites by host name.
BLOCKED_GLOBS = ("*spam-**", "*linkfarm**", "*casino**")


class UrlAutomaton:
    """Shift-And masks of many globs; ``first_match`` gives each text's first matching glob, in the order given."""

    def __init__(self, globs: Sequence[str]):
        parts = [[p for p in re.split(r"(\*\*|\*)", g.lower()) if p] for g in globs]
        size = sum(1 + sum(len(p.encode()) for p in ps if p[0] != "*") for ps in parts)
        words = size // 64 + 1
        self.accepts = np.zeros((256, words), dtype=np.uint64)
        self.loops = np.zeros((256, words), dtype=np.uint64)
        self.start = np.zeros(words, dtype=np.uint64)
        self.finals: list[tuple[int, np.uint64]] = []
        at = 0
        for ps in parts:
            self.start[at // 64] |= np.uint64(1 << at % 64)
            for p in ps:
                if p[0] == "*":
                    over = slice(None) if p == "**" else np.arange(256) != ord("/")
                    self.loops[over, at // 64] |= np.uint64(1 << at % 64)
                else:
                    for byte in p.encode():
                        at += 1
                        self.accepts[byte, at // 64] |= np.uint64(1 << at % 64)
            self.finals.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    def first_match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text the index of the first glob that matches all of it, or -1."""
        order = np.argsort(bounds[:-1] - bounds[1:], kind="stable")  # longest first
        begins, sizes = bounds[:-1][order], np.diff(bounds)[order]
        state = np.tile(self.start, (len(order), 1))
        for step in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -step))  # texts longer than step
            now = state[:live]
            byte = data[begins[:live] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.accepts[byte] | now & self.loops[byte]
        found = np.full(len(order), -1)
        for i in reversed(range(len(self.finals))):
            word, bit = self.finals[i]
            found[order[(state[:, word] & bit) != 0]] = i
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES,
               blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """page_id, host, path, rule (null if none fits), verdict and the glob that decided.

    The longest fitting rule decides; of equally long ones the first given. Without one, a URL is blocked if it matches
    a glob of ``blocked`` and allowed otherwise. Null, empty and unparsable URLs have an empty host and path. Repeated
    rows stay, and further columns of ``pages`` are ignored."""
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    globs = [g for _, rule in ranked for g in (f"{rule}**", f"*.{rule}**")] + list(blocked)
    names = [rule for _, rule in ranked for _ in range(2)] + [None] * len(blocked) + [None]
    verdicts = [verdict for verdict, _ in ranked for _ in range(2)] + ["block"] * len(blocked) + ["allow"]
    automaton = UrlAutomaton(globs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes = [pa.array(x, pa.string()) for x in (names, verdicts, [*globs, None])]
        for batch in batches:
            for start, bounds, data in textscan.text_slices(batch.column("address")):
                part = batch.slice(start, len(bounds) - 1)
                found = automaton.first_match(data, bounds)
                picked = pa.array(np.where(found < 0, len(globs), found))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "host", "path")), *(x.take(picked) for x in outcomes)],
                    names=["page_id", "host", "path", "rule", "verdict", "glob"])

    host, path = url_parts(F.col("url").cast("string"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"),
                        F.concat(host, path).alias("address"))
    return rows.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, glob string")


def url_verdicts(spark, folder: str) -> DataFrame:
    """Judge the URL of every stored page; see judge_urls."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
