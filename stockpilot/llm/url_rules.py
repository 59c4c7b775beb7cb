"""URL rules matched by a bit-parallel wildcard automaton.

Glob rules are packed side by side into 64-bit masks, one bit a state, and all
of them advance together with each byte of a canonical URL (Shift-And). The
masks span as many words as the rules need, and a batch of URLs advances in
step as numpy arrays.

In a rule ``?`` stands for one byte other than ``/``, ``*`` for any run of bytes
without ``/``, and ``**`` for any run of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_bytes

ALLOW, BLOCK = "allow", "block"
_CHUNK = 2048
_WORD = 64


class UrlRule(NamedTuple):
    """``pattern`` is matched against ``.host`` followed by the path; of the
    matching rules the one with the highest ``rank`` decides (the earlier of two)."""

    name: str
    pattern: str
    verdict: str
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.net/en/``: that host and its subdomains, below that path.

    Longer sites outrank shorter ones, and every site outranks the word rules.
    """
    return UrlRule(site, f"*.{site}**", verdict, 1000 + len(site))


# Sites with a decision of their own.
SITE_RULES = (
    site_rule("net/", BLOCK),
    site_rule("example.net/en/", ALLOW),
    site_rule("example.com/de/", BLOCK),
    site_rule("org/fr/", ALLOW),
)

# Host names that advertise gambling, pills, adult pages, trackers or link farms.
HOST_WORD_RULES = tuple(
    UrlRule(f"host:{word}", pattern, BLOCK, 1)
    for word in ("casino", "free-bets", "cheap-pills", "adult", "ads-track", "spam")
    for pattern in (f"*{word}*", f"*{word}*/**")
)


class WildcardAutomaton:
    """All patterns as one set of states, simulated over many byte strings at once."""

    def __init__(self, patterns: Sequence[str]) -> None:
        steps: list[tuple[int | None, str]] = []  # (byte a state is entered by, wildcard that keeps it alive)
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(steps))
            steps.append((-1, ""))
            text, at = pattern.encode(), 0
            while at < len(text):
                if text[at : at + 1] == b"*":
                    run = 1
                    while text[at + run : at + run + 1] == b"*":
                        run += 1
                    entered, stay = steps[-1]
                    steps[-1] = (entered, max(stay, "*" if run == 1 else "**", key=len))
                    at += run
                else:
                    steps.append((None if text[at : at + 1] == b"?" else text[at], ""))
                    at += 1
            self.ends.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // _WORD))
        enter = np.zeros((256, self.words * _WORD), dtype=bool)
        stay = np.zeros((256, self.words * _WORD), dtype=bool)
        slash = ord("/")
        for state, (byte, wildcard) in enumerate(steps):
            if byte is None:
                enter[:, state] = True
                enter[slash, state] = False
            elif byte >= 0:
                enter[byte, state] = True
            if wildcard:
                stay[:, state] = True
                stay[slash, state] = wildcard == "**"
        self.enter, self.stay = self._packed(enter), self._packed(stay)
        first = np.zeros((1, self.words * _WORD), dtype=bool)
        first[0, self.starts] = True
        self.first = self._packed(first)[0]

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Boolean ``[string, pattern]``: whether the pattern matches the whole string."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, ordered = offsets[:-1][order], lengths[order]
        state = np.repeat(self.first[None, :], len(order), axis=0)
        for at in range(int(ordered[0]) if len(ordered) else 0):
            active = int(np.searchsorted(-ordered, -at, side="left"))  # strings longer than ``at``
            byte = data[begins[:active] + at]
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(_WORD - 1)  # carry into the next word
            state[:active] = (moved & self.enter[byte]) | (now & self.stay[byte])
        ends = np.array(self.ends, dtype=np.int64)
        hit = (state[:, ends // _WORD] >> (ends % _WORD).astype(np.uint64)) & np.uint64(1)
        out = np.zeros((len(order), len(ends)), dtype=bool)
        out[order] = hit.astype(bool)
        return out


def host_and_path(url: str) -> tuple:
    """Column expressions of a URL's lower-cased host and its path.

    The host follows the first ``://``; both end at ``?`` or ``#``. A null URL
    and one without ``://`` have neither (empty text).
    """
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, text.substr(at + 3, F.length(text))).otherwise("")
    bare = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_extract(bare, r"^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), bare.substr(F.length(host) + 1, F.length(bare))


def judge_urls(pages: DataFrame, key: str, url: str, rules: Sequence[UrlRule], default: str = ALLOW) -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is the deciding rule's name, or null where none matches and
    ``default`` holds. Repeated rows are judged alike, other columns are ignored,
    and an empty table gives an empty result.
    """
    ranked = sorted(rules, key=lambda r: -r.rank)
    names = [r.name for r in ranked] + [None]
    verdicts = [r.verdict for r in ranked] + [default]
    patterns = [r.pattern for r in ranked]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(patterns)
        for whole in batches:
            for start in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(start, _CHUNK)
                data, offsets = text_bytes(batch.column(3))
                hit = automaton.matches(data, offsets)
                hit = np.concatenate([hit, np.ones((len(hit), 1), dtype=bool)], axis=1)
                chosen = pa.array(hit.argmax(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(names, pa.string()).take(chosen), pa.array(verdicts, pa.string()).take(chosen)],
                    names=[key, "host", "path", "rule", "verdict"],
                )

    host, path = host_and_path(url)
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    kind = parts.schema[key].dataType.simpleString()
    canonical = parts.withColumn("canonical", F.when(F.col("host") == "", "").otherwise(F.concat(F.lit("."), "host", "path")))
    return canonical.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    ``rule`` names the site rule that decided. Pages without one are blocked
    where their host name advertises spam (``host_rule``) and allowed otherwise.
    """
    judged = judge_urls(read_table(spark, folder, "pages"), "page_id", "url", (*SITE_RULES, *HOST_WORD_RULES))
    by_word = F.col("rule").startswith("host:")
    return judged.select(
        "page_id", "host", "path", F.when(~by_word, F.col("rule")).alias("rule"), "verdict", F.when(by_word, F.substring("rule", 6, 1000)).alias("host_rule")
    )
