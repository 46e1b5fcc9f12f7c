"""URL classification using a weighted term blocklist, with host and path rules as overrides."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.llm.columns import with_struct_fields
from odowatch.llm.tasks import make_text_udf

ALLOW, BLOCK = "allow", "block"

# Terms from adult, gambling, pharma and piracy sites. A single match blocks the URL.
STRICT_TERMS = frozenset(
    "camgirl casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx".split()
)
# Weighted terms that are common on those sites and ad farms, but also appear on benign pages.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult betting escort gambling jackpot nude payday sex spam".split(), 0.75
    ),
    **dict.fromkeys(
        "ads bet bets crack dating pills poker replica slots torrent".split(), 0.6
    ),
    **dict.fromkeys(
        "bonus cheap click free hot loan prize promo track webcam win".split(), 0.4
    ),
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class BlocklistVocabulary:
    """Blocklist terms and thresholds. A URL is blocked by one ``strict`` term, or by at least
    ``min_soft_terms`` distinct ``soft`` terms whose total weight reaches ``min_soft_weight``.
    """

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first "://" to "/", "?" or "#"; empty if none."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Extract the path from the end of the host to "?" or "#"; empty if none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: BlocklistVocabulary = BlocklistVocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the blocklist match columns.

    The longest matching rule sets the verdict; ties prefer the longer host, then a block rule. If
    no rule matches, ``rule`` is null and the verdict depends on ``strict_hits``, the distinct
    ``soft_terms`` and their ``soft_weight``. Terms are matched against the full URL after
    percent-decoding and case folding. A null URL matches no terms and is allowed. Each row is
    classified independently.
    """
    broadcast = pages.sparkSession.sparkContext.broadcast(
        (_RuleIndex(rules), _TermMatcher(vocabulary))
    )

    def classify_batch(
        urls: list[str], hosts: list[str], paths: list[str]
    ) -> dict[str, Iterable]:
        rule_index, matcher = broadcast.value
        matched_rules = list(map(rule_index.longest, hosts, paths))
        verdicts, strict_hits, soft_terms, soft_weights = zip(*map(matcher.judge, urls))
        return {
            "rule": [rule and rule.host + rule.path for rule in matched_rules],
            "verdict": [
                rule.verdict if rule else fallback
                for rule, fallback in zip(matched_rules, verdicts)
            ],
            "strict_hits": strict_hits,
            "soft_terms": soft_terms,
            "soft_weight": soft_weights,
        }

    schema = """
        rule string, verdict string, strict_hits long, soft_terms array<string>, soft_weight double
    """
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    classify_udf = make_text_udf(pages.sparkSession, classify_batch, schema)
    return with_struct_fields(parsed, classify_udf("url", "host", "path"))


class _RuleIndex:
    """Rules indexed by host, so matching takes one lookup per label regardless of rule count."""

    def __init__(self, rules: Sequence[UrlRule]):
        self._by_host = defaultdict(list)
        for rule in rules:
            self._by_host[rule.host].append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def longest(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        rules = (rule for domain in domains for rule in self._by_host.get(domain, ()))
        return max(
            (rule for rule in rules if path.startswith(rule.path)),
            key=lambda rule: (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict == BLOCK,
            ),
            default=None,
        )


class _TermMatcher:
    """Aho-Corasick matcher that finds all vocabulary terms in one pass over a URL."""

    def __init__(self, vocabulary: BlocklistVocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for term in (*vocabulary.soft, *vocabulary.strict):
            self._automaton.add_word(term.casefold(), (len(term.casefold()), term))
        self._automaton.make_automaton()

    def judge(self, url: str) -> tuple[str, int, list[str], float]:
        """Return the verdict, strict hit count, distinct soft terms and their total weight."""
        vocab = self._vocabulary
        hits = self._whole_terms(unquote(url).casefold())
        strict_hits = sum(term in vocab.strict for term in hits)
        soft_terms = sorted(set(hits) - vocab.strict)
        weight = math.fsum(vocab.soft[term] for term in soft_terms)
        meets_threshold = (
            len(soft_terms) >= vocab.min_soft_terms and weight >= vocab.min_soft_weight
        )
        return (
            BLOCK if strict_hits or meets_threshold else ALLOW,
            strict_hits,
            soft_terms,
            weight,
        )

    def _whole_terms(self, text: str) -> list[str]:
        """Return matches in letter runs made up entirely of terms: "freebets", not "alphabets"."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        hits = sorted(
            (last + 1 - length, last + 1, term) for last, (length, term) in matches
        )
        left_anchored, left_ends = [], set()
        for start, end, term in hits:
            if start in left_ends or not text[start - 1 : start].isalpha():
                left_anchored.append((start, end, term))
                left_ends.add(end)
        matched_terms, right_starts = [], set()
        for start, end, term in reversed(left_anchored):
            if end in right_starts or not text[end : end + 1].isalpha():
                matched_terms.append(term)
                right_starts.add(start)
        return matched_terms
