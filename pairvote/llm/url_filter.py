"""Filtering URLs by host and path rules, and by a weighted vocabulary where no rule fits.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL. A term
counts only between boundaries, so that 'sex' isn't found in 'essex'. One strict term blocks a
URL; soft terms, which also occur in harmless ones, block it when several different ones meet.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

#: Terms that alone mark a URL as unwanted: adult content, gambling and pirated software.
STRICT_TERMS = (
    "adult-x", "bestiality", "blowjob", "camgirl", "camgirls", "casino", "casinos", "cumshot", "erotica", "escort-service", "fetish", "gangbang",
    "hardcore-sex", "hentai", "jackpot-slots", "milf", "nudes", "onlinecasino", "porn", "porno", "pornhub", "pornography", "sexcam", "sexcams",
    "sexshop", "sportsbook", "striptease", "warez", "webcamsex", "xxx",
)

#: Terms that mark a URL as unwanted only when several of them meet.
SOFT_TERMS = (
    "18plus", "adult", "amateur", "babe", "babes", "bet", "betting", "bonus", "cam", "cams", "chat", "cheap", "crack", "dating", "download", "escort",
    "free", "gambling", "girls", "hot", "keygen", "lingerie", "live", "loan", "lottery", "naked", "nude", "pharmacy", "pills", "poker", "serial", "sex",
    "sexy", "singles", "slots", "teen", "torrent", "viagra", "win",
)

#: (action, host and path): a rule fits its host, all subdomains, and paths that start with its path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to '?' or '#'; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host_name: str, path_name: str) -> str | None:
    """The longest rule that fits, looking only at rules for the host and the domains above it."""
    best = None
    labels = host_name.split(".")
    for k in range(len(labels)):
        domain = ".".join(labels[k:])
        for rule in rules.get(domain, ()):
            if path_name.startswith(rule[len(domain) :]) and (best is None or len(rule) > len(best)):
                best = rule
    return best


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_hits: int = 2) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) for every row of (page_id, url).

    ``rule`` is the longest fitting rule or null. ``verdict`` is 'allow' or 'block': the rule's,
    or else 'block' for a URL with a strict term or ``soft_hits`` different soft terms anywhere
    in it. The hit counts are of different terms and are given whether or not a rule decides.
    A null URL or one without '://' has an empty host and path, fits no rule, and is judged by
    its words (a null one is allowed). Repeated rows and null ids keep rows of their own; other
    columns are ignored.
    """
    action = {rule: verdict for verdict, rule in rules}
    by_host: dict[str, list[str]] = {}
    for rule in action:
        by_host.setdefault(rule.split("/", 1)[0], []).append(rule)
    terms = {term: 0 for term in soft} | {term: 1 for term in strict}
    fields = [("page_id", pages.schema["page_id"].dataType), ("host", T.StringType()), ("path", T.StringType()), ("rule", T.StringType()), ("verdict", T.StringType()), ("strict_hits", T.LongType()), ("soft_hits", T.LongType())]
    schema = T.StructType([T.StructField(*field) for field in fields])
    letter = re.compile(r"[^\W_]")

    def run(batches):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def found(url: str) -> set[str]:
            if not terms:
                return set()
            return {
                term for end, term in automaton.iter(url)
                if not letter.match(url, end + 1) and (end < len(term) or not letter.match(url, end - len(term)))
            }

        for batch in batches:
            rule, verdict, hard, mild = [], [], [], []
            for url, host_name, path_name in zip(*(column.to_pylist() for column in batch.columns[1:4])):
                hits = found((url or "").lower())
                strong = sum(terms[term] for term in hits)
                fits = longest_rule(by_host, host_name, path_name) if host_name else None
                rule.append(fits)
                verdict.append(action[fits] if fits else "block" if strong or len(hits) - strong >= soft_hits else "allow")
                hard.append(strong)
                mild.append(len(hits) - strong)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(rule, pa.string()), pa.array(verdict, pa.string()), pa.array(hard, pa.int64()), pa.array(mild, pa.int64())],
                names=schema.names,
            )

    url = F.col("url").cast("string")
    return pages.select("page_id", url.alias("url"), host(url).alias("host"), path(url).alias("path")).mapInArrow(run, schema)
