"""URL filtering by host rules and a weighted vocabulary.

Rules for a host and its path come first.  Any other URL is searched for
unwanted terms with one Aho-Corasick automaton: a single strict term rejects
it, soft terms only when several different ones occur.  Terms for kinds of
sites are strict in the host and soft elsewhere.  A term counts only where no
letter or digit touches it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject a URL by themselves, wherever they stand.
STRICT_TERMS = (
    "linkfarm", "link-farm", "spamdexing",
    "porn", "porno", "pornstar", "pornstars", "xxx", "hentai", "milf", "milfs", "camgirl", "camgirls", "sexcam", "sexcams", "escort", "escorts",
    "casino", "sportsbook", "sportsbooks",
    "viagra", "cialis", "levitra", "kamagra",
    "warez", "malware", "phishing", "serialz",
)
# Terms that reject a URL when its host is named after them; a path may just be about them, so there they need company.
SITE_TERMS = (
    "spam", "spammer", "spammers", "backlinks",
    "adult", "adults", "sex", "sexy", "nude", "nudes", "erotic", "erotica", "fetish", "nsfw",
    "gambling", "betting", "poker", "slots", "jackpot", "roulette", "blackjack", "baccarat", "bookmaker", "bookmakers",
    "pills", "xanax", "tramadol", "phentermine", "steroids",
    "spyware", "adware", "ransomware", "keylogger", "botnet", "keygen", "keygens",
)
# Terms that need company everywhere.
SOFT_TERMS = (
    "free", "cheap", "bet", "bets", "win", "ads", "track", "tracker", "popup", "bonus", "loan", "loans", "crack", "cracks", "torrent",
    "torrents", "dating", "discount", "promo", "click", "seo", "pharmacy", "meds", "rx", "lottery", "payday",
)
MIN_SOFT_TERMS = 2


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; among equally long ones, the longer host's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def term_counts(url: Column, strict: tuple[str, ...], site: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    """``struct<strict, soft>``: how many different terms count as strict in the URL, and how many others occur."""
    terms = dict.fromkeys(soft, "soft") | dict.fromkeys(site, "site") | dict.fromkeys(strict, "strict")

    @F.arrow_udf("struct<strict:int,soft:int>")
    def count(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        found = ([], [])
        for url in urls.to_pylist():
            text = (url or "").lower()
            host = re.search("://([^/?#]*)", text)
            host_from, host_to = host.span(1) if host else (0, 0)
            every, strong = set(), set()
            for end, term in automaton.iter(text):
                start = end + 1 - len(term)
                if text[end + 1 : end + 2].isalnum() or start and text[start - 1].isalnum():
                    continue
                every.add(term)
                if terms[term] == "strict" or terms[term] == "site" and host_from <= start and end < host_to:
                    strong.add(term)
            found[0].append(len(strong))
            found[1].append(len(every - strong))
        return pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in found], ["strict", "soft"])

    return count(url)


def judge_urls(
    pages: DataFrame,
    rules: tuple[HostRule, ...] = HOST_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    site: tuple[str, ...] = SITE_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    min_soft: int = MIN_SOFT_TERMS,
) -> DataFrame:
    """Allow or block every page by its ``url``.

    Returns page_id, host, path, the rule that decided (null if the vocabulary
    did), the verdict and the numbers of different terms found.  A null or
    empty URL fits no rule and holds no term, so it is allowed.  Repeated rows
    are judged each for itself; other columns are ignored.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), term_counts(url, strict, site, soft).alias("terms"))
    unwanted = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= min_soft)
    return judged.withColumn("fit", host_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
    )
