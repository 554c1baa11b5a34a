"""URL filtering by fixed rules and by each host's record.

A page counts as good or bad by its own text. A host with few pages says little about
itself, so its share of bad pages is shrunk towards that of its registered domain, which
is shrunk towards its suffix, and that towards all pages. Each level is a beta-binomial
model: the parent's share acts like a number of earlier pages, and that number is
estimated from how much the children differ (method of moments). A page is blocked when
the lower bound of its host's bad share is over the limit.

All steps are DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.za")


def host_of(url: Column) -> Column:
    """After the first :// up to /, ? or #, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ? or #; empty if there is no ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.net/en/``, that covers the host or a domain above it and begins the path."""
    found = None
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule) if found is None else found.when(fits, rule)
    return F.lit(None).cast("string") if found is None else found


def looks_bad(html: Column) -> Column:
    """Whether a fifth of a page's words carry strings of symbols; NULL for a page without words."""
    visible = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "), "&(amp|lt|gt);", "&")
    words = F.regexp_count(visible, F.lit(r"\S+"))
    return F.when(words > 0, F.regexp_count(visible, F.lit(r"[#*$%&|!]{2,}(?=\s|$)|(?<=\s)\|(?=\s)")) > 0.2 * words)


def _shrunk(level: DataFrame) -> DataFrame:
    """Adds to each row (bad, n, prior) its posterior share and the strength of its prior.

    The strength is one number per level: with children that differ only by chance it is
    large, with children that differ truly it is small.
    """
    share, p = F.col("bad") / F.col("n"), F.col("prior")
    sums = level.agg(F.sum(F.col("n") * (share - p) ** 2).alias("s"), F.sum(p * (1 - p)).alias("v"),
                     F.sum((F.col("n") - 1) * p * (1 - p)).alias("w")).select(
        # E[n (share - p)^2] = p (1 - p) (1 + (n - 1) / (strength + 1))
        F.coalesce(F.least(F.greatest(F.try_divide("w", F.col("s") - F.col("v")) - 1, F.lit(1.0)),
                           F.lit(1000.0)), F.lit(1000.0)).alias("strength"),
        F.coalesce(F.col("s") <= F.col("v"), F.lit(True)).alias("alike"))
    row = sums.first()
    strength = 1000.0 if row["alike"] else row["strength"]
    return level.withColumn("strength", F.lit(strength)).withColumn(
        "share", (F.col("bad") + p * strength) / (F.col("n") + strength))


def host_reputation(pages: DataFrame) -> DataFrame:
    """The posterior share of bad pages for every host, and its lower bound.

    ``pages`` has host and bad (boolean, NULL for pages not judged). Counts are summed per
    host first, so a host with very many pages costs no more than any other. Returns host,
    n, bad, share and lowest (share less two standard deviations).
    """
    judged = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    labels = F.split("host", r"\.")
    pair = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    long = pair.isin(*LONG_SUFFIXES)
    suffix = F.when(long, pair).otherwise(F.element_at(labels, -1))
    size = F.when(long, 3).otherwise(2)
    hosts = judged.withColumn("suffix", suffix).withColumn("domain", F.array_join(
        F.slice(labels, F.greatest(F.size(labels) - size + 1, F.lit(1)), size), ".")).checkpoint()
    add = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(*add).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    seen = hosts.where("n > 0")
    suffixes = _shrunk(seen.groupBy("suffix").agg(*add).withColumn("prior", F.lit(overall)))
    domains = _shrunk(seen.groupBy("suffix", "domain").agg(*add).join(
        suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    of_domain = hosts.join(domains.select("suffix", "domain", F.col("share").alias("above")), ["suffix", "domain"], "left")
    of_suffix = suffixes.select("suffix", F.col("share").alias("beyond"))  # for domains without a judged page
    known = of_domain.join(of_suffix, "suffix", "left").withColumn("prior", F.coalesce("above", "beyond", F.lit(overall)))
    strength = _shrunk(known.where("n > 0")).select("strength").first()
    k = strength["strength"] if strength else 1000.0
    share = (F.col("bad") + F.col("prior") * k) / (F.col("n") + k)
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + k + 1))
    return known.select("host", "n", "bad", share.alias("share"), (share - 2 * deviation).alias("lowest"))


def judged_urls(pages: DataFrame, rules: dict[str, str], most_bad: float = 0.3) -> DataFrame:
    """Host, path, rule and verdict for every page's address.

    ``pages`` needs page_id, url and html; other columns are ignored. An address that is
    NULL or has no :// has an empty host and path, and is judged with all others like it.
    Returns page_id, host, path, rule, verdict (allow or block) and bad_share.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    record = host_reputation(pages.select(host_of(url).alias("host"), looks_bad(F.col("html")).alias("bad")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return parts.join(record.select("host", "share", "lowest"), "host").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(F.element_at(verdict, F.col("rule")) if rules else F.lit(None),
                   F.when(F.col("lowest") > most_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("bad_share"))
