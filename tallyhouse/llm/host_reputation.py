"""Filtering URLs by explicit rules and by what labelled pages say about their hosts.

A host's share of bad pages has a beta prior around that of its registered domain, a domain's around
that of its public suffix, and a suffix's around that of the whole crawl. How tight each prior is
comes from how much siblings differ. Only built-in functions are used.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.corpus import null_to_empty
from tallyhouse.operators.skew import broadcast_if_small, join_summary

# Common public suffixes of two labels. Any other suffix is taken to be the last label alone.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

_LEVELS = ("host", "domain", "suffix")
_DEFAULT_PRIOR_STRENGTH = 4.0
_PRIOR_STRENGTH_RANGE = (1.0, 1000.0)


@dataclass(frozen=True)
class ReputationLevel:
    """The evidence about every host, domain or suffix, and how many pages its prior is worth.

    A name has ``n`` pages, of which ``bad`` are bad. Its parent counts ``share`` of both, which
    shrinks as ``n`` grows, so that one huge host cannot speak for its siblings.
    """

    evidence: DataFrame
    strength: float


@dataclass(frozen=True)
class HostReputation:
    """The fitted hierarchy."""

    levels: Mapping[str, ReputationLevel]
    bad_rate: float
    suffixes: Sequence[str]


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _parse_host_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """The host without user, port and final dot, its registered domain and its public suffix."""
    name = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        labels = when(
            substring_index(name, ".", -count).isin(*suffixes), count
        ).otherwise(labels)
    is_address = name.rlike(r"^([0-9.]+|\[.*\])\z")
    domain, suffix = (
        call_function("substring_index", name, lit("."), -count)
        for count in (labels + 1, labels)
    )
    return {
        "host": name,
        "domain": when(is_address, name).otherwise(domain),
        "suffix": when(is_address, "").otherwise(suffix),
    }


def _estimate_prior_strength(children: DataFrame, parent: Sequence[str]) -> float:
    """The beta prior's weight, from the correlation within children that their spread implies."""
    n, bad = col("n"), col("bad")
    families = children.groupBy(*parent).agg(
        (F.count("*") - 1).alias("freedom"),
        F.sum(n).alias("n"),
        F.sum(bad).alias("bad"),
        F.sum(n * n).alias("n_squares"),
        F.sum(bad * bad / n).alias("bad_squares"),
    )
    variance = bad / n * (1 - bad / n)
    excess = col("bad_squares") - bad * bad / n - variance * col("freedom")
    capacity = variance * (n - col("n_squares") / n - col("freedom"))
    excess, capacity = (
        families.where(col("freedom") > 0).agg(F.sum(excess), F.sum(capacity)).first()
    )
    if capacity is None or capacity < 1e-9:
        return _DEFAULT_PRIOR_STRENGTH
    least, most = _PRIOR_STRENGTH_RANGE
    return max(least, min(most, capacity / excess - 1)) if excess > 0 else most


def fit_host_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> HostReputation:
    """Learn from all rows of ``url`` and ``bad`` (boolean). Rows without a host or an outcome are skipped."""
    lineage = _parse_host_hierarchy(
        _parse_host_and_path(null_to_empty("url"))[0], suffixes
    )
    rows = outcomes.select(
        *(value.alias(name) for name, value in lineage.items()),
        lit(1.0).alias("n"),
        col("bad").cast("double").alias("bad"),
        lit(1.0).alias("share"),
    ).where((col("host") != "") & isnotnull("bad"))

    passed_up = [F.sum(col(name) * col("share")).alias(name) for name in ("n", "bad")]
    levels = {}
    for depth, name in enumerate(_LEVELS):
        counted = broadcast_if_small(rows.groupBy(*_LEVELS[depth:]).agg(*passed_up))
        strength = _estimate_prior_strength(counted, _LEVELS[depth + 1 :])
        rows = counted.withColumn("share", (strength + 1) / (strength + col("n")))
        levels[name] = ReputationLevel(
            rows.select(col(name).alias("name"), "n", "bad", "share"), strength
        )
    n, bad = rows.agg(*passed_up).first()
    return HostReputation(levels, ((bad or 0) + 0.5) / ((n or 0) + 1), suffixes)


def _with_posterior(rows: DataFrame, reputation: HostReputation) -> DataFrame:
    """Add the mean ``bad_rate`` of the host's beta posterior, and the ``pages`` that it is worth."""
    for name, value in _parse_host_hierarchy(col("host"), reputation.suffixes).items():
        evidence = reputation.levels[name].evidence.select(
            "name", struct("n", "bad", "share").alias(f"of_{name}")
        )
        rows = join_summary(rows.withColumn("name", value), evidence, ["name"], "left")

    def count(level: str, field: str) -> Column:
        return coalesce(col(f"of_{level}")[field], lit(0.0))

    def beside(level: str, child: str | None, field: str) -> Column:
        """A level's count without what the child passed up, which would otherwise count twice."""
        return count(level, field) - (
            count(child, field) * count(child, "share") if child else 0
        )

    rate = lit(reputation.bad_rate)
    for level, child in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        strength = reputation.levels[level].strength
        pages = strength + beside(level, child, "n")
        rate = (strength * rate + beside(level, child, "bad")) / pages
    return rows.withColumns({"bad_rate": rate, "pages": pages})


def _match_url_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    fitting = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        rule_host, slash, rule_path = rule.partition("/")
        fits = concat(lit("."), host).endswith(f".{rule_host}") & path.startswith(
            slash + rule_path
        )
        fitting.append(
            when(
                fits, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
            )
        )
    return coalesce(*fitting, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Mapping[str, str],
    max_bad_rate: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` for every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's. The longest decides, and ``block`` among equals. Without
    one, a page is blocked if its host's bad rate is over ``max_bad_rate`` even ``deviations`` posterior
    standard deviations below the mean. An unknown host is judged by its domain and suffix.

    A null ``url``, or one without ``://``, has an empty host and path. Repeated rows are judged
    alike, and other columns are ignored.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule's verdict must be allow or block.")
    host, path = _parse_host_and_path(null_to_empty("url"))
    rated = _with_posterior(
        pages.select("page_id", host.alias("host"), path.alias("path")), reputation
    )
    rate = col("bad_rate")
    fitting = _match_url_rule(col("host"), col("path"), rules)
    bound = greatest(
        rate - deviations * sqrt(rate * (1 - rate) / (col("pages") + 1)), lit(0.0)
    )
    verdict = coalesce(
        fitting["verdict"], when(bound > max_bad_rate, "block").otherwise("allow")
    )
    return rated.select(
        "page_id",
        "host",
        "path",
        fitting["rule"].alias("rule"),
        verdict.alias("verdict"),
        rate,
        bound.alias("bad_rate_bound"),
    )


def derive_page_labels(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """``url`` and ``bad`` for the pages that show a labelled document, where pages have no labels of their own.

    A page shows a document if their longest paragraphs have the same letters. It is bad if most
    such documents are toxic or of low quality.
    """

    def longest_paragraph(text: Column) -> Column:
        paragraphs = split(regexp_replace(text, r"&#?\w+;|[^\p{L}\n&]+|&", ""), "\n")
        longest = array_max(
            transform(paragraphs, lambda text: struct(length(text), text.alias("text")))
        )
        return unhex(md5(nullif(longest["text"], lit("")))).alias("paragraph")

    is_bad = (col("quality") == 0).eqNullSafe(True) | (col("toxic") == 1).eqNullSafe(
        True
    )
    judged = (
        labels.dropna("all", subset=["quality", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    labelled = docs.select("doc_id", longest_paragraph(col("text"))).join(
        judged, "doc_id"
    )
    verdicts = labelled.groupBy("paragraph").agg(
        (avg(col("bad").cast("int")) > 0.5).alias("bad")
    )
    shown = pages.select(
        "url", longest_paragraph(regexp_replace("html", "<[^<>]*>", "\n"))
    )
    matched = join_summary(shown, verdicts, ["paragraph"])
    return matched.select("url", when(isnotnull("paragraph"), col("bad")).alias("bad"))
