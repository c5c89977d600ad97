"""Allow and block decisions for crawled pages, carried over to their aliases.

A page is judged by the longest rule that fits its host and path. Pages that
no rule fits take the decision of their equivalence class: addresses that
redirect to each other or name each other as their canonical address are the
same resource, and the classes are the connected components of those links.
One explicitly allowed member allows its class; otherwise one blocked member
blocks it; a class without any rule is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import use_checkpoint_folder
from cardpulse.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Links to the address that a page stands for or sends its readers to.
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    address: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]

    def fits(self, host: Column, path: Column) -> Column:
        """The host is the rule's or a subdomain of it, and the path starts with the rule's."""
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """A number for the resource behind a url: scheme and fragment do not matter. Null without a host."""
    after_path = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), F.rtrim(path_of(url), F.lit("/")), after_path))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda taken, step: F.when(step == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1))))
        .when(step == ".", taken)
        .otherwise(F.concat(taken, F.array(step))),
    )
    return F.array_join(steps, "/")


def resolved(target: Column, url: Column) -> Column:
    """The full url of a link ``target`` on the page ``url``; null where it leads to no web address."""
    scheme, path = F.regexp_extract(url, r"(?s)^(.*?):", 1), path_of(url)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    target_path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(path.contains("/"), F.regexp_extract(path, r"(?s)^(.*/)", 1)).otherwise(F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), target)
        .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None).cast("string"))
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("/"), F.concat(site, without_dots(target_path), rest))
        .otherwise(F.concat(site, without_dots(F.concat(folder, target_path)), rest))
    )


def first_fit(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` (an attribute) of the longest rule that fits; null if none does."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.address), rule.address))
    chosen = [F.when(rule.fits(host, path), F.lit(getattr(rule, value))) for rule in longest_first]
    return F.coalesce(*chosen, F.lit(None).cast("string"))


def alias_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects written in the pages themselves: ``a, b`` address numbers.

    Relative links are resolved against the page's own url; ``<base>`` tags are not read.
    """
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_URL, 1),
    )
    links = pages.select(F.col("url").cast("string").alias("url"), F.explode(targets).alias("target")).filter("target != ''")
    own, target = address_of(F.col("url")), address_of(resolved(F.col("target"), F.col("url")))
    return links.select(own.alias("a"), target.alias("b")).dropna().filter("a != b").distinct()


def judge_pages(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None) -> DataFrame:
    """Each page's ``page_id, host, path, rule, verdict``; ``rule`` is null where the class decided.

    ``pages`` has ``page_id``, ``url`` and, unless ``links`` (``a, b`` address
    numbers, see :func:`address_of`) is given, ``html``. A page without a url,
    or whose url has no ``://``, has an empty host and path, belongs to no
    class and is allowed. Repeated rows are judged each; other columns are
    left out; an empty table gives no rows.
    """
    use_checkpoint_folder(pages.sparkSession)
    links = alias_links(pages) if links is None else links
    url = F.col("url").cast("string")
    judged = pages.select(
        "page_id", address_of(url).alias("_address"), host_of(url).alias("host"), path_of(url).alias("path")
    )
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumn("rule", first_fit(rules, host, path, "address")).withColumn(
        "_ruled", first_fit(rules, host, path, "verdict")
    )

    # One row per address and class before anything is joined, so an address
    # that very many pages share is a single row here.
    classes = connected_components(links).select(F.col("vertex").alias("_address"), "component")
    decided = judged.filter("_ruled IS NOT NULL AND _address IS NOT NULL").select("_address", "_ruled").distinct()
    addresses = judged.select("_address").dropna().distinct().join(classes, "_address", "left")
    addresses = addresses.withColumn("component", F.coalesce("component", "_address"))
    # min() puts "allow" before "block": an explicit allow takes precedence.
    by_class = addresses.join(decided, "_address").groupBy("component").agg(F.min("_ruled").alias("_class_verdict"))
    inherited = addresses.join(by_class, "component").select("_address", "_class_verdict")
    return judged.join(inherited, "_address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", "_class_verdict", F.lit(ALLOW)).alias("verdict")
    )
