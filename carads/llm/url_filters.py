"""Block and allow rules for URLs that also hold for their aliases.

URLs that redirect to each other, or name each other as the canonical address, are one page.
Connected components over such links carry a block from any address of a page to all others,
unless one of them is explicitly allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.llm.components import connected_components
from carads.llm.hot_keys import join_hot
from carads.llm.revisits import canonical_url
from carads.session import reliable_checkpoint

_TARGETS = (
    r"""(?is)<link\b(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*\shref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)


class Rule(NamedTuple):
    """Holds for a host with its subdomains and for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule: string, allow: boolean>``, or null."""
    host, path = url_host(url), url_path(url)
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow")))
            for rule in sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, allow: boolean>"))


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: every page's ``url`` with the addresses that its ``html`` names as canonical or forwards to.

    Null URLs and pages without such an address give no link."""
    url = F.col("url")
    found = pages.select(url.alias("a"), F.explode(F.array(*(_absolute(url, F.regexp_extract("html", target, 1)) for target in _TARGETS))).alias("b"))
    return found.filter("a is not null and b is not null and a != b")


def _absolute(url: Column, target: Column) -> Column:
    """``target`` as seen from ``url``; null if empty."""
    target = F.nullif(F.replace(target, F.lit("&amp;"), F.lit("&")), F.lit(""))
    site = F.regexp_extract(url, "^[^/?#]*//[^/?#]*", 0)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^[^/?#]*", 0), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.regexp_replace(url_path(url), "[^/]*$", ""), target)))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, url`` for every row of ``pages`` (``page_id``, ``url``).

    A URL's own longest ``rule`` decides. Without one, it is blocked if ``links`` (``a``, ``b``: redirects
    and canonical links, in any direction) connect it with a blocked address and with no allowed
    one; else it is allowed. Spellings that differ in scheme, ``www.``, fragment, last slash or tracking
    parameters are one address. Addresses in ``links`` need not be in ``pages``. A null URL has an empty host
    and path and is allowed, as is one without ``://``. Repeated rows are judged alike; other columns are ignored.
    """
    named = pages.select("url").unionByName(links.select(F.explode(F.array("a", "b")).alias("url"))).distinct()
    spelled = named.select(F.col("url").alias("a"), canonical_url(F.col("url")).alias("b"))
    groups = connected_components(links.select("a", "b").unionByName(spelled))
    groups = reliable_checkpoint(groups.select(F.col("id").alias("url"), "component", matching_rule(F.col("id"), rules)["allow"].alias("allow")))
    blocked = groups.groupBy("component").agg(F.min("allow").alias("least"), F.max("allow").alias("most")).filter("not least and not most")
    aliases = join_hot(groups.filter("allow is null"), reliable_checkpoint(blocked.select("component")), "component", "left_semi")
    own = pages.select("page_id", "url", matching_rule(F.col("url"), rules).alias("own"))
    found = own.join(aliases.select("url", F.lit(False).alias("alias")), "url", "left")
    verdict = F.when(F.coalesce("own.allow", "alias", F.lit(True)), "allow").otherwise("block")
    return found.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "own.rule",
                        verdict.alias("verdict"), "url")
