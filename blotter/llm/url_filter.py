"""Allows or blocks web addresses.

Listed rules decide first: a rule such as ``example.com/en/`` fits its host
and all subdomains where the path starts with the rule's path, and the longest
fitting rule wins. The other pages are judged by path templates:

1. Each path becomes a template of its host; segments with digits become ``*``.
2. A name becomes ``*`` too if fewer than one in ``max_branches`` pages of the
   host have it at that level, so each level has few branches.
3. The templates of a host form a tree. A branch at any level whose blocked
   share differs significantly from its siblings' stands on its own; all others
   are merged with what is left of the branch above.
4. A merged branch is blocked if its smoothed share of blocked pages, among the
   labelled ones, reaches ``min_blocked``.

A page's label is the verdict of its rule, or else what is known of its text
(see ``with_text_labels``), so hosts that no rule names are judged as well.

Addresses without ``://`` (null included) have an empty host and path, fit no
rule and are allowed, whatever their text. Pages whose branch has no labelled
page are allowed as well. Paths may have any number of segments. Repeated rows
are judged alike. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.quality_rules import base_failed, measures
from blotter.llm.saving import saved
from blotter.llm.selection import look_up
from blotter.llm.words import let

ALLOW, BLOCK = "allow", "block"


def split_url(url: Column) -> Column:
    """host (A-Z lower-cased) and path of an address, as a struct."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.struct(
        F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` maps ``host/path`` to a
    verdict; they become one expression, which suits up to a few hundred."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = (host == domain) | host.endswith("." + domain)
        found.append(F.when(fits & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def page_text(html: Column) -> Column:
    """The text of a page without markup, head, scripts, styles, menus and
    headings, which often repeat how the text begins."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(head|script|style|nav|h[1-6])\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"<[^>]*>", " ")
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def with_text_labels(pages: DataFrame, max_symbols: float = 0.1) -> DataFrame:
    """page_id, url and ``bad``: whether the text in ``html`` is very short,
    repeats itself or has over ``max_symbols`` symbols a word; null without
    ``html``."""
    measured = pages.select("page_id", "url", "html", measures(page_text(F.col("html"))).alias("m")).select(
        "page_id", "url", "html", "m.*"
    )
    bad = base_failed() | (F.col("n_symbols") > max_symbols * F.col("n_words"))
    return measured.select("page_id", "url", F.when(F.col("html").isNotNull(), bad).alias("bad"))


def _common_names(patterns: DataFrame, max_branches: int) -> DataFrame:
    """For each host the names that its templates keep, a list for each level.
    At most ``max_branches`` names of a level can reach their share of its pages."""
    level = ["host", "level"]
    counted = saved(
        patterns.select("host", "pages", F.posexplode(F.split("pattern", "/")).alias("level", "name"))
        .groupBy(*level, "name").agg(F.sum("pages").alias("n"))
    )
    totals = saved(counted.groupBy(level).agg(F.sum("n").alias("total")))
    common = (F.col("name") != "*") & (F.col("n") * max_branches >= F.col("total"))
    kept = look_up(counted, totals, level).groupBy(level).agg(F.collect_list(F.when(common, F.col("name"))).alias("names"))
    by_level = F.array_sort(F.collect_list(F.struct("level", "names")))
    return saved(kept.groupBy("host").agg(F.transform(by_level, lambda x: x["names"]).alias("names")))


def _judged_templates(templates: DataFrame, prior: float, prior_pages: float) -> DataFrame:
    """host, template and blocked_share. ``templates`` has host, template and
    the numbers of labelled and blocked pages."""
    # A node is the start of a template: the host itself at level 0.
    parts = F.split("template", "/")
    chain = let(parts, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p)), lambda n: F.xxhash64(F.concat_ws("/", F.slice(p, 1, n)))
    ))
    chained = templates.select("*", chain.alias("chain"))
    counts = ["labelled", "blocked"]
    place = ["host", "level", "node"]
    nodes = saved(
        chained.select("host", *counts, "chain", F.posexplode("chain").alias("level", "node"))
        .groupBy(*place).agg(
            F.first(F.get("chain", F.col("level") - 1)).alias("parent"), F.count("*").alias("templates"),
            *[F.sum(c).alias(c) for c in counts],
        )
    )
    above = nodes.select(
        "host", (F.col("level") + 1).alias("level"), F.col("node").alias("parent"),
        F.col("templates").alias("all_templates"), F.col("labelled").alias("all_labelled"), F.col("blocked").alias("all_blocked"),
    )
    others = (F.col("all_blocked") - F.col("blocked") + prior_pages * prior) / (
        F.col("all_labelled") - F.col("labelled") + prior_pages
    )
    # Two standard errors from its siblings, a branch stands on its own. An only
    # child is the same branch as its parent.
    gap = F.abs(F.col("blocked") - F.col("labelled") * F.col("others"))
    apart = (F.col("templates") < F.col("all_templates")) & (gap > 2 * F.sqrt(F.col("labelled") * F.col("others") * (1 - F.col("others"))))
    own = saved(
        nodes.join(above, ["host", "level", "parent"]).withColumn("others", others).where(apart)
        .select(*place, F.lit(True).alias("own"))
    )
    # Each template belongs to its deepest branch of this kind, or to the host.
    branch = F.max(F.when(F.col("own"), F.struct("level", "node")))
    placed = saved(
        look_up(chained.select("host", "template", *counts, F.posexplode("chain").alias("level", "node")), own, place)
        .groupBy("host", "template", *counts).agg(branch.alias("branch"))
        .select("host", "template", *counts, F.coalesce("branch.level", F.lit(0)).alias("level"), F.coalesce("branch.node", F.lit(0)).alias("node"))
    )
    share = (F.sum("blocked") + prior_pages * prior) / (F.sum("labelled") + prior_pages)
    pools = saved(placed.groupBy(place).agg(share.alias("blocked_share")))
    return saved(look_up(placed, pools, place).select("host", "template", "blocked_share"))


def judge_pages(
    pages: DataFrame,
    rules: Mapping[str, str],
    max_branches: int = 50,
    min_blocked: float = 0.8,
    prior_pages: float = 4.0,
) -> DataFrame:
    """page_id, host, path, rule, verdict, template and blocked_share of every
    page. ``pages`` has page_id and url, and may have ``bad``: whether the page
    is known to deserve blocking, null where unknown."""
    bad = F.col("bad") if "bad" in pages.columns else F.lit(None).cast("boolean")
    parts = pages.select("page_id", bad.alias("bad"), split_url(F.col("url")).alias("u")).select("page_id", "bad", "u.*")
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    # Digits mark a variable segment at once, so few patterns are left to count.
    pattern = F.when(F.col("host") != "", F.regexp_replace("path", r"[^/]*\d[^/]*", "*"))
    parts = saved(parts.select("page_id", "host", "path", "rule", listed.alias("listed"), "bad", pattern.alias("pattern")))
    patterns = parts.where("pattern is not null").groupBy("host", "pattern").agg(F.count("*").alias("pages"))
    template = F.transform(
        F.split("pattern", "/"),
        lambda name, level: F.when(F.array_contains(F.get("names", level), name), name).otherwise(F.lit("*")),
    )
    shaped = saved(look_up(parts, _common_names(patterns, max_branches), ["host"]).select(
        "page_id", "host", "path", "rule", "listed", F.array_join(template, "/").alias("template"),
        F.coalesce(F.col("listed") == BLOCK, F.col("bad")).alias("label"),
    ))
    templates = saved(shaped.where("template is not null").groupBy("host", "template").agg(
        F.count("label").alias("labelled"), F.count_if("label").alias("blocked")
    ))
    labelled, blocked = templates.agg(F.sum("labelled"), F.sum("blocked")).first()
    # At most one half, so that nothing is blocked without labelled pages.
    prior = min(0.5, (blocked or 0) / max(1, labelled or 0))
    judged = _judged_templates(templates, prior, prior_pages)
    method = F.when(F.col("blocked_share") >= min_blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return look_up(shaped, judged, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("listed", method).alias("verdict"),
        "template", "blocked_share",
    )
