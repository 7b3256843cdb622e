"""URL filter rules, with decisions carried over to redirect and canonical-link aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import corpus_table, cut

# (verdict, host and path): a rule covers its host and all subdomains, and every path it begins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Query parameters that only tell where a visitor came from. All others may choose the page.
TRACKING = r"^(utm_\w+|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid)(=|$)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The first rule that fits, longest first, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        domain, _, rest = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(f"/{rest}")
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _address(url: Column) -> Column:
    """The page a URL names whatever its scheme, fragment, ``www.``, ending slash, ``.html`` or tracking parameters."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    page = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"(/|\.html)$", ""))
    return F.concat(page, F.when((kept != "") & (page != ""), F.concat(F.lit("?"), kept)).otherwise(""))


def _without_dots(place: Column) -> Column:
    """A path without its ``.`` and ``..`` steps; ``..`` never leaves the root."""
    steps = F.split(place, "/")
    # A last step of dots names a folder, whose path ends in a slash.
    steps = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, F.lit(1), F.greatest(F.lit(1), F.size(done) - 1)))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.array_join(walked, "/")


def resolve(base: Column, link: Column) -> Column:
    """The absolute URL that ``link`` names on a page at ``base`` (RFC 3986); null if it names no page of a host."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(base), r"(?s)^/(.*/)?", 1))
    full = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), F.lit(None))
        .when(link.startswith("//"), F.concat(F.substring_index(site, "//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path(base), link))
        .when((link == "") | link.startswith("#"), base)
        .otherwise(F.concat(site, folder, link))
    )
    before, after = F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), F.regexp_extract(full, r"(?s)^[^?#]*(.*)", 1)
    return F.concat(before, _without_dots(path(full)), after)


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between addresses: from each page to its canonical link and its redirect, whose URL is ``target``.

    Links are read from the ``html`` of ``pages``. Relative ones are resolved
    against the page's URL, or its ``<base>`` if it has one.
    """
    tag = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    base = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"

    def link(pattern: str) -> Column:
        return F.struct(F.regexp_extract("html", pattern, 1).alias("link"), F.regexp_extract("html", base, 1).alias("base"))

    # A short search is much cheaper than the patterns, which few pages need.
    links = F.array(
        F.when(F.col("html").rlike("(?i)canonical"), link(tag)),
        F.when(F.col("html").rlike("(?i)http-equiv"), link(refresh)),
    )
    linked = pages.where("html is not null and url is not null").select("url", F.explode(links).alias("found")).where("found.link <> ''")
    plain = [F.regexp_replace(f"found.{name}", "&(amp|#38|#x26);", "&") for name in ("link", "base")]
    targets = linked.select("url", resolve(resolve(F.col("url"), plain[1]), plain[0]).alias("target"))
    return targets.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"), "target").where("a <> '' and b <> ''")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, edges: DataFrame | None = None) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. A page that no rule fits follows its
    aliases: the pages of the same address and all that redirects and
    canonical links (``edges``, by default read from the pages) connect with
    it, directly or through others. A link's target counts even if it is no
    page of the table, provided the edges name its URL as ``target``. If a rule allows any of them the page is
    allowed, else if a rule blocks any it is blocked, else it is allowed. A
    null URL or one without ``://`` has an empty host and path, and no aliases.
    Rows are neither merged nor dropped; other columns are ignored.
    """
    edges = cut(alias_edges(pages)) if edges is None else edges
    groups = connected_components(edges)
    url = F.col("url")
    judged = cut(
        pages.select("page_id", host(url).alias("host"), path(url).alias("path"), _address(url).alias("address"))
        .withColumn("own", _longest_rule(rules))
        .join(groups.select(F.col("node").alias("address"), "component"), "address", "left")
        .select("page_id", "host", "path", "own.*", F.coalesce("component", F.nullif("address", F.lit(""))).alias("site"))
    )
    # Votes are combined before the shuffle, and only pages without a rule of their own need them.
    cast = judged.where("rule is not null and site is not null").select("site", "verdict")
    if "target" in edges.columns:
        aims = edges.select("b", host(F.col("target")).alias("host"), path(F.col("target")).alias("path"))
        aims = aims.select("b", _longest_rule(rules)["verdict"].alias("verdict")).where("verdict is not null")
        aims = aims.join(groups.withColumnRenamed("node", "b"), "b", "left")
        cast = cast.unionByName(aims.select(F.coalesce("component", "b").alias("site"), "verdict"))
    votes = cast.groupBy("site").agg(F.min("verdict").alias("of_aliases"))
    ruled = judged.where("rule is not null").select("page_id", "host", "path", "rule", "verdict")
    open_ = judged.where("rule is null").join(votes, "site", "left")
    return ruled.unionByName(
        open_.select("page_id", "host", "path", "rule", F.coalesce("of_aliases", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page of the pages table."""
    return judge_urls(corpus_table(spark, root, "pages"))
