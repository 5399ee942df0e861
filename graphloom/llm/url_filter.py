"""Filtering pages by their URL: listed rules first, then rules mined from labels.

Listed rules allow or block a host with its subdomains below a path; the longest that
fits decides. For all other pages, combinations of URL tokens that go with bad labels are
mined by FP-growth and pruned by support and confidence. They are matched through an
inverted index from a token to the rules that need it, inside one projection: a rule
applies when as many of a page's tokens point to it as it has tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.loop import cut

BAD = "label=bad"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens: the host's labels by their place from its end, words of the path, names of parameters."""
    labels = F.reverse(F.split(host, r"\."))
    hosts = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), x))
    words = F.transform(F.regexp_extract_all(_lower(path), F.lit("[a-z]+"), F.lit(0)), lambda x: F.concat(F.lit("path="), x))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), F.lit(1)),
                        lambda x: F.concat(F.lit("query="), x))
    return F.array_distinct(F.concat(hosts, words, names))


def _together(baskets: DataFrame, least: float) -> DataFrame:
    """``(token, item)``: tokens that are on exactly the same pages are one item, joined by line feeds.

    FP-growth lists all subsets of the items that pages share, so a long path that many pages
    have in common must not count as many items. Tokens on fewer than ``least`` pages are left out.
    """
    once = lambda seed: F.sum(F.xxhash64(F.lit(seed), "_id").cast("decimal(38,0)"))
    pages = (baskets.select("_id", F.explode("tokens").alias("token")).filter(~F.contains("token", F.lit("\n")))
             .groupBy("token").agg(F.count(F.lit(1)).alias("n"), once(1).alias("a"), once(2).alias("b")).filter(F.col("n") >= least))
    return (pages.groupBy("n", "a", "b").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
            .select(F.explode("tokens").alias("token"), F.array_join("tokens", "\n").alias("item")))


def mine_rules(pages: DataFrame, labels: DataFrame, url_col: str = "url", id_col: str = "page_id",
               label_id: str = "doc_id", min_support: float = 0.001, min_confidence: float = 0.6,
               min_pages: int = 10) -> list[list[str]]:
    """Item combinations that go with bad labels (low quality or toxic), the shortest ones that suffice.

    An item is a token, or several joined by line feeds that stand for each other because
    labelled pages have all or none of them. ``id_col`` of a page is the id that its label has.
    Support is the share of all labelled pages, so at most ``1 / min_support`` disjoint
    combinations exist whatever the size of the input. On few pages that share is met by chance,
    so ``min_pages`` bad pages are needed too.
    """
    url = F.col(f"`{url_col}`")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = labels.groupBy(F.col(label_id).alias("_label")).agg(F.max(F.coalesce(bad, F.lit(False))).alias("bad"))
    baskets = cut(pages.select(F.col(f"`{id_col}`").alias("_label"), url_tokens(*split_url(url), url).alias("tokens")).join(labelled, "_label")
                  .select(F.monotonically_increasing_id().alias("_id"), "tokens", "bad"))
    n = baskets.count()
    if n < max(min_pages, 1):
        return []
    least = max(min_support, (min_pages - 0.5) / n)  # half a page less, as the product with n is rounded up
    items = (baskets.select("_id", "bad", F.explode("tokens").alias("token")).join(_together(baskets, least * n), "token")
             .groupBy("_id", "bad").agg(F.collect_set("item").alias("items")))
    marked = items.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items"))
    empty = baskets.join(items.select("_id"), "_id", "left_anti").select(F.array(F.when(F.col("bad"), F.lit(BAD)).otherwise(F.lit("label=good"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(marked.unionByName(empty))
    found = model.associationRules.filter(F.get("consequent", F.lit(0)) == BAD).select("antecedent").collect()
    rules: list[list[str]] = []
    for rule in sorted((sorted(r["antecedent"]) for r in found), key=lambda r: (len(r), r)):
        if not any(set(known) <= set(rule) for known in rules):
            rules.append(rule)
    return rules


def matches(tokens: Column, rules: list[list[str]]) -> Column:
    """Whether the distinct ``tokens`` have one of each item of some rule."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[int]] = {}
    items = {item: i for i, item in enumerate(sorted({item for rule in rules for item in rule}))}
    for item, number in items.items():
        for token in item.split("\n"):
            index[token] = number
    number = F.create_map(*[F.lit(x) for pair in index.items() for x in pair])
    known = F.array_intersect(tokens, F.array(*map(F.lit, index)))  # few are, and only those are looked up
    hits = F.array_distinct(F.transform(known, lambda t: F.element_at(number, t)))
    posting: dict[int, list[int]] = {}
    for i, rule in enumerate(rules):
        for item in rule:
            posting.setdefault(items[item], []).append(i)
    rules_of = F.array(*[F.array(*map(F.lit, posting[i])) for i in range(len(items))])
    sizes = F.array(*[F.lit(len(r)) for r in rules])
    found = F.flatten(F.transform(hits, lambda i: F.get(rules_of, i)))
    return F.exists(F.transform(F.array(found), lambda h: F.exists(
        F.array_distinct(h), lambda r: F.size(F.filter(h, lambda x: x == r)) == F.get(sizes, r))), lambda x: x)


def filter_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url",
                id_col: str = "page_id", **mining: float) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, in columns that replace any of the same name.

    ``rules`` are ``(verdict, host, path)``. ``rule`` is the host and path of the one that
    decided, null if none fits; then the mined rules block or allow. ``id_col`` and ``mining``
    are those of ``mine_rules``.
    """
    url = F.col(f"`{url_col}`")
    mined = mine_rules(pages, labels, url_col, id_col, **mining)
    host, path = split_url(url)
    decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):  # longer ones overrule
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        decided = tuple(F.when(fits, F.lit(x)).otherwise(old) for x, old in zip((own_host + own_path, verdict), decided))
    mined_verdict = F.when(matches(url_tokens(host, path, url), mined), "block").otherwise("allow")
    return pages.withColumns({"host": host, "path": path, "rule": decided[0],
                              "verdict": F.coalesce(decided[1], mined_verdict)})
