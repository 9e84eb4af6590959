"""URL filter: listed rules, and a tree of path templates that judges what no rule covers.

The paths of a host form a tree, level by level. A step that is common under its
parent stays a branch of its own; all others, such as article numbers, are
variable and share the wildcard ``*``. Branches that do not differ significantly,
neither in their share of blocked pages nor in how many pages end there, are
merged, as in ``/de|fr/*``. The pages that a rule covers serve as labels: a
template is rejected if nearly all of its labelled pages are blocked, after
smoothing towards the share of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize

ALLOW, BLOCK = "allow", "block"
BROADCAST_ROWS = 100_000


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.when(url.contains("://"), F.regexp_replace(url, r"(?s)\A.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The name and verdict of the longest rule that fits the columns host and path, or null.

    Rules become one expression, so there should be dozens of them, not millions.
    """
    own = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r))
    ]
    return F.coalesce(*own, F.lit(None).cast("struct<name:string,verdict:string>"))


def _attach(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, which is broadcast only if it has few rows.

    A larger table is joined by a shuffle, where adaptive execution splits the rows of a hot host.
    """
    table = materialize(table)
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, keys, "left")


def _differ(share: str, weight: str, z: float, beside: Window) -> Column:
    """Whether a share differs from that of the branch before by more than ``z`` standard errors."""
    n, m = F.col(weight), F.lag(weight).over(beside)
    pooled = (F.col(share) * n + F.lag(share).over(beside) * m) / (n + m)
    return F.abs(F.col(share) - F.lag(share).over(beside)) > z * F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))


def branches(rows: DataFrame, level: int, support: int, common: float, prior: float, z: float) -> DataFrame:
    """The common steps at ``level`` under each host and template, with the name of the branch that they belong to.

    A step is common if ``support`` pages and the share ``common`` of its parent's pages have it, so a parent
    has at most 1 / common of them.
    """
    node = ["host", "template"]
    sums = lambda *names: [F.sum(n).alias(n) for n in names]
    steps = rows.where(F.size("steps") > level).select(
        *node, F.get("steps", F.lit(level)).alias("step"), F.lit(1).alias("pages"), (F.size("steps") == level + 1).cast("int").alias("ends"),
        F.col("blocked").isNotNull().cast("int").alias("labelled"), F.coalesce("blocked", F.lit(0)).alias("blocked"),
    )
    steps = steps.groupBy(*node, "step").agg(*sums("pages", "ends", "labelled", "blocked"))
    parents = steps.groupBy(node).agg(F.sum("pages").alias("all_pages"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    found = steps.where(F.col("pages") >= support).join(parents, node).where(F.col("pages") >= common * F.col("all_pages"))
    # A branch with few labels is taken to be like its parent.
    expected = F.when(F.col("all_labelled") > 0, F.col("all_blocked") / F.col("all_labelled")).otherwise(0.5)
    found = found.withColumn("weight", F.col("labelled") + prior).withColumn("end_share", F.col("ends") / F.col("pages"))
    found = found.withColumn("blocked_share", (F.col("blocked") + prior * expected) / F.col("weight"))
    order = Window.partitionBy(*node).orderBy("blocked_share", "end_share", "step")
    apart = _differ("blocked_share", "weight", z, order) | _differ("end_share", "pages", z, order)
    found = found.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    found = found.withColumn("merged", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    alike = F.sort_array(F.collect_list("step").over(Window.partitionBy(*node, "merged")))
    return found.select(*node, "step", F.array_join(alike, "|").alias("branch"))


def judge(
    pages: DataFrame, rules: Sequence[Rule], depth: int = 8, support: int = 5, common: float = 0.02,
    prior: float = 5.0, z: float = 2.0, reject: float = 0.8,
) -> DataFrame:
    """The verdict (``allow`` or ``block``) on every page's URL.

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (the rule's, else the template's), template, and purity, the
    smoothed share of blocked pages among the template's labelled ones. A
    template is rejected from a purity of ``reject`` on. What follows the first
    ``depth`` - 1 steps of a path counts as one step. A URL that is null or has no
    ``://`` has an empty host and path. Repeated rows come back as they are, and
    columns other than page_id and url play no part.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(rules))
    blocked = F.when(F.col("found").isNotNull(), (F.col("found.verdict") == BLOCK).cast("int"))
    rows = materialize(rows.select(
        "page_id", "host", "path", F.col("found.name").alias("rule"), blocked.alias("blocked"),
        F.split("path", "/", depth + 1).alias("steps"), F.lit("").alias("template"),
    ))
    levels, base = rows.agg(F.max(F.size("steps")), F.coalesce(F.avg("blocked"), F.lit(0.0))).first()
    for level in range(1, levels or 0):
        known = branches(rows, level, support, common, prior, z)
        rows = _attach(rows.withColumn("step", F.get("steps", F.lit(level))), known, ["host", "template", "step"])
        longer = F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))
        rows = materialize(rows.withColumn("template", F.when(F.size("steps") > level, longer).otherwise(F.col("template"))).drop("step", "branch"))
    purity = (F.coalesce(F.sum("blocked"), F.lit(0)) + prior * base) / (F.count("blocked") + prior)
    rows = _attach(rows, rows.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"])
    verdict = F.when(F.coalesce(F.col("blocked") == 1, F.col("purity") >= reject), BLOCK).otherwise(ALLOW)
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
