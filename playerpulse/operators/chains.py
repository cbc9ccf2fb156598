"""Page numbering for cursor pagination chains whose links are all known in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.workspace import stage_with_metrics

REQUEST_KEY = ("appid", "request_cursor")


def assign_page_numbers(start_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a 1-based ``page_no`` to every ``(appid, request_cursor)`` reachable from ``start_pages``.

    ``links`` holds the ``next_cursor`` of each page that has one. Each iteration follows the links from all pages
    numbered so far, then doubles their stride (pointer jumping), so a chain of a million pages takes twenty
    iterations, each distributed across the cluster. A page revisited through a cycle keeps its first number.
    """
    pages = _merge(
        start_pages.select(*REQUEST_KEY, F.lit(1).alias("page_no")),
        links.select(*REQUEST_KEY, "next_cursor"),
    )
    stride = max_page_no = 1
    while max_page_no == stride:
        numbered = pages.filter(all_not_null("page_no"))
        next_pages = numbered.filter(all_not_null("next_cursor")).select(
            "appid", "next_cursor", F.col("page_no") + stride
        )
        edges = pages.filter(all_not_null("next_cursor")).drop("page_no")
        two_hop_edges = edges.withColumnRenamed("next_cursor", "via").join(
            edges.withColumnRenamed("request_cursor", "via"), ["appid", "via"]
        )
        merged = _merge(
            numbered.select(*REQUEST_KEY, "page_no").union(next_pages), two_hop_edges
        )
        pages, (max_page_no,) = stage_with_metrics(merged, F.max("page_no"))
        stride *= 2
    return pages.filter(all_not_null("page_no")).drop("next_cursor")


def _merge(page_numbers: DataFrame, links: DataFrame) -> DataFrame:
    return (
        page_numbers.unionByName(links, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min("page_no").alias("page_no"), F.max("next_cursor").alias("next_cursor")
        )
    )
