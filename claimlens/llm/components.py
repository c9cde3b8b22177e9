"""Connected components of a link table, by alternating star contraction.

Each round links every node to the smallest node it can see, first upwards, then
downwards; long chains shrink by a constant factor a round, so the number of rounds
grows with the logarithm of the longest chain.  Minima are pre-aggregated before the
exchange and joined back, so a node with very many links is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import stored


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """``pairs (node, other)`` with the smallest ``other`` of each node as ``least``."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link; ``root`` is the component's smallest node.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and self-links do not matter.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "component_links",
    )
    seen = None
    while True:
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        up = (
            _linked_to_least(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct()
        )
        down = _linked_to_least(up)
        stars = stored(
            down.select("node", F.col("least").alias("other"))
            .union(down.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct(),
            "component_stars",
        )
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return stars.select("node", F.col("other").alias("root"))
        seen = state
