"""Temperature mixing of sources under a token budget, in built-in functions only."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally.llm.frames import text_or_empty
from tritally.operators.aggregation import compute_running_totals
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import materialize

BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizeHistogram:
    """How many sources have each token total. ``n`` tokens allow at most ``sqrt(2n)`` totals."""

    sources: dict[int, int]

    def mass(self, exponent: float) -> float:
        """The sum of ``tokens ** exponent``, by which the weights are normalized."""
        return math.fsum(
            count * tokens**exponent for tokens, count in self.sources.items()
        )

    def entropy(self, exponent: float) -> float:
        """The entropy of the weights, as a share of that of equal weights."""
        mass = self.mass(exponent)
        sources = sum(self.sources.values())
        weights = (
            (tokens**exponent / mass, count) for tokens, count in self.sources.items()
        )
        nats = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return nats / math.log(sources) if sources > 1 else 1.0

    def oversampling(self, exponent: float) -> float:
        """The weight of the smallest source over its share of the tokens."""
        return min(self.sources) ** (exponent - 1) * self.mass(1) / self.mass(exponent)

    def exponent(self, target_entropy: float, max_oversampling: float) -> float:
        """The largest exponent that reaches the entropy, raised until repetition is in bounds."""
        if not self.sources:
            return 1.0
        even_enough = _bisect(
            lambda x: self.entropy(x) >= target_entropy, safe=0.0, goal=1.0
        )
        return _bisect(
            lambda x: self.oversampling(x) <= max_oversampling, 1.0, even_enough
        )


def _bisect(holds: Callable[[float], bool], safe: float, goal: float) -> float:
    """How far one can go from ``safe`` towards ``goal`` while a monotone condition holds."""
    if holds(goal):
        return goal
    for _ in range(BISECTION_STEPS):
        middle = (safe + goal) / 2
        safe, goal = (middle, goal) if holds(middle) else (safe, middle)
    return safe


def temperature_mixture(
    docs: DataFrame,
    *,
    budget: float = 1.0,
    stretch: bool = False,
    target_entropy: float = 0.999,
    min_gain: float = 0.0,
    max_epochs: float = 4.0,
    block_documents: int = 128,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Draw ``budget`` times the corpus's tokens, with source weights ``share ** exponent``.

    The exponent is lowered from 1 by bisection until the weights have ``target_entropy`` (1 means
    equal weights) and have closed ``min_gain`` of the corpus's own gap to 1, but no further than
    where a source would be read ``max_epochs`` times. With ``stretch``, the budget is then raised
    until the smallest source is read that often. With one epoch, that keeps all but the surplus of
    the larger sources, and sources that are even enough lose nothing.

    A source's documents are hashed into blocks of about ``block_documents``. Each epoch reads the
    blocks in a new keyed permutation, and reading stops before the first document that would
    exceed the source's quota. So no quota is exceeded or missed by a whole document, and no
    document is drawn again before all others of its source were. A source whose first document
    exceeds its quota is not drawn at all.

    Returns ``(id, source, epoch, tokens, position, weight, exponent)`` for every draw. Sorting by
    ``position``, which lies in [0, 1), interleaves the sources at their weights.

    A document has its words plus an end mark as tokens, whatever its length, unless ``tokens``
    says otherwise; it has at least one, so null and empty texts are drawn like others. Null is a
    source of its own. Rows without an id are left out, and each repeat of a row is a document.
    Sources of equal size get equal weights. Other columns are ignored, and an empty table gives no
    rows.
    """
    require_positive(block_documents=block_documents)
    if not (
        0 < budget <= max_epochs and 0 <= target_entropy <= 1 and 0 <= min_gain <= 1
    ):
        raise ValueError(
            "need 0 < budget <= max_epochs, and an entropy and a gain from 0 to 1"
        )
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(text_column), F.lit(r"\S+")) + 1
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.struct(F.col(source_column).alias("name")).alias("source"),
            F.greatest(tokens.cast("long"), F.lit(1)).alias("tokens"),
        ).filter("id IS NOT NULL")
    )
    totals = materialize(
        rows.groupBy("source").agg(
            F.sum("tokens").alias("total"), F.count("*").alias("documents")
        )
    )
    sizes = SourceSizeHistogram(dict(totals.groupBy("total").count().collect()))
    target_entropy = max(target_entropy, min_gain + (1 - min_gain) * sizes.entropy(1))
    exponent = sizes.exponent(target_entropy, max_epochs / budget)
    if stretch and sizes.sources:
        budget = max_epochs / sizes.oversampling(exponent)
    weight = F.try_divide(F.pow("total", exponent), F.lit(sizes.mass(exponent)))
    quota = F.least(
        F.round(weight * budget * sizes.mass(1)), F.col("total") * max_epochs
    )
    block_bits = F.ceil(F.log2(F.ceil(F.col("documents") / block_documents)))
    plan = totals.select(
        "source",
        "total",
        weight.alias("weight"),
        quota.cast("long").alias("quota"),
        F.pow(2, block_bits).cast("long").alias("blocks"),
    )
    planned = SkewAwareLookup(plan, "source", size=sum(sizes.sources.values())).join(
        rows
    )
    return _read_permuted_blocks(planned, seed).select(
        F.col("id").alias(id_column),
        F.col("source.name").alias(source_column),
        "epoch",
        "tokens",
        (F.col("start") / F.col("quota")).alias("position"),
        "weight",
        F.lit(exponent).alias("exponent"),
    )


def _read_permuted_blocks(planned: DataFrame, seed: int) -> DataFrame:
    """Each document once per ``epoch`` that reaches it, with the tokens before it as ``start``."""

    def draw(purpose: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(purpose), *columns)

    rows = planned.withColumn("block", F.pmod(draw("block", "id"), "blocks"))
    epochs = F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) DIV total)")))
    # The blocks number a power of two, so an odd stride visits each of them once.
    stride = F.pmod(draw("stride", "source", "epoch"), "blocks").bitwiseOR(1)
    shift = F.pmod(draw("shift", "source", "epoch"), "blocks")
    turn = F.col("epoch") * F.col("blocks") + (F.col("block") * stride + shift) % F.col(
        "blocks"
    )
    visits = materialize(
        rows.filter("quota > 0")
        .groupBy("source", "total", "quota", "blocks", "block")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("epoch", epochs)
        .select(
            "source",
            "block",
            "epoch",
            turn.alias("turn"),
            "size",
            F.col("size").alias("end"),
        )
    )
    starts = compute_running_totals(visits, "turn", ["end"], by=["source"]).selectExpr(
        "source", "block", "epoch", "end - size AS block_start"
    )
    so_far = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(draw("order", "epoch", "id"), "id", "tokens")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(starts, ["source", "block"])
        .withColumn(
            "start",
            F.col("block_start") + F.sum("tokens").over(so_far) - F.col("tokens"),
        )
        .filter("start + tokens <= quota")
    )
