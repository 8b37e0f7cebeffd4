"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies. For the remaining 0.3, each
document is assigned an inclusion probability and ranked by the ratio of its random odds to its inclusion odds, and
documents are sampled in rank order. Like the target, the sample size is measured in words rather than documents.

Only sizes and ranks are shuffled. The rank cutoff is found with successively finer histograms, so no task ever sorts
a whole source, and the per-source statistics stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.words import iter_text_chunks, to_utf8_bytes
from starwright.operators.joins import skew_join
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import project
from starwright.scratch import materialize

# Ranks are fixed-point log odds ratios. Each histogram pass resolves more bits, and the last resolves all of them.
_RANK_FRACTION_BITS = 44
_UNRESOLVED_BITS = (39, 27, 0)
_PROBABILITY_EPSILON = 1e-18


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""

    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(text.split())
                for _, chunk in iter_text_chunks(texts)
                for text in chunk
            ],
            pa.int64(),
        )

    return count_words(to_utf8_bytes())


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("unnamed", F.col("source").isNull())
    )
    numbered = number_rows(sources, "place", first=0, order=["unnamed", "source"])
    return project(
        numbered,
        source="source",
        weight=F.lit(list(cycle))[(F.col("place") % len(cycle)).cast("int")],
    )


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``documents (doc_id, source, size)``.

    A budget of ``share`` times the total size is split across sources by ``weights (source, weight)``. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed by weight to sources with spare
    capacity. The size allocated to a source is within half a document of its target. Within a source, the probability
    of one extra copy is proportional to ``preference``, which is uniform by default. The result is deterministic for
    the same rows and ``seed``, regardless of partitioning or row order.

    Null is treated as a regular source. Sources without a positive weight get no copies, and multiple weights for a
    source are summed. Rows with a null or non-positive size get no copies, and a null preference counts as 0. Rows
    with the same id, source, size and preference share one random draw, so they are sampled as one document. Each
    input row produces one output row.
    """
    prepared = project(
        documents,
        row=F.struct("*"),
        group=_null_safe_source_key(),
        size=F.greatest(F.col("size").cast("bigint"), F.lit(0)),
        preference=F.greatest(
            F.lit(1.0) if preference is None else preference.cast("double"), F.lit(0.0)
        ),
        draw=(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5)
        / 2**52,
    )
    sizes = materialize(prepared.drop("row"), "sizes")
    quotas = materialize(_compute_quotas(sizes, weights, share, max_copies), "quotas")
    sampling_plan = materialize(
        quotas.join(_find_rank_cutoffs(sizes, quotas), "group", "left"), "quotas"
    )

    extra_copy = F.coalesce(_sampling_rank() <= F.col("last_rank"), F.lit(False)).cast(
        "int"
    )
    copies = F.when(F.col("size") > 0, F.col("certain") + extra_copy).otherwise(0)
    row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
    )
    return project(
        skew_join(prepared, sampling_plan, ["group"]),
        row=row.withField("copies", copies),
    ).select("row.*")


def mix_documents(
    documents: DataFrame, allocate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replicate each document by the copy count from ``allocate``, a configured :func:`allocate_copies`.

    Adds the document's ``size`` in words and a 1-based ``copy`` index.
    """
    sized = project(
        documents,
        document=F.struct("*"),
        doc_id="doc_id",
        source="source",
        size=word_count(),
    )
    copies = allocate(sized).select(
        "document", "size", F.posexplode(F.array_repeat(F.lit(True), "copies"))
    )
    document = (
        F.col("document")
        .withField("size", F.col("size"))
        .withField("copy", F.col("pos") + 1)
    )
    return project(copies, document=document).select("document.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies (``certain``), remaining size (``wanted``) and sampling rate."""
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_null_safe_source_key().alias("group"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so the result doesn't depend on row order.
        F.sum((F.col("size") * F.col("preference")).cast("decimal(28, 9)"))
        .cast("double")
        .alias("mass"),
    )
    sources = materialize(sources.join(source_weights, "group", "left"), "sources")

    capacity = F.col("source_size") * float(max_copies)
    target_per_weight = _solve_target_per_weight(sources, capacity, share)
    target = F.when(
        F.col("weight").isNotNull(),
        F.least(capacity, F.col("weight") * target_per_weight),
    ).otherwise(0.0)
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    return (
        sources.withColumn("target", target)
        .withColumn("certain", guaranteed_copies)
        .withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size"))
        .select(
            "group",
            "source_size",
            "target",
            "certain",
            "wanted",
            F.try_divide("wanted", "mass").alias("rate"),
        )
    )


def _solve_target_per_weight(
    sources: DataFrame, capacity: Column, share: float
) -> float:
    """Find the target per unit of weight by water-filling: raise it until the set of capped sources is stable."""
    target_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * target_per_weight >= capacity
        total_size, capped_size, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if uncapped_weight is None:
            return math.inf
        if capped_count <= prev_capped_count:
            return target_per_weight
        target_per_weight = (share * total_size - (capped_size or 0)) / float(
            uncapped_weight
        )
        prev_capped_count = capped_count


def _sampling_rank() -> Column:
    """Return the log ratio of random odds to inclusion odds. Documents with inclusion probability 1 rank first."""
    probability = F.coalesce(F.col("rate") * F.col("preference"), F.lit(0.0))
    inclusion_odds = F.greatest(probability, F.lit(_PROBABILITY_EPSILON)) / F.greatest(
        1 - probability, F.lit(_PROBABILITY_EPSILON)
    )
    random_odds = F.col("draw") / (1 - F.col("draw"))
    return F.floor(F.log(random_odds / inclusion_odds) * 2**_RANK_FRACTION_BITS)


def _find_rank_cutoffs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source that needs sampling, find the ``last_rank`` whose cumulative size is closest to ``wanted``."""
    sample_quotas = quotas.filter(F.col("wanted") > 0)
    candidates = skew_join(sizes.filter(F.col("size") > 0), sample_quotas, ["group"])
    candidates = project(
        candidates, group="group", wanted="wanted", rank=_sampling_rank(), size="size"
    )
    for unresolved_bits in _UNRESOLVED_BITS:
        candidates = candidates.withColumn("bin", F.shiftright("rank", unresolved_bits))
        bins = candidates.groupBy("group", "wanted", "bin").agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("group").orderBy("bin")
        ) - F.col("size")
        bins = bins.withColumn("wanted", F.col("wanted") - preceding_size)
        cutoff_bin = materialize(
            bins.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size"))),
            "bins",
        )
        candidates = skew_join(
            candidates.drop("wanted"), cutoff_bin.drop("size"), ["group", "bin"]
        )
    exclude_cutoff_bin = (2 * F.col("wanted") < F.col("size")).cast("int")
    return project(
        cutoff_bin, group="group", last_rank=F.col("bin") - exclude_cutoff_bin
    )
