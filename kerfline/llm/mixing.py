"""Mix data sources by target weight, with a cap on the number of epochs per source.

A word budget is allocated to sources in proportion to their weights. Each source is capped at
``max_epochs`` times its size, and any excess is redistributed to the others. Every document is then
repeated once per full epoch of its source, and a seeded sample covers the fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    annotate,
    document_key,
)
from kerfline.llm.common.staging import staged_job
from kerfline.operators.joins import join_groups, lookup
from kerfline.operators.ordering import with_running_aggregates, number_rows
from kerfline.workspace import stage

MAX_EPOCHS = 3

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``weights`` over the sorted sources, nulls last."""
    sources = documents.select("source").distinct()
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    weight_index = (F.col("number") % len(weights)).cast("int")
    weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_words: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies in the mix. The budget defaults to the corpus size.

    Adds or replaces ``size`` (in words), the source's ``source_size`` and ``target``, ``taken``
    (words sampled) and ``copies``. The words sampled per source are within half a document of its
    target and independent of partitioning. A budget above total capacity fills sources to the cap.

    Null is treated as a regular source. Sources without a positive weight in ``weights`` are not
    sampled, and multiple weights for a source are summed. Null or blank text has size 0 and no
    copies. Duplicate rows all count and are sampled together. An empty corpus returns no rows.
    """
    plan = _plan(documents, weights, budget_words, max_epochs, seed)
    return annotate(
        documents,
        plan,
        lambda plan_row: {name: plan_row[name] for name in _PLAN_COLUMNS},
        also_by=("source",),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_words: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by ``plan_mix``, with one row per copy and a zero-based ``epoch``."""
    return annotate(
        documents,
        _plan(documents, weights, budget_words, max_epochs, seed).select(
            *DOCUMENT_KEY, "copies"
        ),
        lambda plan_row: {
            "epoch": F.explode(F.sequence(F.lit(0), plan_row["copies"] - 1))
        },
        keep=lambda plan_row: plan_row["copies"] > 0,
        also_by=("source",),
    )


@staged_job
def _plan(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = (
        documents.select(*document_key("source"), "source", word_count.alias("size"))
        .groupBy(*DOCUMENT_KEY, "source", "size")
        .agg(F.sum("size").alias("words"))
    )
    doc_sizes = stage(doc_sizes, "sizes")
    sample_order = [F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY]
    running_totals = with_running_aggregates(
        doc_sizes, ["source"], sample_order, words_so_far=(F.sum, "words")
    )
    targets = stage(_compute_targets(doc_sizes, weights, budget, max_epochs), "targets")

    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    has_extra_copy = F.col("words_so_far") - F.col("words") / 2 < remaining_words
    copies = F.when(
        F.col("size") > 0, full_epochs + has_extra_copy.cast("long")
    ).otherwise(0)
    return (
        lookup(running_totals, targets, ["source"])
        .withColumns({"copies": copies, "taken": copies * F.col("size")})
        .select(*DOCUMENT_KEY, *_PLAN_COLUMNS)
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = join_groups(source_sizes, weights, ["source"], "left").withColumns(
        {
            "weight": F.coalesce(F.col("weight").cast("double"), F.lit(0.0)),
            "room": F.col("source_size") * float(max_epochs),
        }
    )
    sources = stage(sources, "sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least("room", F.col("weight") * _solve_words_per_weight(sources, budget))
    return sources.select("source", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit of weight for sources below their cap, using water-filling."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("room") <= F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("room"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
