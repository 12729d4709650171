"""Resample sources to target mixture weights using only DataFrame operations.

A source's target word count determines the sampling rate of its documents, for example 1.4.
The integer part gives guaranteed copies. The fractional part is resolved by pivotal sampling
(Deville and Tillé, 1998): two undecided documents randomly transfer expected word count without
bias until one is selected or rejected, and the other is paired with the next document. This runs
within the small nodes of a tree, each passing its one undecided document to its parent, so a
source is never collected in groups larger than one node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import bind, pack_rows, row_key, text_or_empty, written
from touchline.operators.joins import union_by_name
from touchline.operators.sequences import with_global_row_number, sums_before

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = with_global_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("rank_no") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def build_mixing_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``size``, ``source_size``, source ``target`` and ``copies``.

    Sizes are word counts. ``budget_share`` of the total is allocated to sources by ``weights``, a table
    of ``source`` and ``weight``. Targets are capped at ``max_copies`` times the source size, and the excess
    is redistributed. Each source's sampled word count is within half a document of its target.

    Null is treated as a regular source. Sources without a weight and texts without words get zero
    copies. Duplicate rows all count towards sizes and are sampled together as one document. The plan
    is deterministic for the same rows and seed.
    """
    size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    doc_sizes = written(
        documents.select(row_key("source").alias("key"), stratum, size.alias("size"))
    )
    sources = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    weighted = sources.join(
        weights.groupBy(stratum).agg(F.sum("weight").alias("weight")), "stratum", "left"
    )
    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_copies)
    )
    targets = written(
        _with_targets(weighted, budget_share, max_copies).withColumn("rate", rate)
    )

    candidates = (
        doc_sizes.groupBy("key", "stratum")
        .agg(F.sum("size").alias("size"))
        .join(
            targets.select("stratum", "members", (F.col("rate") % 1).alias("chance")),
            "stratum",
        )
        .filter("size > 0 AND chance > 0")
    )
    sampled_keys = pivotal_sample(
        candidates, targets.agg(F.max("members")).first()[0] or 0, seed
    )
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.zeroifnull("extra")
    ).otherwise(0)
    return (
        doc_sizes.join(sampled_keys.withColumn("extra", F.lit(1)), "key", "left")
        .join(targets, "stratum")
        .select(
            "key",
            "key.doc_id",
            "size",
            "source_size",
            "target",
            copies.cast("int").alias("copies"),
        )
    )


def mixed(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as :func:`build_mixing_plan` specifies."""
    plan = build_mixing_plan(documents, weights, budget_share, max_copies, seed)
    copy_counts = plan.filter("copies > 0").select("key", "copies").distinct()
    return (
        pack_rows(documents, row_key("source"))
        .join(copy_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def pivotal_sample(
    items: DataFrame, max_members: int, seed: int, fan_in: int = 64
) -> DataFrame:
    """Sample each ``key`` with inclusion probability ``chance``, preserving each ``stratum``'s expected size.

    ``items`` also needs ``size`` and ``members``, an upper bound on the stratum's item count that
    must not exceed ``max_members``. The last undecided item at the root of each stratum's tree is
    rounded to the nearest outcome; all others are sampled without bias.
    """
    leaf = F.pmod(F.xxhash64(F.lit(seed), "key"), F.ceil(F.col("members") / fan_in))
    item = F.struct(
        "key",
        F.col("size").cast("double").alias("size"),
        (F.col("size") * F.col("chance")).alias("mass"),
    )
    undecided = items.select("stratum", leaf.alias("node"), item.alias("item"))
    selected, level = [], 0
    while level == 0 or fan_in**level < max_members:
        level += 1
        sort_key = _deterministic_uniform(F.col("item.key"), seed, -level)
        sorted_items = F.sort_array(
            F.collect_list(F.struct(sort_key.alias("turn"), "item"))
        )
        nodes = undecided.groupBy("stratum", "node").agg(
            sorted_items["item"].alias("items")
        )
        nodes = written(
            nodes.select(
                "stratum",
                "node",
                _run_pivotal_round(F.col("items"), seed, level).alias("outcome"),
            )
        )
        selected.append(nodes.select(F.explode("outcome.drawn").alias("key")))
        undecided = nodes.selectExpr(
            "stratum", f"node div {fan_in} AS node", "outcome.undecided AS item"
        )
    return union_by_name(
        [*selected, undecided.filter("2 * item.mass >= item.size").select("item.key")]
    )


def _run_pivotal_round(items: Column, seed: int, level: int) -> Column:
    """Run pivotal sampling on one node, returning the selected keys (``drawn``) and the ``undecided`` item."""

    def build_state(selected_keys: Column, item: Column, mass: Column) -> Column:
        undecided = F.struct(
            item["key"].alias("key"), item["size"].alias("size"), mass.alias("mass")
        )
        return F.struct(selected_keys.alias("drawn"), undecided.alias("undecided"))

    def resolve_pair(state: Column, incoming: Column) -> Column:
        pivot = state["undecided"]
        total = pivot["mass"] + incoming["mass"]

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            selected = build_state(
                F.concat(state["drawn"], F.array(receiver["key"])),
                donor,
                total - receiver["size"],
            )
            return F.when(total >= receiver["size"], selected).otherwise(
                build_state(state["drawn"], receiver, total)
            )

        # Move the pivot's mass to its upper or lower bound, preserving its expected value.
        upper = F.least(total, pivot["size"])
        lower = F.greatest(total - incoming["size"], F.lit(0.0))
        pivot_receives = (
            _deterministic_uniform(incoming["key"], seed, level) * (upper - lower)
            < pivot["mass"] - lower
        )
        return F.when(pivot_receives, transfer_mass(pivot, incoming)).otherwise(
            transfer_mass(incoming, pivot)
        )

    empty_keys = F.slice(F.array(items[0]["key"], F.lit(None)), 1, 0)
    initial_state = bind(
        items[0], lambda first: build_state(empty_keys, first, first["mass"])
    )
    return F.aggregate(F.slice(items, 2, F.size(items)), initial_state, resolve_pair)


def _deterministic_uniform(key: Column, seed: int, salt: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key), 11) / float(
        1 << 53
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: the weight times a common scale factor, limited to the source's cap.

    Sources reach their caps in order of cap-to-weight ratio. Capping a prefix and distributing the
    remaining budget never overestimates the scale and is exact for the correct prefix, so the maximum is used.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = written(
        sources.withColumns(
            {"weight": weight, "cap": F.col("source_size") * max_copies}
        )
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    eligible = sources.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    prefix_sums = sums_before(
        eligible,
        [],
        ["full_at", "stratum"],
        {"capped_words": "cap", "capped_weight": "weight"},
    )
    scale = F.try_divide(
        budget_share * total_words - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    return sources.withColumn(
        "target",
        F.least(
            "cap", F.col("weight") * (prefix_sums.agg(F.max(scale)).first()[0] or 0.0)
        ),
    )
