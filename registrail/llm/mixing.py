"""Mix sources to target weights using hierarchical token budgets.

The corpus is a tree of domains, languages and sources. A token budget is allocated top-down by
weight. A node's shortfall is redistributed to its siblings, and only what they cannot cover is
redistributed to the parent's siblings. Each leaf then samples its documents in epochs, each a
seeded random permutation, until it reaches its quota.

A leaf's quota reduces to a number of full epochs plus a cutoff in the final one, which is found by
iteratively refining a histogram. As a result, only aggregates are shuffled, no leaf is sorted
regardless of skew, and the documents themselves are selected with a filter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from registrail.llm.corpus import (
    WORD_PATTERN,
    wrap_in_row_struct,
    document_key,
    sanitize_text,
)
from registrail.sources.files import from_rows
from registrail.sources.scratch import materialize

Path = tuple[str, ...]

LEVELS = ["domain", "lang", "source"]
WILDCARD = "*"
# The tree is held in driver memory and its leaves are broadcast. Larger trees are rejected rather
# than truncated.
MAX_LEAVES = 500_000
# Additional leading bits of the 64-bit sort key that each histogram pass resolves.
HISTOGRAM_BITS = 8


@dataclass(frozen=True)
class Mixture:
    """Configuration for the mixed corpus.

    ``weights`` sets each node's weight relative to its siblings, defaulting to 1. Keys are node
    paths such as ``("web", "en")``, or ``(WILDCARD, "en")`` to match under any parent.
    ``domains`` maps sources to domains; unmapped sources go to ``other_domain``. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is
    used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights and budgets must not be negative, and one epoch is the least"
            )

    def weight(self, path: Path) -> Fraction:
        wildcard_path = (*[WILDCARD] * (len(path) - 1), path[-1])
        return Fraction(self.weights.get(path, self.weights.get(wildcard_path, 1)))


def allocate_quotas(
    leaf_tokens: Mapping[Path, int], mixture: Mixture
) -> dict[Path, int]:
    """Return each leaf's token quota, given its token count per epoch."""
    capacity = defaultdict(int)
    children = defaultdict(set)
    for leaf, tokens in leaf_tokens.items():
        prefixes = [leaf[: depth + 1] for depth in range(len(leaf))]
        if all(map(mixture.weight, prefixes)):
            for node in prefixes:
                capacity[node] += tokens * mixture.max_epochs
                children[node[:-1]].add(node)
    quotas = dict.fromkeys(leaf_tokens, 0)

    def allocate(parent: Path, budget: int) -> None:
        if parent in quotas:
            quotas[parent] = budget
        # Visit the most capacity-constrained nodes first so their siblings absorb any shortfall.
        nodes = sorted(
            children[parent], key=lambda n: (capacity[n] / mixture.weight(n), n)
        )
        remaining_weight = sum(map(mixture.weight, nodes))
        for node in nodes:
            quota = min(
                capacity[node],
                math.ceil(budget * mixture.weight(node) / remaining_weight),
            )
            allocate(node, quota)
            budget = budget - quota
            remaining_weight = remaining_weight - mixture.weight(node)

    budget = mixture.total_tokens
    allocate(
        (),
        (
            round(mixture.corpus_share * sum(leaf_tokens.values()))
            if budget is None
            else budget
        ),
    )
    return quotas


def select_epochs(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with domain, lang, source and ``leaf_quota``.

    ``row`` is a struct of all input columns, whatever their names. A leaf's read order is ``epoch``,
    then ``draw``. ``taken_tokens`` is less than ``n_tokens`` only for the document that reaches the
    quota, regardless of its length, so a trainer that truncates there meets the quota exactly.

    ``tokens`` is a document's token count. It defaults to the word count plus one end token, so a
    null or empty text counts as one. A null language or source becomes "". Duplicate rows all count
    and are kept or dropped together, even if that exceeds the quota. Empty input returns no rows.
    """
    tokens = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)) + 1
        if tokens is None
        else tokens
    )
    pairs = [lit(name) for pair in mixture.domains.items() for name in pair]
    domain = (
        try_element_at(create_map(*pairs), sanitize_text("source"))
        if pairs
        else lit(None)
    )
    rows = wrap_in_row_struct(
        docs,
        domain=coalesce(domain, lit(mixture.other_domain)),
        lang=sanitize_text("lang"),
        source=sanitize_text("source"),
        key=document_key(),
        n_tokens=greatest(tokens.cast("long"), lit(0)),
    )
    plan = _plan_leaves(materialize(rows.drop("row")), mixture)
    in_last_epoch = coalesce(
        _epoch_sort_key(mixture, "whole_epochs") <= col("last_draw"), lit(False)
    )
    reaches_quota = expr("epoch = whole_epochs AND draw = last_draw")
    return (
        rows.join(broadcast(plan), LEVELS)
        .withColumn("uses", col("whole_epochs") + in_last_epoch.cast("int"))
        .filter("uses > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("uses") - 1)))
        .withColumn("draw", _epoch_sort_key(mixture, "epoch"))
        .withColumn(
            "taken_tokens", least("n_tokens", when(reaches_quota, plan.tokens_left))
        )
        .select(
            "row", *LEVELS, "epoch", "draw", "n_tokens", "taken_tokens", "leaf_quota"
        )
    )


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return the mixed corpus, with one untruncated document per row of ``select_epochs``."""
    return select_epochs(docs, mixture, tokens).select("row.*")


def _plan_leaves(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's quota, ``whole_epochs`` and partial-epoch cutoff (``last_draw``)."""
    leaves = (
        token_counts.groupBy(*LEVELS)
        .agg(F.sum("n_tokens"), count("*"))
        .take(MAX_LEAVES + 1)
    )
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"The tree has over {MAX_LEAVES} leaves; name coarser sources")
    leaf_tokens = {tuple(leaf): tokens for *leaf, tokens, _ in leaves}
    quotas = from_rows(
        token_counts.sparkSession,
        [
            (*leaf, quota, *divmod(quota, max(leaf_tokens[leaf], 1)))
            for leaf, quota in allocate_quotas(leaf_tokens, mixture).items()
        ],
        StructType.fromDDL(
            "domain string, lang string, source string, "
            "leaf_quota long, whole_epochs int, tokens_left long"
        ),
    )
    # Sort keys are uniform, so histograms only need enough bits to separate the documents of the
    # largest leaf.
    bits = max((n_docs for *_, n_docs in leaves), default=0).bit_length()
    plan = quotas.withColumn("cell", lit(0))
    prev_cell = lit(0)
    for prefix_bits in (*range(HISTOGRAM_BITS, bits, HISTOGRAM_BITS), 64):
        cell = shiftright(_epoch_sort_key(mixture, "whole_epochs"), 64 - prefix_bits)
        candidates = token_counts.join(broadcast(plan), LEVELS).filter(
            col("cell") == prev_cell
        )
        cutoffs = _find_cutoff_cell(candidates.withColumn("cell", cell))
        plan = materialize(quotas.drop("tokens_left").join(cutoffs, LEVELS, "left"))
        prev_cell = cell
    return plan.withColumnRenamed("cell", "last_draw")


def _find_cutoff_cell(documents: DataFrame) -> DataFrame:
    """Return the ``cell`` that exhausts each leaf's ``tokens_left``, and that cell's budget."""
    leaf_window = Window.partitionBy(*LEVELS).orderBy("cell")
    preceding_tokens = F.sum("tokens").over(leaf_window) - col("tokens")
    return (
        documents.groupBy(*LEVELS, "tokens_left", "cell")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("tokens_left", col("tokens_left") - preceding_tokens)
        .filter(col("tokens_left").between(1, col("tokens")))
        .drop("tokens")
    )


def _epoch_sort_key(mixture: Mixture, epoch_col: str) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return xxhash64(lit(mixture.seed), epoch_col, "key")
