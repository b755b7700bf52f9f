"""Risk propagation from compromised cards through the bipartite card-merchant graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from cardrisk.operators.cards import compromised_cards
from cardrisk.operators.enrichment import with_card
from cardrisk.operators.joins import measure_bytes, repeated_lookup_join
from cardrisk.operators.reshaping import union_all
from cardrisk.sources.workspace import ScratchSpace, materialize

# Checkpoint risk scores every few iterations to truncate lineage and keep failure recovery cheap.
_ITERATIONS_PER_WRITE = 3


def propagate_risk(
    purchases: DataFrame,
    cards: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Return ``(subject, subject_id, risk)`` for every card and merchant linked by a purchase.

    A card's risk is initialized to its prior: 1 if it is on the dark web, otherwise 0. Each
    iteration sets a merchant's risk to the mean risk of its cards, then sets a card's risk to the
    weighted average of its prior (weight ``prior_weight``) and the mean risk of its merchants.
    Each card-merchant link counts once, regardless of the number of purchases.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    weighted_risk = prior_weight * F.max("prior") + (1 - prior_weight) * avg("risk")
    with ScratchSpace() as scratch:
        pairs = purchases.select("card_id", "merchant_id").dropna().distinct()
        links = _with_prior_risk(scratch.materialize(pairs, "links"), cards)
        with (
            _message_passing_step(
                links, "merchant_id", "card_id", weighted_risk
            ) as propagate_to_cards,
            _message_passing_step(
                links.drop("prior"), "card_id", "merchant_id", avg("risk")
            ) as propagate_to_merchants,
        ):
            merchant_risk, checkpoints = (
                _aggregate_risk("merchant_id", links, avg("prior")),
                [],
            )
            for remaining in reversed(range(iterations - 1)):
                merchant_risk = propagate_to_merchants(
                    propagate_to_cards(merchant_risk)
                )
                if remaining % _ITERATIONS_PER_WRITE == 0:
                    merchant_risk = scratch.materialize(merchant_risk, "merchant-risk")
                    scratch.release(*checkpoints)
                    checkpoints = [merchant_risk]
            risks = {
                "card": propagate_to_cards(merchant_risk),
                "merchant": merchant_risk,
            }
            labelled = [
                risk.select(lit(subject).alias("subject"), "*")
                for subject, risk in risks.items()
            ]
            return materialize(union_all(labelled), "risks")


def _with_prior_risk(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    joined = with_card(pairs, compromised_cards(cards).select("card_ref_id"))
    prior = col("card_ref_id").isNotNull().cast("byte")
    return joined.select(*pairs.columns, prior.alias("prior"))


@contextmanager
def _message_passing_step(
    links: DataFrame, source: str, target: str, risk: Column
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins source risks to the links and aggregates ``risk`` per target."""
    risk_bytes = measure_bytes(links.groupBy(source).count())
    with repeated_lookup_join(
        links, {source: "subject_id"}, risk_bytes, [target]
    ) as join_risk:
        yield lambda source_risk: _aggregate_risk(target, join_risk(source_risk), risk)


def _aggregate_risk(subject_col: str, links: DataFrame, risk: Column) -> DataFrame:
    return links.groupBy(col(subject_col).alias("subject_id")).agg(risk.alias("risk"))
