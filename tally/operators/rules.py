"""Association rules between the items of baskets, and what they suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.itemsets import check_support
from tally.operators.search import first_ranks
from tally.session import stored


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules from a set of items to one more item, from all frequent itemsets.

    ``itemsets`` has itemset (ascending), support_count and support. Every part of a frequent
    itemset is frequent too, so all counts are looked up among the itemsets, and the baskets
    are not read again. Returns antecedent, consequent, support_count, confidence and lift.
    """
    check_support(min_confidence, "min_confidence")
    whole = itemsets.where(F.size("itemset") > 1).select(
        "itemset", "support_count", F.explode("itemset").alias("consequent"))
    rules = whole.select(F.array_remove("itemset", F.col("consequent")).alias("antecedent"),
                         "consequent", "support_count")
    given = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support_count").alias("n"))
    alone = itemsets.where(F.size("itemset") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("support").alias("usual"))
    confidence = F.col("support_count") / F.col("n")
    return (rules.join(given, "antecedent").withColumn("confidence", confidence)
            .where(F.col("confidence") >= min_confidence).join(alone, "consequent")
            .select("antecedent", "consequent", "support_count", "confidence",
                    (F.col("confidence") / F.col("usual")).alias("lift")))


def telling_rules(rules: DataFrame) -> DataFrame:
    """The rules without those that one item less in the antecedent makes as confident.

    The shorter rule applies wherever the longer one does, so the greatest confidence stays.
    """
    shorter = rules.select(F.col("antecedent").alias("part"), "consequent",
                           F.col("confidence").alias("known"))
    parts = rules.where(F.size("antecedent") > 1).select(
        "antecedent", "consequent", "confidence", F.explode("antecedent").alias("left_out")).select(
        "antecedent", "consequent", "confidence",
        F.array_remove("antecedent", F.col("left_out")).alias("part"))
    implied = parts.join(shorter, ["part", "consequent"]).where("known >= confidence").select(
        "antecedent", "consequent")
    return rules.join(implied, ["antecedent", "consequent"], "left_anti")


def basket_suggestions(baskets: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """For each basket, the ``k`` items it lacks that its rules name with most confidence.

    Baskets with the same items are looked up once, and a basket meets only the rules whose
    rarest item it holds. Returns basket_file, line_no, rank, item and confidence.
    """
    rules = stored(telling_rules(rules), "telling-rules")
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    held = kinds.select(F.explode("items").alias("anchor"), "n").groupBy("anchor").agg(
        F.sum("n").alias("n"))
    anchors = rules.select("antecedent", F.explode("antecedent").alias("anchor")).distinct().join(
        held, "anchor").groupBy("antecedent").agg(F.min(F.struct("n", "anchor"))["anchor"].alias("anchor"))
    anchored = stored(rules.join(anchors, "antecedent").select(
        "anchor", "antecedent", "consequent", "confidence"), "anchored-rules")
    fits = (~F.array_contains("items", F.col("consequent"))
            & (F.size(F.array_except("antecedent", "items")) == 0))
    offers = (kinds.select("items", F.explode("items").alias("anchor")).join(anchored, "anchor")
              .where(fits).groupBy("items", F.col("consequent").alias("item"))
              .agg(F.max("confidence").alias("confidence")))
    best = first_ranks(offers, ["items"], [F.desc("confidence"), F.asc("item")], k)
    return baskets.select("basket_file", "line_no", "items").join(best, "items").select(
        "basket_file", "line_no", "rank", "item", "confidence")
