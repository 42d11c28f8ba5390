"""What moving part of a substance's items to equivalents of its drug class would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxstat.functions.numeric import fdiv
from rxstat.session import checkpointed

# The drug class that gathers unrelated substances, none of which replaces another.
UNRELATED = "other"


def drug_classes(formulary: DataFrame) -> DataFrame:
    """One class per substance; of a name listed twice the lowest id counts."""
    return formulary.groupBy("bnf_chemical_substance").agg(F.min_by("drug_class", "substance_id").alias("drug_class"))


def switch_savings(staged: DataFrame, formulary: DataFrame, share: float = 0.1) -> DataFrame:
    """Saving per region and substance in the latest year, if ``share`` of its items went to equivalents.

    Equivalents are the other substances of the class, at their common national cost per item.  Where they
    cost more the saving is negative; without equivalents it is null.
    """
    name = "bnf_chemical_substance"
    yearly = checkpointed(staged.groupBy("year", "region_name", name).agg(
        F.sum("items").alias("items"), F.sum("nic").cast("decimal(28,2)").alias("nic")))
    latest = yearly.where(F.col("year") == yearly.select(F.max("year")).scalar())
    national = latest.groupBy(name).agg(F.sum("items").alias("items"), F.sum("nic").alias("nic")) \
        .join(drug_classes(formulary), name, "left")
    group = Window.partitionBy("drug_class")
    others = {c: F.sum(c).over(group) - F.col(c) for c in ("items", "nic")}
    prices = national.select(name, F.when(F.col("drug_class") != UNRELATED, fdiv(others["nic"], others["items"]))
                             .alias("equivalent_cpi"))
    saving = F.lit(share) * (F.col("nic").cast("double") - F.col("items") * F.col("equivalent_cpi"))
    return latest.join(prices, name).select("region_name", name, "items", "nic", "equivalent_cpi", saving.alias("saving"))
