"""Damage from disaster aid applications, per ZIP code and spread to census tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.text import parse_currency, parse_long, tract_geoid


def household_counts(raw: DataFrame, label_value: str = "Id") -> DataFrame:
    """Typed household counts per ZIP code and tract from the raw survey download.

    The download carries a second header row of labels (``geo_id = 'Id'``); it is
    dropped.  ``households`` is null where the estimate is not an integer.
    """
    rows = raw.filter(F.col("geo_id") != F.lit(label_value))
    level = (F.when(F.col("geo_id").startswith("8600000US"), F.lit("zip"))
             .when(F.col("geo_id").startswith("1400000US"), F.lit("tract")))
    return (rows.select(level.alias("level"), parse_long("geo_id2").alias("id"),
                        parse_long("hc01_est_vc01").alias("households"))
            .filter(F.col("level").isNotNull()))


def _one_event(aid: DataFrame, study: Study) -> DataFrame:
    return aid.filter((F.col("disaster") == F.lit(study.disaster)) & (F.col("county") == F.lit(study.county)))


def damage_by_zip(owners: DataFrame, renters: DataFrame, households: DataFrame,
                  study: Study = DEFAULT) -> DataFrame:
    """Damaged homes per household by ZIP for one disaster and county.

    Damaged = inspected minus inspected without damage, for owners and renters;
    sums skip nulls (an all-null sum is 0) and a missing side counts 0.  ZIP codes
    without a household count are dropped.
    """
    def zsum(c):
        return F.coalesce(F.sum(c), F.lit(0))

    o = _one_event(owners, study).groupBy(F.col("zip_code").alias("zipcode")).agg(
        (zsum("total_inspected") - zsum("no_fema_inspected_damage")).alias("damaged_o"))
    r = _one_event(renters, study).groupBy(F.col("zip_code").alias("zipcode")).agg(
        (zsum("total_inspected") - zsum("inspected_with_no_damage")).alias("damaged_r"))
    both = o.join(r, "zipcode", "full").select(
        "zipcode", F.coalesce("damaged_o", F.lit(0)).cast("long").alias("damaged_o"),
        F.coalesce("damaged_r", F.lit(0)).cast("long").alias("damaged_r"))
    hh = (households.filter((F.col("level") == "zip") & F.col("households").isNotNull())
          .groupBy(F.col("id").cast("int").alias("zipcode")).agg(F.max("households").alias("households")))
    out = both.join(hh, "zipcode", "inner")
    damaged = F.col("damaged_o") + F.col("damaged_r")
    return out.select("zipcode", "damaged_o", "damaged_r", damaged.alias("damaged"), "households",
                      F.try_divide(damaged.cast("double"), F.when(F.col("households") != 0, F.col("households")))
                      .alias("damage_per_hh"))


def damage_by_tract(crosswalk: DataFrame, rates: DataFrame, households: DataFrame,
                    study: Study = DEFAULT) -> DataFrame:
    """Each crosswalk row's ZIP rate times its tract's households (no weighting, no summing)."""
    prefix = "14000US" + study.state_county_fips
    base = int(study.state_county_fips) * 1_000_000
    tract_hh = (households.filter(F.col("level") == "tract")
                .groupBy(F.col("id").alias("_tid")).agg(F.max("households").alias("households")))
    rows = crosswalk.select("tract", "zipcode", tract_geoid("tract", prefix).alias("geoid_data"),
                            (F.lit(base).cast("long") + F.col("tract")).alias("_tid"))
    out = (rows.join(rates.select("zipcode", "damage_per_hh"), "zipcode", "left")
           .join(tract_hh, "_tid", "left"))
    return out.select("tract", "zipcode", "geoid_data", "damage_per_hh", "households",
                      (F.col("damage_per_hh") * F.col("households")).alias("damage_ct"))


def aid_amounts(owners: DataFrame, renters: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Registrations, approvals and exact money totals per tenure and ZIP code."""
    def agg(df, tenure, damage):
        money = "decimal(18,2)"
        dmg = (F.sum(parse_currency(damage)) if damage else F.lit(None)).cast(money)
        return _one_event(df, study).groupBy(F.col("zip_code").alias("zipcode")).agg(
            F.sum("valid_registrations").alias("registrations"),
            F.sum("approved_for_fema_assistance").alias("approved"),
            F.sum(parse_currency("total_approved_ihp_amount")).cast(money).alias("approved_amount"),
            dmg.alias("damage_amount")).select(F.lit(tenure).alias("tenure"), "*")
    return agg(owners, "owners", "total_damage").unionByName(agg(renters, "renters", None))


def damage_by_group(labels: DataFrame, grid: DataFrame, tract_damage: DataFrame) -> DataFrame:
    """Damaged homes per household in the tracts of each cell group.

    A cell's tract is its smallest non-null tract in the grid table; each
    distinct tract is counted once per group.
    """
    tracts = (grid.filter(F.col("geoid_data").isNotNull())
              .groupBy("cell_id").agg(F.min("geoid_data").alias("geoid_data")))
    per_tract = tract_damage.groupBy("geoid_data").agg(
        F.sum("damage_ct").alias("damage"), F.max("households").alias("households"))
    cells = labels.join(tracts, "cell_id", "inner")
    counts = cells.groupBy("label").agg(F.count(F.lit(1)).alias("cells"),
                                        F.count_distinct("geoid_data").alias("tracts"))
    distinct = cells.select("label", "geoid_data").distinct().join(per_tract, "geoid_data", "left")
    rates = distinct.groupBy("label").agg(
        F.try_divide(F.sum("damage"), F.sum("households").cast("double")).alias("rate"))
    return counts.join(rates, "label").select("label", "cells", "tracts", "rate")
