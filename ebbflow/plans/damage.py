"""Damage check: aid applications to damage rates by ZIP code, tract and neighbourhood group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.config import DEFAULT, Study
from ebbflow.operators import damage
from ebbflow.plans.context import Run


def household_counts(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Typed household counts per ZIP code and tract from the raw survey download."""
    run = Run(spark, data_dir, study, "household_counts")
    return damage.household_counts(run.table("acs_households"))


def aid_damage_by_zip(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Damaged homes per household by ZIP code for the study's disaster and county."""
    run = Run(spark, data_dir, study, "aid_damage_by_zip")
    hh = damage.household_counts(run.table("acs_households"))
    return damage.damage_by_zip(run.table("aid_owners"), run.table("aid_renters"), hh, study)


def tract_damage(run: Run) -> DataFrame:
    """Damage rates of the tracts' ZIP codes, from the run's aid, household and crosswalk tables."""
    hh = damage.household_counts(run.table("acs_households"))
    rates = damage.damage_by_zip(run.table("aid_owners"), run.table("aid_renters"), hh, run.study)
    return damage.damage_by_tract(run.table("tract_zip"), rates, hh, run.study)


def aid_damage_by_tract(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """ZIP damage rates spread to tracts through the crosswalk; the table is written."""
    run = Run(spark, data_dir, study, "aid_damage_by_tract")
    return run.save(tract_damage(run), "tract_damage")


def aid_amounts_by_zip(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Approved aid and damage money totals per ZIP code and tenure."""
    run = Run(spark, data_dir, study, "aid_amounts_by_zip")
    return damage.aid_amounts(run.table("aid_owners"), run.table("aid_renters"), study)


def damage_by_cell_group(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Damaged homes per household in the tracts of each Ward group's cells."""
    from ebbflow.plans.resilience import WardRun
    run = WardRun(spark, data_dir, study, "damage_by_cell_group")
    return damage.damage_by_group(run.labels, run.table("grid_cells"), tract_damage(run))
