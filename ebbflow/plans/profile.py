"""The whole study in one table: what the event did to each census tract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.geo import cell_id
from ebbflow.operators.census import cell_tracts
from ebbflow.plans.damage import tract_damage
from ebbflow.plans.evacuation import EvacuationRun
from ebbflow.plans.resilience import WardRun
from ebbflow.sources.tables import read_fixes


def tract_disaster_profile(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                           out_dir: str | None = None, fix_table: str | None = None) -> DataFrame:
    """Population, impact, damage and evacuation of each census tract (written).

    The resilience and the evacuation branch read one stored fix table: the one at
    ``fix_table``, which an earlier run wrote, or else one built under ``out_dir``.
    ``depth`` and ``auc_2`` are means over the tract's cells, ``damage_per_hh`` is the
    mean over its ZIP codes; they are null where there is none.  ``residents`` counts the
    devices that live in the tract, ``moved`` those that left home and ``inactive`` those
    not seen again.
    """
    stored = read_fixes(spark, fix_table) if fix_table else None
    run = EvacuationRun(spark, data_dir, study, "tract_disaster_profile", out_dir, fixes=stored)
    ward = WardRun(spark, data_dir, study, "impact", out_dir=run.path("resilience"), fixes=run.fixes)
    of_cell = cell_tracts(run.table("grid_cells"))
    impact = ward.measures.join(of_cell, "cell_id").groupBy("geoid_data").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("depth").alias("depth"), F.avg("auc_2").alias("auc_2"))
    damage = (tract_damage(run).select("geoid_data", "zipcode", "damage_per_hh").distinct()
              .groupBy("geoid_data").agg(F.avg("damage_per_hh").alias("damage_per_hh")))
    devices = run.od.select(cell_id("x_home", "y_home").alias("cell_id"), "loc_d").join(of_cell, "cell_id")
    moves = devices.groupBy("geoid_data").agg(F.count(F.lit(1)).alias("residents"), F.count_if(F.col("loc_d").isin(1, 2, 3)).alias("moved"),
                                              F.count_if(F.col("loc_d") == -1).alias("inactive"))
    tracts = run.table("tracts").select("geoid", F.concat(F.lit("14000US"), F.col("geoid").cast("string")).alias("geoid_data"))
    table = tracts.join(run.table("tract_census").select("geoid_data", "pop"), "geoid_data", "left")
    for part in (impact, damage, moves):
        table = table.join(part, "geoid_data", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cells", "residents", "moved", "inactive")]
    return run.save(table.select("geoid", "pop", counts[0], "depth", "auc_2", "damage_per_hh", *counts[1:]), "tract_profile")
