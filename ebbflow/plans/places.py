"""Place-finding job: the active cohort, per-device DBSCAN places, place types and homes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.config import DEFAULT, Study
from ebbflow.functions.text import parse_list, print_list
from ebbflow.operators import place_types, places, stats
from ebbflow.operators.fixes import study_area
from ebbflow.operators.kmeans import elbow
from ebbflow.operators.spatial import count_in_polygons
from ebbflow.plans.context import Run
from ebbflow.sources.csv_io import read_csv_table, write_csv

PLACE_CSV_SCHEMA = ("ad_id string, labels int, lat double, lon double, size int, "
                    "dates_active string, hours_active string")


class PlacesRun(Run):
    """Steps of the place-finding job, each computed at most once."""

    def __init__(self, spark, data_dir, study: Study = DEFAULT, name="places", out_dir=None,
                 roles: dict[int, int] | None = None, fixes: DataFrame | None = None):
        super().__init__(spark, data_dir, study, name, out_dir, fixes)
        self._roles = roles

    @cached_property
    def study_fixes(self) -> DataFrame:
        """Cut from the table of all fixes, which these jobs need anyway."""
        return study_area(self.fixes, self.study)

    @cached_property
    def summary(self) -> DataFrame:
        return places.device_summary(self.fixes)

    @cached_property
    def candidates(self) -> DataFrame:
        return places.cohort_candidates(self.summary, self.study_fixes, self.study)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.save(places.active_cohort(self.candidates, self.study.cohort_quantile), "cohort")

    @cached_property
    def scaled(self) -> DataFrame:
        return self.save(places.scaled_fixes(self.fixes, self.cohort, self.study), "scaled_fixes")

    @cached_property
    def labelled(self) -> DataFrame:
        return self.save(places.cluster_devices(self.scaled, self.study.dbscan_eps), "labelled_fixes")

    @cached_property
    def places(self) -> DataFrame:
        return self.save(places.summarize_places(self.labelled, self.scaled), "places")

    def export_places(self, files: int = 200) -> str:
        """Write the places as ``files`` CSV parts with a header, lists printed as text."""
        path = self.path("places_csv")
        printed = self.places.select(
            "ad_id", "labels", "lat", "lon", "size",
            print_list(F.transform("dates_active", lambda d: F.date_format(d, "yyyy-MM-dd")),
                       True).alias("dates_active"),
            print_list("hours_active", False).alias("hours_active"))
        write_csv(printed, path, files=files, header=True)
        return path

    @cached_property
    def profiles(self) -> DataFrame:
        return self.save(place_types.hour_profiles(self.places), "profiles")

    @cached_property
    def kmeans(self) -> DataFrame:
        return self.save(place_types.type_kmeans(self.profiles, self.study.place_types, self.study.kmeans_seed),
                         "place_kmeans")

    @cached_property
    def cluster_roles(self) -> dict[int, dict]:
        return place_types.cluster_roles(self.kmeans, places.clock_shares(self.labelled))

    @cached_property
    def roles(self) -> dict[int, int]:
        return self._roles or {cluster: role["type"] for cluster, role in self.cluster_roles.items()}

    @cached_property
    def typed(self) -> DataFrame:
        return place_types.typed_places(self.places, self.kmeans, self.roles)

    @cached_property
    def homes(self) -> DataFrame:
        return self.save(place_types.home_place(self.typed), "home_places")

    @cached_property
    def daily(self) -> DataFrame:
        t0, t1 = self.study.tracking
        return self.save(place_types.daily_place(self.typed, t0, t1), "daily_places")

    @cached_property
    def tract_homes(self) -> DataFrame:
        counts = count_in_polygons(self.table("tracts"), self.homes.select("lon", "lat"), "geoid")
        census = self.table("tract_census").select(F.col("id2").alias("geoid"), "pop")
        out = counts.join(census, "geoid", "inner").select("geoid", "objectid", F.col("count").alias("homes"), "pop")
        return self.save(out, "tract_home_counts")

    @cached_property
    def tract_validation(self) -> DataFrame:
        t = self.tract_homes
        z = stats.standardize(t, ["pop", "homes"], "_z")
        out = z.select("geoid", "pop", "homes", (F.col("pop") * 0.25).alias("pop_share"),
                       F.col("pop_z").alias("z_pop"), F.col("homes_z").alias("z_homes"),
                       (F.col("pop_z") - F.col("homes_z")).alias("z_diff"))
        return self.save(out, "tract_validation")


def device_activity_summary(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Per device over all fixes: fixes, first and last time and mean position."""
    return PlacesRun(spark, data_dir, study, "device_activity_summary").summary


def active_device_cohort(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Study-area devices spanning the event and above the exact 75th percentile of activity."""
    return PlacesRun(spark, data_dir, study, "active_device_cohort").cohort


def approx_active_cohort(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """The active cohort with an estimated percentile threshold."""
    r = PlacesRun(spark, data_dir, study, "approx_active_cohort")
    return places.approx_active_cohort(r.candidates, study.cohort_quantile)


def place_scaled_fixes(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Cohort fixes with local slot, kilometre-scaled coordinates and minimum cluster size."""
    return PlacesRun(spark, data_dir, study, "place_scaled_fixes").scaled


def device_place_clusters(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """DBSCAN cluster of every scaled cohort fix, noise -1."""
    return PlacesRun(spark, data_dir, study, "device_place_clusters").labelled.select("ad_id", "ts", "cluster")


def device_places(spark: SparkSession, data_dir: str, study: Study = DEFAULT, files: int = 200) -> DataFrame:
    """Whole place-finding job: one row per device place, also exported as CSV parts."""
    r = PlacesRun(spark, data_dir, study, "device_places")
    r.export_places(files)
    return r.places


def read_place_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read exported place parts (plain or gzip) and parse the printed lists back to arrays."""
    raw = read_csv_table(spark, path, PLACE_CSV_SCHEMA, header=True)
    return raw.select("ad_id", "labels", "lat", "lon", "size",
                      parse_list("dates_active", "date").alias("dates_active"),
                      parse_list("hours_active", "bigint").alias("hours_active"))


def place_export_reload(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Places exported as CSV parts and read back; equal to the places row for row."""
    r = PlacesRun(spark, data_dir, study, "place_export_reload")
    return read_place_parts(spark, r.export_places())


def place_hour_profiles(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Normalized and smoothed 24-bin hour profile of each place."""
    return PlacesRun(spark, data_dir, study, "place_hour_profiles").profiles


def place_type_kmeans(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """k-means cluster (four types) of each place's hour profile, with its centre distance."""
    return PlacesRun(spark, data_dir, study, "place_type_kmeans").kmeans


def place_type_roles(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Each place's role (work, home, popular spot, mixed) and the clock shares that decided it."""
    r = PlacesRun(spark, data_dir, study, "place_type_roles")
    return place_types.place_roles(r.kmeans, r.cluster_roles)


def place_type_elbow(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Elbow curve of the place hour profiles for k = 1..9."""
    r = PlacesRun(spark, data_dir, study, "place_type_elbow")
    pts = r.profiles.filter(F.forall("profile", lambda x: x.isNotNull()))
    return elbow(pts, "profile", range(1, 10), study.kmeans_seed)


def place_calendar_features(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Days, distinct weekdays, weekend days and weekend share of each place."""
    return place_types.calendar_features(PlacesRun(spark, data_dir, study, "place_calendar_features").places)


def place_activation_matrix(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Visited or not, per place and date of the tracking calendar."""
    r = PlacesRun(spark, data_dir, study, "place_activation_matrix")
    return place_types.activation_matrix(r.places, *study.tracking)


def device_home_place(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                      roles: dict[int, int] | None = None) -> DataFrame:
    """Each cohort device's home place by type priority and size."""
    return PlacesRun(spark, data_dir, study, "device_home_place", roles=roles).homes


def daily_device_place(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                       roles: dict[int, int] | None = None) -> DataFrame:
    """Each cohort device's main place on every day of the tracking calendar (written)."""
    return PlacesRun(spark, data_dir, study, "daily_device_place", roles=roles).daily


def tract_home_counts(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Detected homes per census tract (boundary included) with the tract population."""
    return PlacesRun(spark, data_dir, study, "tract_home_counts").tract_homes


def home_validation_by_tract(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Population and detected homes per tract as z-scores, and their gap."""
    return PlacesRun(spark, data_dir, study, "home_validation_by_tract").tract_validation


def home_population_fit(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Correlation and least-squares line of detected homes against tract population."""
    return stats.linear_fit(PlacesRun(spark, data_dir, study, "home_population_fit").tract_homes, "pop", "homes")


def home_gap_density(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Gaussian kernel density of the per-tract z-score gap."""
    r = PlacesRun(spark, data_dir, study, "home_gap_density")
    return stats.kernel_density(r.tract_validation, "z_diff", 100)


def place_size_describe(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Descriptive statistics of place size per type and overall, and of places per device."""
    r = PlacesRun(spark, data_dir, study, "place_size_describe")
    typed = r.typed
    per_type = stats.describe(typed, "size", ["type"]).select(F.lit("size").alias("measure"), "*")
    overall = stats.describe(r.places.filter(F.col("labels") >= 1), "size").select(
        F.lit("size").alias("measure"), F.lit(-1).alias("type"), "*")
    per_device = r.places.filter(F.col("labels") >= 1).groupBy("ad_id").agg(F.count(F.lit(1)).alias("places"))
    devices = stats.describe(per_device, "places").select(
        F.lit("places_per_device").alias("measure"), F.lit(-1).alias("type"), "*")
    return per_type.unionByName(overall).unionByName(devices).select(
        "measure", F.col("type").cast("int"), "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def place_hour_box_stats(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Box-plot statistics of normalized hour profiles per place type and hour."""
    r = PlacesRun(spark, data_dir, study, "place_hour_box_stats")
    t = r.profiles.join(r.typed.select("ad_id", "labels", "type"), ["ad_id", "labels"])
    vals = t.select("type", F.posexplode("norm").alias("hour", "v")).filter(F.col("v").isNotNull())
    return stats.box_stats(vals, "v", ["type", "hour"]).select(
        F.col("type").cast("int"), F.col("hour").cast("int"), "n", "q1", "median", "q3", "low", "high", "outliers")


def place_rank_sample(spark: SparkSession, data_dir: str, study: Study = DEFAULT,
                      fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Repeatable random sample of places of the three largest size ranks."""
    r = PlacesRun(spark, data_dir, study, "place_rank_sample")
    return place_types.rank_sample(r.places, (1, 2, 3), fraction, seed)


def place_type_counts(spark: SparkSession, data_dir: str, study: Study = DEFAULT) -> DataFrame:
    """Places of each type and homes of each type, largest first."""
    r = PlacesRun(spark, data_dir, study, "place_type_counts")
    p = r.typed.filter(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("places").alias("measure"), "type", "count")
    h = r.homes.filter(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("homes").alias("measure"), "type", "count")
    return (p.unionByName(h).select("measure", F.col("type").cast("int"), "count")
            .orderBy(F.desc("count"), "measure", "type"))
