"""Comparing species, units and years fairly: allowing for effort, observers and unequal counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import calendar_day
from sightline.plans.cleaning import over_cleaned

LT, UNIT, SPECIES = "Location_Type", "Admin_Unit_Sheet", "Scientific_Name"
# Beyond as many factors, a quotient of binomials comes from Stirling's series.
MOST_FACTORS = 4096


def _species_counts(obs: DataFrame, *by: str) -> DataFrame:
    """Sightings of every named species per group."""
    return obs.where(F.col(SPECIES).isNotNull()).groupBy(*by, SPECIES).agg(F.count(F.lit(1)).alias("sightings"))


def habitat_preference(obs: DataFrame) -> DataFrame:
    """Per species, its share of each habitat's sightings, and how far it prefers forest (1) to grassland (-1)."""
    counts = _species_counts(obs, LT)
    shares = counts.withColumn("share", F.col("sightings") / F.sum("sightings").over(Window.partitionBy(LT)))
    total = lambda column, habitat: F.coalesce(F.sum(F.when(F.col(LT) == habitat, F.col(column))), F.lit(0))
    found = shares.groupBy(SPECIES).agg(
        total("sightings", "Forest").alias("forest_observations"),
        total("sightings", "Grassland").alias("grassland_observations"),
        total("share", "Forest").alias("forest_share"),
        total("share", "Grassland").alias("grassland_share"),
    )
    forest, grassland = F.col("forest_share"), F.col("grassland_share")
    return found.withColumn("preference", (forest - grassland) / (forest + grassland))


HABITAT_PREFERENCE_SQL = over_cleaned("""
SELECT *, (forest_share - grassland_share) / (forest_share + grassland_share) AS preference
FROM (
  SELECT *, COALESCE(forest_observations / NULLIF(SUM(forest_observations) OVER (), 0), 0) AS forest_share,
         COALESCE(grassland_observations / NULLIF(SUM(grassland_observations) OVER (), 0), 0) AS grassland_share
  FROM (
    SELECT Scientific_Name, COUNT(*) FILTER (WHERE Location_Type = 'Forest') AS forest_observations,
           COUNT(*) FILTER (WHERE Location_Type = 'Grassland') AS grassland_observations
    FROM cleaned_observations WHERE Scientific_Name IS NOT NULL GROUP BY Scientific_Name
  )
)
""")


def _chance_absent(total: Column, own: Column, drawn: Column) -> Column:
    """C(total - own, drawn) / C(total, drawn): the chance that a sample drawn without replacement holds none of ``own``."""
    fewer, more, left = F.least(own, drawn), F.greatest(own, drawn), total - own - drawn
    factors = F.sequence(F.lit(0).cast("long"), F.least(fewer, F.lit(MOST_FACTORS)) - 1)
    product = F.aggregate(factors, F.lit(1.0), lambda p, i: p * (total - more - i) / (total - i))

    def series(x: Column) -> Column:
        """ln(x!) less x ln(total) - x; these parts cancel out over the four factorials."""
        x = x.cast("double")
        return x * F.log(x / total) + F.log(x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)

    stirling = F.exp(series(total - own) + series(total - drawn) - series(left) - series(total))
    return F.when(left < 0, 0.0).when(fewer <= MOST_FACTORS, product).when(left == 0, 0.0).otherwise(stirling)


def rarefied_richness(obs: DataFrame, sample_size: int | None = None) -> DataFrame:
    """Per unit and habitat, the species expected among ``sample_size`` of its sightings.

    By default the sample is as large as the least sighted unit, so that all can be compared.
    """
    group = [UNIT, LT]
    counts = _species_counts(obs, *group).withColumn("observations", F.sum("sightings").over(Window.partitionBy(*group)))
    size = F.col("sample_size")
    if sample_size is None:
        sized = counts.crossJoin(counts.agg(F.min("observations").alias("sample_size")))
    else:
        sized = counts.withColumn("sample_size", F.lit(sample_size).cast("long"))
    return sized.groupBy(*group, "observations", "sample_size").agg(
        F.count(F.lit(1)).alias("species"),
        F.sum(1 - _chance_absent(F.col("observations"), F.col("sightings"), size)).alias("expected"),
    ).select(*group, "observations", "species", "sample_size", F.when(size <= F.col("observations"), F.col("expected")).alias("expected_species"))


def species_year_trends(obs: DataFrame) -> DataFrame:
    """Per habitat and species, the mean over the years of sightings per point count, and its yearly change.

    A point count is a plot on a day. A year without the species counts as zero,
    which adds nothing to the sums behind the line's slope.
    """
    dated = obs.where(F.col("Date").isNotNull() & F.col("Plot_Name").isNotNull()).withColumn("year", F.year("Date"))
    habitat = Window.partitionBy(LT)
    years = dated.select(LT, "year", "Plot_Name", calendar_day("Date").alias("day")).distinct().groupBy(LT, "year").agg(F.count(F.lit(1)).alias("points"))
    years = years.withColumn("years", F.count(F.lit(1)).over(habitat)).withColumn("centred", F.col("year") - F.avg("year").over(habitat))
    years = years.withColumn("spread", F.sum(F.col("centred") * F.col("centred")).over(habitat))
    seen = dated.where(F.col(SPECIES).isNotNull()).groupBy(LT, "year", SPECIES).agg(
        F.count(F.lit(1)).alias("sightings"), F.max(F.coalesce("PIF_Watchlist_Status", F.lit(False))).alias("listed")
    )
    rate = F.col("sightings") / F.col("points")
    return seen.join(years, [LT, "year"]).groupBy(LT, SPECIES).agg(
        F.max("listed").alias("watchlist"),
        F.sum("sightings").alias("observations"),
        F.max("years").alias("years"),
        (F.sum(rate) / F.max("years")).alias("mean_rate"),
        F.when(F.max("years") > 1, F.sum(F.col("centred") * rate) / F.max(F.when(F.col("spread") > 0, F.col("spread")))).alias("yearly_change"),
    )


SPECIES_YEAR_TRENDS_SQL = over_cleaned("""
, dated AS (SELECT *, year(Date) AS y FROM cleaned_observations WHERE Date IS NOT NULL AND Plot_Name IS NOT NULL),
points AS (SELECT Location_Type, y, COUNT(DISTINCT (Plot_Name, CAST(Date AS DATE))) AS n FROM dated GROUP BY ALL),
species AS (
  SELECT Location_Type, Scientific_Name, COALESCE(bool_or(PIF_Watchlist_Status), FALSE) AS watchlist, COUNT(*) AS observations
  FROM dated WHERE Scientific_Name IS NOT NULL GROUP BY Location_Type, Scientific_Name
),
seen AS (SELECT Location_Type, y, Scientific_Name, COUNT(*) AS k FROM dated GROUP BY ALL)
SELECT s.Location_Type, s.Scientific_Name, watchlist, observations, COUNT(*) AS years,
       AVG(COALESCE(k, 0) / n) AS mean_rate, CASE WHEN COUNT(*) > 1 THEN regr_slope(COALESCE(k, 0) / n, p.y) END AS yearly_change
FROM species s JOIN points p ON p.Location_Type = s.Location_Type
LEFT JOIN seen ON seen.Location_Type = s.Location_Type AND seen.Scientific_Name = s.Scientific_Name AND seen.y = p.y
GROUP BY ALL
""").replace(")\n\n, dated", "), dated")


def community_similarity(obs: DataFrame) -> DataFrame:
    """For every two communities, a unit's birds in one habitat: shared species, and the overlap of relative abundance.

    The pairs are of communities, whose number is set by the units, not by the sightings.
    """
    community = F.struct(F.col(LT).alias("habitat"), F.col(UNIT).alias("unit"))
    counts = _species_counts(obs, LT, UNIT).select(community.alias("place"), SPECIES, "sightings")
    shares = counts.select("place", SPECIES, (F.col("sightings") / F.sum("sightings").over(Window.partitionBy("place"))).alias("share"))
    sizes = counts.groupBy("place").agg(F.count(F.lit(1)).alias("species"))
    side = lambda df, s: df.select(*[F.col(c).alias(c if c == SPECIES else f"{c}_{s}") for c in df.columns])
    pairs = side(sizes, "a").join(side(sizes, "b"), F.col("place_a") < F.col("place_b"))
    common = side(shares, "a").join(side(shares, "b"), SPECIES).where("place_a < place_b").groupBy("place_a", "place_b")
    common = common.agg(F.count(F.lit(1)).alias("both"), F.sum(F.least("share_a", "share_b")).alias("common_share"))
    shared = F.coalesce("both", F.lit(0)).cast("long")
    every = F.col("species_a") + F.col("species_b") - shared
    return pairs.join(common, ["place_a", "place_b"], "left").select(
        F.col("place_a.habitat").alias("habitat_a"),
        F.col("place_a.unit").alias("unit_a"),
        F.col("place_b.habitat").alias("habitat_b"),
        F.col("place_b.unit").alias("unit_b"),
        shared.alias("shared_species"),
        every.alias("all_species"),
        (shared / every).alias("jaccard"),
        F.coalesce("common_share", F.lit(0.0)).alias("overlap"),
    )


COMMUNITY_SIMILARITY_SQL = over_cleaned("""
, n AS (SELECT Location_Type AS h, Admin_Unit_Sheet AS u, Scientific_Name AS s, COUNT(*) AS k FROM cleaned_observations WHERE Scientific_Name IS NOT NULL GROUP BY ALL),
c AS (SELECT h, u, SUM(k) AS total FROM n GROUP BY h, u),
p AS (SELECT a.h AS ha, a.u AS ua, b.h AS hb, b.u AS ub, a.total AS ta, b.total AS tb FROM c a JOIN c b ON (a.h, a.u) < (b.h, b.u)),
k AS (
  SELECT p.*, s.s, COALESCE((SELECT k FROM n WHERE h = ha AND u = ua AND n.s = s.s), 0) AS ka,
         COALESCE((SELECT k FROM n WHERE h = hb AND u = ub AND n.s = s.s), 0) AS kb
  FROM p, (SELECT DISTINCT s FROM n) s
)
SELECT ha AS habitat_a, ua AS unit_a, hb AS habitat_b, ub AS unit_b, COUNT(*) FILTER (WHERE ka > 0 AND kb > 0) AS shared_species,
       COUNT(*) FILTER (WHERE ka + kb > 0) AS all_species,
       COUNT(*) FILTER (WHERE ka > 0 AND kb > 0) / COUNT(*) FILTER (WHERE ka + kb > 0) AS jaccard,
       SUM(least(ka / ta, kb / tb)) AS overlap
FROM k GROUP BY ha, ua, hb, ub
""").replace(")\n\n, n AS", "), n AS")


def observer_adjusted_richness(obs: DataFrame) -> DataFrame:
    """Per unit and habitat, mean daily species richness against what the same observers usually record there."""
    seen = obs.where(F.col("Observer").isNotNull() & F.col("Date").isNotNull())
    sessions = seen.groupBy(UNIT, LT, "Observer", calendar_day("Date").alias("day")).agg(F.count_distinct(SPECIES).alias("richness"))
    usual = sessions.groupBy(LT, "Observer").agg(F.avg("richness").alias("usual"))
    mean, expected = F.col("mean_richness"), F.col("expected_richness")
    return sessions.join(usual, [LT, "Observer"]).groupBy(UNIT, LT).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("richness").alias("mean_richness"), F.avg("usual").alias("expected_richness")
    ).withColumn("ratio", F.when(expected != 0, mean / F.nullif(expected, F.lit(0.0))))


OBSERVER_ADJUSTED_RICHNESS_SQL = over_cleaned("""
SELECT Admin_Unit_Sheet, Location_Type, COUNT(*) AS sessions, AVG(r) AS mean_richness, AVG(usual) AS expected_richness,
       AVG(r) / NULLIF(AVG(usual), 0) AS ratio
FROM (
  SELECT *, AVG(r) OVER (PARTITION BY Location_Type, Observer) AS usual
  FROM (
    SELECT Admin_Unit_Sheet, Location_Type, Observer, CAST(Date AS DATE) AS day, COUNT(DISTINCT Scientific_Name) AS r
    FROM cleaned_observations WHERE Observer IS NOT NULL AND Date IS NOT NULL GROUP BY ALL
  )
) GROUP BY Admin_Unit_Sheet, Location_Type
""")
