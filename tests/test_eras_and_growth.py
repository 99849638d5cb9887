"""Construction-era labels, and the invariants of a corporate buyer's portfolio growth."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger import jobs
from lotledger.functions.predicates import building_era


def test_era_boundaries(spark):
    years = [None, 0, -1, 1800, 1946, 1947, 1973, 1974, 2020]
    df = spark.createDataFrame([(y,) for y in years], "yearbuilt INT")
    got = [r.era for r in df.select(building_era("yearbuilt").alias("era")).collect()]
    assert got == ["unknown", "unknown", "unknown", "before_1947", "before_1947",
                   "1947_to_1973", "1947_to_1973", "1974_on", "1974_on"]


def test_custom_eras(spark):
    df = spark.createDataFrame([(1899,), (1900,), (2001,)], "yearbuilt INT")
    era = building_era("yearbuilt", eras=((1900, "modern"),))
    assert [r.e for r in df.select(era.alias("e")).collect()] == ["before_1900", "modern", "modern"]


def test_portfolio_growth_adds_up(spark, sf001):
    """New lots sum to the last cumulative count, never exceed the year's lots, and
    the running total never falls."""
    g = jobs.corporate_buyer_portfolio_growth(spark, sf001)
    w = Window.partitionBy("name").orderBy("year")
    checked = g.select(
        "*",
        F.lag("cumulative_lots").over(w).alias("prev"),
        F.max("year").over(Window.partitionBy("name")).alias("last_year"),
        F.sum("new_lots").over(Window.partitionBy("name")).alias("all_new"))
    bad = checked.filter(
        (F.col("new_lots") > F.col("lots"))
        | (F.col("cumulative_lots") != F.coalesce(F.col("prev"), F.lit(0)) + F.col("new_lots"))
        | ((F.col("year") == F.col("last_year")) & (F.col("cumulative_lots") != F.col("all_new")))
        | (F.col("lots") <= 0))
    assert g.count() > 0
    assert bad.count() == 0


def test_borough_and_era_totals_agree(spark, sf001):
    """Each lot has one borough and one era, so both splits add up to the same yearly totals."""
    by_borough = (jobs.corporate_share_by_borough(spark, sf001).groupBy("year")
                  .agg(F.sum("total_sales").alias("t"), F.sum("corp_sales").alias("c")))
    by_era = (jobs.corporate_share_by_building_era(spark, sf001).groupBy("year")
              .agg(F.sum("total_sales").alias("t"), F.sum("corp_sales").alias("c")))
    citywide = jobs.corporate_share_by_year(spark, sf001).select(
        "year", F.col("total_sales").alias("t"), F.col("corp_sales").alias("c"))
    assert sorted(by_borough.collect()) == sorted(citywide.collect()) == sorted(by_era.collect())
