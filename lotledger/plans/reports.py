"""Chart series, long tables and map layers derived from the analyses.

Each function takes the analysis result it derives from (so a caller that
already wrote or cached it can pass that in) and is otherwise lazy.  Joins to
the ZIP layer are attribute joins on the exact ``zipcode``, never spatial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.predicates import majority_label, ratio
from lotledger.operators.bands import LONG_BANDS
from lotledger.operators.filters import filter_years
from lotledger.operators.reshape import to_long


#: Years compared by the predominant buyer, and first and last year of the conversion rate.
COMPARED_YEARS = (2003, 2014)
CONVERSION_PERIOD = (2013, 2017)


def transition_sales_long(transitions: DataFrame, bands=LONG_BANDS) -> DataFrame:
    """One row per direction, year and chosen band (``bldg_type`` without the prefix)."""
    return to_long(transitions, ["sellertype", "buyertype", "year"], bands)


def neighborhood_sales_long(neighborhoods: DataFrame, bands=LONG_BANDS) -> DataFrame:
    """One row per buyer type, neighbourhood, year and chosen band."""
    return to_long(neighborhoods, ["ptype", "neighborhood", "year"], bands)


def join_boundaries(boundaries: DataFrame, df: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``df`` to boundary features by exact, non-NULL ``zipcode``."""
    b = boundaries.filter(F.col("zipcode").isNotNull()) if how == "inner" else boundaries
    return b.join(df, "zipcode", how)


def predominant_buyer_by_zip(zip_sales: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per feature and year: ``predom`` is ``corp`` on a strict corporate majority of the
    ZIP's lots sold, else ``person``."""
    j = join_boundaries(boundaries.select("feature_id", "zipcode", "geometry"), zip_sales)
    return j.select("feature_id", "zipcode", "year", "corp_sales", "total_sales",
                    majority_label("corp_sales", "total_sales").alias("predom"), "geometry")


def predominant_buyer_in_years(zip_sales: DataFrame, boundaries: DataFrame, years=COMPARED_YEARS) -> DataFrame:
    """``predominant_buyer_by_zip`` on the given boundaries for chosen years only."""
    return predominant_buyer_by_zip(filter_years(zip_sales, years=years), boundaries)


def period_totals(df: DataFrame, keys, sum_col: str, max_col: str) -> DataFrame:
    """Re-aggregate annual rows: sum of one column, maximum of another."""
    return df.groupBy(*keys).agg(F.sum(sum_col).cast("bigint").alias(sum_col),
                                 F.max(max_col).cast("bigint").alias(max_col))


def zip_conversion_rate(person_to_corp: DataFrame, start: int = CONVERSION_PERIOD[0],
                        end: int = CONVERSION_PERIOD[1]) -> DataFrame:
    """Per ZIP over ``start..end``: summed person-to-corp lots, the lot stock and their
    ratio.  Yearly distinct counts are added, so the ratio can exceed 1."""
    tot = period_totals(filter_years(person_to_corp, start=start, end=end), ["zipcode"],
                        "person_to_corp_sales", "res_bldgs")
    return tot.withColumn("pct_corp", ratio("person_to_corp_sales", "res_bldgs"))


def zip_conversion_layer(conversion: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every boundary feature with its conversion figures; NULL where it has none."""
    j = join_boundaries(boundaries.select("feature_id", "zipcode", "geometry"), conversion, "left")
    return j.select("feature_id", "zipcode", "person_to_corp_sales", "res_bldgs", "pct_corp", "geometry")


def zip_eviction_layer(rates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Boundary features that have an eviction-filing rate row."""
    j = join_boundaries(boundaries.select("feature_id", "zipcode", "geometry"),
                        rates.select("zipcode", "filingsrate_2plus"))
    return j.select("feature_id", "zipcode", "filingsrate_2plus", "geometry")


def eviction_vs_conversion_by_zip(conversion: DataFrame, rates: DataFrame) -> DataFrame:
    """Per ZIP in both: the conversion share beside the eviction filing rate."""
    c = conversion.filter(F.col("zipcode").isNotNull()).select("zipcode", "pct_corp")
    return c.join(rates.select("zipcode", "filingsrate_2plus"), "zipcode")


def trend_series(df: DataFrame, by: str, metric: str = "bldg_sales_3_plus_unit") -> DataFrame:
    """One metric as ``series, year, sales``: ``Corporation`` where ``by`` is corp, else ``Person``."""
    series = F.when(F.col(by) == "corp", F.lit("Corporation")).otherwise(F.lit("Person"))
    return df.select(series.alias("series"), "year", F.col(metric).cast("bigint").alias("sales"))


def buyer_trend_series(buyer_sales: DataFrame, metric: str = "bldg_sales_3_plus_unit") -> DataFrame:
    return trend_series(buyer_sales, "ptype", metric)


def transition_trend_series(transitions: DataFrame, metric: str = "bldg_sales_3_plus_unit") -> DataFrame:
    """Buyer side of each direction: person-to-corp is ``Corporation``, corp-to-person ``Person``."""
    return trend_series(transitions, "buyertype", metric)
