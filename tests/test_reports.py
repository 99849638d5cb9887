"""Long tables, series and map layers against what the analyses behind them give, on tables with odd rows."""

import pytest

from lotledger import jobs

BANDS = ("2_or_less_unit", "3_to_5_unit", "rent_stab")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """The rows of a job's result as dictionaries, each job run once."""
    known = {}

    def of(name):
        if name not in known:
            known[name] = [r.asDict() for r in getattr(jobs, name)(spark, f"{data_dir}/odd").collect()]
        return known[name]

    return of


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/zip_shapes.parquet").select("feature_id", "zipcode").collect()


@pytest.mark.parametrize("long, wide, keys", [
    ("transition_sales_long", "sales_by_transition", ("sellertype", "buyertype", "year")),
    ("neighborhood_sales_long", "sales_by_neighborhood", ("ptype", "neighborhood", "year"))])
def test_long_tables_have_a_row_for_each_band(rows, long, wide, keys):
    expected = {(*(r[k] for k in keys), band, r[f"bldg_sales_{band}"]) for r in rows(wide) for band in BANDS}
    found = [(*(r[k] for k in keys), r["bldg_type"], r["sales"]) for r in rows(long)]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_trend_series_follow_lots_of_three_units_or_more(rows):
    for name, wide in (("buyer_trend_series", "sales_by_buyer_type"), ("transition_trend_series", "sales_by_transition")):
        assert sorted((r["year"], r["sales"]) for r in rows(name)) == sorted((r["year"], r["bldg_sales_3_plus_unit"]) for r in rows(wide))
        assert len({(r["series"], r["year"]) for r in rows(name)}) == len(rows(name))
    assert {r["series"] for r in rows("buyer_trend_series")} == {"Corporation", "Person"}


def test_conversion_layer_has_every_feature(rows, features):
    rates = {r["zipcode"]: r["pct_corp"] for r in rows("zip_conversion_rate")}
    found = {r["feature_id"]: r for r in rows("zip_conversion_layer")}
    assert len(rows("zip_conversion_layer")) == len(features) == len(found)
    assert all(found[f.feature_id]["pct_corp"] == (rates.get(f.zipcode) if f.zipcode is not None else None) for f in features)


def test_eviction_layer_has_features_with_a_rate_row(spark, data_dir, rows, features):
    rates = {r.zipcode: r.filingsrate_2plus for r in spark.read.parquet(f"{data_dir}/odd/zip_eviction_rates.parquet").collect()}
    expected = sorted((f.feature_id, rates[f.zipcode]) for f in features if f.zipcode in rates)
    assert sorted((r["feature_id"], r["filingsrate_2plus"]) for r in rows("zip_eviction_layer")) == expected


def test_predominant_buyers_of_two_years(rows, features):
    sales = [(r["zipcode"], r["year"], "corp" if 2 * r["corp_sales"] > r["total_sales"] else "person") for r in rows("sales_by_zip") if r["year"] in (2003, 2014)]
    expected = sorted((f.feature_id, year, label) for f in features for zipcode, year, label in sales if zipcode == f.zipcode)
    assert sorted((r["feature_id"], r["year"], r["predom"]) for r in rows("predominant_buyer_in_years")) == expected
