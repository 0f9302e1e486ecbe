"""Feature, encoding, imputation and sampling jobs over the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_date, parse_number, trim_ws
from shelfcast.operators import encoders
from shelfcast.operators.day_profiles import profile_periods, store_days
from shelfcast.operators.impute import impute_defaults, impute_median
from shelfcast.operators.ingest import accepted_sales, clean_sales
from shelfcast.operators.joins import enrich_auxiliary, forward_fill
from shelfcast.operators.known_history import known_features
from shelfcast.operators.prepare import calendar_features, holiday_flag
from shelfcast.operators.profile import approx_profile_table, profile_table
from shelfcast.operators.sampling import sample_cap
from shelfcast.plans.ingest import read_raw_sales
from shelfcast.session import output_dir, read_table


def _hist(spark, data_dir):
    return read_table(spark, data_dir, "sales_history")


def _req(spark, data_dir):
    return read_table(spark, data_dir, "sales_requests")


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows and missing values of every column of the raw sales history."""
    return profile_table(_hist(spark, data_dir))


def approx_profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and estimated distinct values of every sales history column."""
    return approx_profile_table(_hist(spark, data_dir))


def sales_profile_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of every sales history column per month of delivery and overall, from stored daily summaries.

    The summaries go to ``<out>/days``. ``day_profiles.store_days`` adds or replaces single days there,
    and ``day_profiles.profile_periods`` answers for any period without reading deliveries again.
    """
    out = output_dir(spark, "sales_profile_by_month", out_dir)
    store_days(_hist(spark, data_dir), "loaded_at", f"{out}/days", anew=True)
    return profile_periods(spark, f"{out}/days", F.trunc("day", "month")).withColumnRenamed("period", "month")


def _promo_median(spark, data_dir, approx):
    train = _hist(spark, data_dir).select(parse_number("onpromotion").alias("onpromotion"))
    req = _req(spark, data_dir).select("id", parse_number("onpromotion").alias("onpromotion"))
    return impute_median(train, req, ["onpromotion"], approx=approx).select("id", "onpromotion")


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' missing promotion counts filled with the exact history median."""
    return _promo_median(spark, data_dir, approx=False)


def approx_median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' missing promotion counts filled with an approximate history median."""
    return _promo_median(spark, data_dir, approx=True)


def encode_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family codes by first appearance in history (loaded_at, then id); unseen -1."""
    train = _hist(spark, data_dir).select("family", "loaded_at", "id")
    req = _req(spark, data_dir).select("id", "family")
    return encoders.encode_ordinal(train, req, "family", ["loaded_at", "id"], "family_code").select(
        "id", "family_code"
    )


def encode_label_job(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """Family codes in sorted name order, fitted on history (or history and requests)."""
    train = _hist(spark, data_dir).select("family")
    req = _req(spark, data_dir).select("id", "family")
    return encoders.encode_label(train, req, "family", fit_on, "family_encoded").select("id", "family_encoded")


def encode_one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family indicator arrays with one layout for history and requests."""
    train = _hist(spark, data_dir).select("family")
    req = _req(spark, data_dir).select("id", "family")
    return encoders.encode_one_hot(train, req, "family", "family_onehot").select("id", "family_onehot")


def encode_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family replaced by its mean historical sales; unseen by the overall mean."""
    train = _hist(spark, data_dir).select("family", "sales")
    req = _req(spark, data_dir).select("id", "family")
    return encoders.encode_target(train, req, "family", "sales", "family_target").select("id", "family_target")


def encode_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family replaced by its share of history rows; unseen by 0."""
    train = _hist(spark, data_dir).select("family")
    req = _req(spark, data_dir).select("id", "family")
    return encoders.encode_frequency(train, req, "family", "family_freq").select("id", "family_freq")


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every sales history row."""
    df = calendar_features(_hist(spark, data_dir).select("id", "date"))
    return df.select("id", "date", "year", "month", "day", "week", "day_of_week", "is_weekend")


def holiday_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag of every sales history row."""
    hol = read_table(spark, data_dir, "holiday_events")
    return holiday_flag(_hist(spark, data_dir).select("id", "date"), hol).select("id", "date", "is_holiday")


def impute_defaults_job(spark: SparkSession, data_dir: str, values: dict | None = None) -> DataFrame:
    """Store attributes with numeric gaps as 0 and text gaps as the most frequent value."""
    stores = read_table(spark, data_dir, "store_master")
    out = impute_defaults(stores, stores, numeric=["cluster"], categorical=["city", "state", "type"],
                          values=values)
    return out.select("store_nbr", "city", "state", "type", "cluster")


def forward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily oil prices with gaps carried forward in date order."""
    oil = read_table(spark, data_dir, "oil_prices")
    return forward_fill(oil.select("date", "dcoilwtico"), "date", ["dcoilwtico"])


def enrich_auxiliary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history widened with store, traffic, filled oil and holiday columns."""
    facts = _hist(spark, data_dir).select("id", "date", "store_nbr", "family", "sales", "onpromotion")
    out = enrich_auxiliary(
        facts,
        stores=read_table(spark, data_dir, "store_master"),
        traffic=read_table(spark, data_dir, "store_traffic"),
        oil=read_table(spark, data_dir, "oil_prices"),
        holidays=read_table(spark, data_dir, "holiday_events"),
    )
    return out.select(
        "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "type_x", "cluster",
        "transactions", "dcoilwtico", "type_y", "locale", "transferred",
    )


def sample_cap_job(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = 42) -> DataFrame:
    """The sales history capped at n rows by a repeatable sample without replacement."""
    return sample_cap(_hist(spark, data_dir), n, seed)


def sales_features_as_known(spark: SparkSession, data_dir: str, horizon: int = 16) -> DataFrame:
    """Lag and trailing features of every clean sales row and request, from deliveries that had arrived in time."""
    raw = read_raw_sales(spark, data_dir)
    columns = ["is_test", "id", "date", "store_nbr", "family", "sales"]
    sold = clean_sales(raw).withColumn("is_test", F.lit(0)).select(*columns)
    asked = read_table(spark, data_dir, "sales_requests").select(
        F.lit(1).alias("is_test"), "id", parse_date("date").alias("date"), "store_nbr",
        F.upper(trim_ws("family")).alias("family"), F.lit(None).cast("double").alias("sales"))
    return known_features(sold.union(asked), accepted_sales(raw), horizon)
