"""The 17 profile and spending features used to measure customer similarity."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpick.functions import profile
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.purchases import with_purchase_totals
from shelfpick.operators.ranking import with_position
from shelfpick.session import run_concurrently
from shelfpick.sources import files
from shelfpick.sources.warehouse import Warehouse

# Profile codes used as features without further encoding.
CATEGORICAL_FEATURES = (
    "province_id",
    "city_id",
    "district_id",
    "sex",
    "marital_status",
    "education_id",
    "vocation",
    "post",
)
# All features, in feature vector order.
FEATURES = (
    *CATEGORICAL_FEATURES,
    "comp_id",
    "mslevel",
    "reg_date",
    "lasttime",
    "age",
    "user_score",
    "logincount",
    "buycount",
    "pay",
)
# Lower bound on a bin's share, so that empty bins keep the population stability index finite.
MIN_BIN_SHARE = 1e-4


def company_numbers(customers: DataFrame) -> DataFrame:
    """Index companies from 0 by descending frequency, with ties broken by name and null last.

    The mapping is a DataFrame rather than a model's label list because it grows with the number of
    customers.
    """
    counts = customers.groupBy("company").agg(F.count("*").alias("customers"))
    indexed = with_position(
        counts, [F.isnull("company"), F.desc("customers"), "company"]
    )
    return indexed.selectExpr("int(position - 1) AS comp_id", "company", "customers")


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes profiles as unscaled features, relative to the customers it was fitted on."""

    companies: DataFrame
    other_company: int
    first_registration: int | None
    first_login: int | None

    @classmethod
    def fit(cls, customers: DataFrame) -> "ProfileEncoder":
        """Compute the company index and the earliest registration and last-login days."""
        stats = customers.agg(
            F.count_distinct("company").alias("other_company"),
            F.min(profile.day_number("create_at")).alias("first_registration"),
            F.min(profile.day_number("last_login_time")).alias("first_login"),
        )
        companies, row = run_concurrently(
            customers.sparkSession, partial(company_numbers, customers), stats.first
        )
        return cls(
            companies.filter("company IS NOT NULL").drop("customers"), **row.asDict()
        )

    def transform(
        self, customers: DataFrame, purchase_totals: DataFrame, as_of: date
    ) -> DataFrame:
        """Return ``cust_id`` and the unscaled features.

        ``purchase_totals`` holds each buyer's order count and spending. A null or unseen company
        gets the index after the known ones. All other missing values are filled with 0.
        """
        registration_day, last_login_day = map(
            profile.day_number, ("create_at", "last_login_time")
        )
        derived_cols = {
            "comp_id": F.coalesce("comp_id", F.lit(self.other_company)),
            "mslevel": profile.bucketize("membership_level", profile.MEMBERSHIP_LIMITS),
            "reg_date": registration_day - F.lit(self.first_registration),
            "lasttime": last_login_day - F.lit(self.first_login),
            "age": profile.bucketize("years", profile.AGE_LIMITS),
            "user_score": profile.bucketize("biz_point", profile.BONUS_POINT_LIMITS),
            "logincount": profile.bucketize("login_count", profile.LOGIN_LIMITS),
        }
        profiles = (
            lookup_join(customers, self.companies, "company", "left")
            .withColumn("years", profile.age_in_years(as_of))
            .withColumns(derived_cols)
            .select("cust_id", *CATEGORICAL_FEATURES, *derived_cols)
            .fillna(0)
        )
        return with_purchase_totals(profiles, purchase_totals).select(
            "cust_id", *FEATURES
        )


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scales each feature's fitted range to [0, 1]. Constant features become 0.5."""

    low: list[float | None]
    high: list[float | None]

    @classmethod
    def fit(cls, features: DataFrame) -> "RangeScaler":
        min_max_exprs = [
            f"array({', '.join(f'double({agg_func}({name}))' for name in FEATURES)})"
            for agg_func in ("min", "max")
        ]
        return cls(*features.selectExpr(*min_max_exprs).first())

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the scaled ``feature`` vector, unclipped. Return no rows if fitted on empty data."""
        scaled_exprs = [
            (
                "0.5D"
                if low == high
                else f"(double({name}) - ({low!r}D)) / {high - low!r}D"
            )
            for name, low, high in zip(FEATURES, self.low, self.high)
        ]
        vectors = features.withColumn(
            "feature", F.expr(f"array({', '.join(scaled_exprs)})")
        )
        return vectors.limit(0) if None in self.low else vectors


@dataclass(frozen=True)
class FeatureModel:
    """The fitted encoder and scaler needed to build feature vectors for new customers."""

    encoder: ProfileEncoder
    scaler: RangeScaler

    def transform(
        self, customers: DataFrame, purchase_totals: DataFrame, as_of: date
    ) -> DataFrame:
        return self.scaler.transform(
            self.encoder.transform(customers, purchase_totals, as_of)
        )

    def save(self, path: str) -> None:
        encoder_params = dict(vars(self.encoder))
        companies = encoder_params.pop("companies")
        Warehouse(companies.sparkSession, path).publish("companies", companies)
        settings = {"encoder": encoder_params, "scaler": vars(self.scaler)}
        files.write_json(companies.sparkSession, f"{path}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        settings = files.read_json(spark, f"{path}/settings.json")
        encoder = ProfileEncoder(
            spark.read.parquet(f"{path}/companies"), **settings["encoder"]
        )
        return cls(encoder, RangeScaler(**settings["scaler"]))


def compute_feature_stats(features: DataFrame) -> DataFrame:
    """Return each feature's min, max and mean, and its raw and scaled standard deviation."""
    values_sql = ", ".join(f"double({name})" for name in FEATURES)
    return (
        features.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
        .groupBy("place")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("spread"),
        )
        .withColumn("feature", F.lit(list(FEATURES))[F.col("place")])
        .selectExpr(
            "feature",
            "place + 1 AS position",
            "min_value",
            "max_value",
            "mean_value",
            "spread",
            "coalesce(try_divide(spread, max_value - min_value), 0) AS scaled_spread",
        )
    )


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int
) -> DataFrame:
    """Return per-feature drift metrics for the ``current`` vectors against ``baseline``.

    ``outside_share`` is the fraction of current values outside the baseline range.
    ``stability_index`` is the population stability index (PSI) over ``num_bins`` equal-width bins
    of that range, plus an underflow and an overflow bin.
    """
    value, is_new = F.col("value"), F.col("is_new")
    in_range_bin = F.least(F.floor(value * num_bins), F.lit(num_bins - 1))
    bin_index = F.when(value < 0, -1).when(value > 1, num_bins).otherwise(in_range_bin)
    bin_counts = (
        baseline.selectExpr("feature", "false AS is_new")
        .unionByName(current.selectExpr("feature", "true AS is_new"))
        .select("is_new", F.posexplode("feature").alias("place", "value"))
        .groupBy("place", bin_index.alias("bin"))
        .agg(F.count_if(~is_new).alias("base"), F.count_if(is_new).alias("new"))
    )
    feature_window = Window.partitionBy("place")
    shares = {
        name: F.try_divide(name, F.sum(name).over(feature_window))
        for name in ("base", "new")
    }
    expected, actual = (F.greatest(name, F.lit(MIN_BIN_SHARE)) for name in shares)
    is_out_of_range = ~F.col("bin").between(0, num_bins - 1)
    return (
        bin_counts.withColumns(shares)
        .dropna()
        .groupBy(F.lit(list(FEATURES))[F.col("place")].alias("feature"))
        .agg(
            F.sum(F.when(is_out_of_range, F.col("new")).otherwise(0)).alias(
                "outside_share"
            ),
            F.sum((actual - expected) * F.ln(actual / expected)).alias(
                "stability_index"
            ),
        )
    )
