"""Latent factor model that predicts ratings as dot products of customer and product vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.cells import NormBands, VoronoiCells
from shelfpick.operators.als import (
    CUSTOMER,
    GOOD,
    AlsSettings,
    Side,
    fit_vectors,
    solve_least_squares,
)
from shelfpick.operators.joins import lookup_each
from shelfpick.operators.probing import NUM_PROBES, find_approximate_matches
from shelfpick.operators.search import find_top_k_lists, find_top_k_matches
from shelfpick.sources.scratch import materialize

# Schema of a saved model: one row per customer and one per product.
MODEL_SCHEMA = "side string, id string, ratings bigint, factors array<float>"


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. ``customers`` and ``goods`` hold ids, rating counts and factors."""

    customers: DataFrame
    goods: DataFrame
    settings: AlsSettings = AlsSettings()

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> "FactorModel":
        """Fit with ALS. ``ratings`` needs ``uid`` and ``gid``, and is scanned several times."""
        return cls(*fit_vectors(ratings, settings), settings)

    @classmethod
    def from_table(
        cls, df: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> "FactorModel":
        """Load a model from a DataFrame that conforms to ``MODEL_SCHEMA``."""
        customers, goods = (
            df.filter(F.col("side") == side.name)
            .select("id", "ratings", "factors")
            .toDF(side.id, "ratings", side.factors)
            for side in (CUSTOMER, GOOD)
        )
        return cls(customers, goods, settings)

    def as_table(self) -> DataFrame:
        return to_model_rows(self.customers, CUSTOMER).unionByName(
            to_model_rows(self.goods, GOOD)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each pair; null if its customer or product is unknown."""
        terms = (
            f"double(cust_factors[{dim}]) * good_factors[{dim}]"
            for dim in range(self.settings.factors)
        )
        goods = self.goods.drop("ratings")
        customers = self.customers.drop("ratings")
        with_vectors = lookup_each(pairs, "left", good_id=goods, cust_id=customers)
        return with_vectors.select(
            *pairs.columns, F.expr(" + ".join(terms)).alias("prediction")
        )

    def recommend(
        self, size: int, barred: DataFrame | None = None, vectors: bool = False
    ) -> DataFrame:
        """Return each customer's top ``size`` products by predicted ``score``, with their ``rank``.

        Pairs in ``barred`` are excluded. Set ``vectors`` to add both factor vectors to each row.
        """
        if barred is not None:
            barred = barred.select(CUSTOMER.id, GOOD.id)
        sides = (self._searchable(side, vectors) for side in (CUSTOMER, GOOD))
        return _format_recommendations(
            find_top_k_matches(*sides, size, NormBands, barred), CUSTOMER, GOOD, vectors
        )

    def recommend_packed(self, size: int) -> DataFrame:
        """Like ``recommend`` with vectors, but return all of a customer's ``matches`` in one row."""
        sides = (self._searchable(side, vectors=True) for side in (CUSTOMER, GOOD))
        return find_top_k_lists(*sides, size, NormBands)

    def recommend_nearly(self, size: int, probes: int = NUM_PROBES) -> DataFrame:
        """Approximate ``recommend`` with vectors, searching each customer's top ``probes`` cells."""
        sides = (self._searchable(side, vectors=True) for side in (CUSTOMER, GOOD))
        matches = find_approximate_matches(*sides, size, NormBands, probes)
        return _format_recommendations(matches, CUSTOMER, GOOD, vectors=True)

    def audience(self, size: int, vectors: bool = False) -> DataFrame:
        """Return each product's top ``size`` customers, ranked by predicted ``score``."""
        sides = (self._searchable(side, vectors) for side in (GOOD, CUSTOMER))
        return _format_recommendations(
            find_top_k_matches(*sides, size, NormBands), GOOD, CUSTOMER, vectors
        )

    def similar_goods(self, size: int, probes: int = NUM_PROBES) -> DataFrame:
        """Search ``probes`` cells for each product's top ``size`` matches by cosine similarity."""

        def normalize_vectors(zero_vector_padding: str, *columns: str) -> DataFrame:
            # For unit vectors, the nearest neighbour has the highest cosine similarity. Zero vectors
            # map to an extra dimension, different for each side, so their similarity is always 0.
            return self.goods.withColumn(
                "length",
                F.expr(
                    "sqrt(aggregate(good_factors, 0D, (sum, x) -> sum + pow(x, 2)))"
                ),
            ).selectExpr(
                *columns,
                "transform(good_factors, x -> if(length = 0, 0D, x / length))"
                f" || if(length = 0, array({zero_vector_padding}), array(0D, 0D)) AS vector",
            )

        matches = find_approximate_matches(
            normalize_vectors("1D, 0D", "good_id", "good_factors AS factors"),
            normalize_vectors("0D, 1D", "good_id AS other_id"),
            size,
            VoronoiCells,
            probes,
            others_only=True,
        )
        similarity = "greatest(1 + score / 2, -1) AS similarity"
        return matches.selectExpr("good_id", "rank", "other_id", similarity, "factors")

    def fold_in(self, ratings: DataFrame) -> "FactorModel":
        """Return a model fitted to the customers in ``ratings``, keeping product factors fixed."""
        with_factors = ratings.join(self.goods, GOOD.id)
        customers = solve_least_squares(
            with_factors, CUSTOMER, GOOD, self.goods, self.settings
        )
        return FactorModel(materialize(customers), self.goods, self.settings)

    def _searchable(self, side: Side, vectors: bool) -> DataFrame:
        df = self.goods if side is GOOD else self.customers
        factor_cols = [side.factors] * vectors
        return df.select(side.id, F.col(side.factors).alias("vector"), *factor_cols)


def _format_recommendations(
    matches: DataFrame, query_side: Side, candidate_side: Side, vectors: bool
) -> DataFrame:
    factor_cols = [CUSTOMER.factors, GOOD.factors] if vectors else []
    return matches.select(
        query_side.id, "rank", candidate_side.id, "score", *factor_cols
    )


def to_model_rows(vectors: DataFrame, side: Side) -> DataFrame:
    """Convert one side's factor vectors to ``MODEL_SCHEMA``."""
    return vectors.selectExpr(
        f"'{side.name}' AS side",
        f"{side.id} AS id",
        "ratings",
        f"{side.factors} AS factors",
    )
