"""Predictive models with Spark ML: list price, loan uptake, days on market.

Each model is a Spark ML pipeline (indexing, one-hot encoding, imputation,
assembly, then the estimator), so featurisation, training and scoring run as
distributed jobs. Hold-out rows are chosen by a stable rule on the id (last
digit 0 or 5), never trained on, and scored to report accuracy.

Attribute rows are averaged per listing before joining, so a listing with two
attribute rows still gives one feature row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ranking import exact_median


def is_holdout(id_col: str) -> Column:
    """Rows whose id ends in 0 or 5: about a fifth, stable across runs."""
    return F.substring(F.col(id_col).cast("string"), -1, 1).isin("0", "5")


@dataclass(frozen=True)
class ModelRun:
    """A trained model, its predictions, and its hold-out metric."""

    model: PipelineModel
    predictions: DataFrame
    metric_name: str
    metric: float | None


def _pipeline(categorical: list[str], numeric: list[str], estimator) -> Pipeline:
    idx = [f"_{c}_idx" for c in categorical]
    vec = [f"_{c}_vec" for c in categorical]
    imputed = [f"_{c}_imp" for c in numeric]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=vec + imputed, outputCol="features", handleInvalid="keep"),
        estimator,
    ]
    return Pipeline(stages=stages)


def attributes_per_listing(attributes: DataFrame) -> DataFrame:
    """Mean numeric attributes and share of flags per listing_id."""
    def flag(c: str) -> Column:
        return F.avg(F.col(c).cast("double")).alias(c)

    return attributes.groupBy("listing_id").agg(
        F.avg("bedrooms").alias("bedrooms"), F.avg("bathrooms").alias("bathrooms"),
        F.avg("floor_number").alias("floor_number"), F.avg("total_floors").alias("total_floors"),
        F.avg("year_built").alias("year_built"), F.avg("metro_distance_km").alias("metro_distance_km"),
        flag("is_rented"), flag("parking_available"), flag("power_backup"),
        F.max(F.lower(F.trim("furnishing_status"))).alias("furnishing"))


_LISTING_NUMERIC = ["log_sqft", "latitude", "longitude", "listed_year"]
_ATTRIBUTE_NUMERIC = ["bedrooms", "bathrooms", "floor_number", "total_floors", "year_built",
                      "metro_distance_km", "is_rented", "parking_available", "power_backup"]


def listing_features(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Listing rows with model features (city and type normalised for case and spaces)."""
    return (listings
            .withColumn("city_key", F.lower(F.trim("city")))
            .withColumn("type_key", F.lower(F.trim("property_type")))
            .withColumn("log_sqft", F.when(F.col("sqft") > 0, F.log("sqft")))
            .withColumn("listed_year", F.year("date_listed").cast("double"))
            .join(attributes_per_listing(attributes), "listing_id", "left"))


def price_model(listings: DataFrame, attributes: DataFrame, max_iter: int = 100) -> ModelRun:
    """Learn log list price; predict a price for every distinct listing_id.

    A regularised linear model on log price: city and type indicators shift
    the price level, log area scales it, attributes adjust it. Labelled rows
    have price > 0 and sqft > 0; hold-out ids are never trained on. The metric
    is the hold-out median of |predicted / price - 1|.
    """
    feats = listing_features(listings, attributes).withColumn(
        "label", F.when((F.col("price") > 0) & (F.col("sqft") > 0), F.log("price")))
    estimator = LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_pred",
                                 maxIter=max_iter, regParam=0.001, elasticNetParam=0.0)
    pipe = _pipeline(["city_key", "type_key", "furnishing"], _LISTING_NUMERIC + _ATTRIBUTE_NUMERIC, estimator)
    train = feats.where(F.col("label").isNotNull() & ~is_holdout("listing_id"))
    model = pipe.fit(train)
    scored = model.transform(feats).withColumn("_pred", F.exp("log_pred"))
    predictions = scored.groupBy("listing_id").agg(F.avg("_pred").alias("predicted_price"))
    holdout = (scored.where(F.col("label").isNotNull() & is_holdout("listing_id"))
               .select(F.lit(1).alias("g"), F.abs(F.try_divide(F.col("_pred"), F.col("price")) - 1).alias("ape")))
    med = exact_median(holdout, ["g"], "ape").select("median").first()
    return ModelRun(model, predictions, "holdout_median_ape", med[0] if med else None)


def buyer_features(buyers: DataFrame, sales: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per buyer: buyer facts and the sale and listing reached through sale_id.

    A sale_id matching several sale or listing rows contributes their means.
    """
    sale = sales.groupBy("listing_id").agg(
        F.avg("sale_price").alias("sale_price"), F.avg("days_on_market").alias("days_on_market"),
        F.avg(F.month("date_sold")).alias("sold_month"), F.avg(F.year("date_sold")).alias("sold_year"))
    lst = listings.groupBy("listing_id").agg(
        F.avg("price").alias("list_price"), F.avg("sqft").alias("sqft"),
        F.max(F.lower(F.trim("city"))).alias("city_key"),
        F.max(F.lower(F.trim("property_type"))).alias("type_key"))
    facts = sale.join(lst, "listing_id", "left")
    return (buyers.select("buyer_id", F.col("sale_id").alias("listing_id"), "buyer_type", "payment_mode",
                          "loan_taken")
            .join(facts, "listing_id", "left")
            .withColumn("log_sale_price", F.when(F.col("sale_price") > 0, F.log("sale_price")))
            .withColumn("log_list_price", F.when(F.col("list_price") > 0, F.log("list_price")))
            .withColumn("label", F.col("loan_taken").cast("double")))


def loan_taken_model(buyers: DataFrame, sales: DataFrame, listings: DataFrame) -> ModelRun:
    """Probability that a buyer finances with a loan; loan_provider and
    loan_amount are left out because they reveal the answer. Metric: hold-out
    area under the ROC curve."""
    feats = buyer_features(buyers, sales, listings)
    estimator = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    pipe = _pipeline(["buyer_type", "payment_mode", "city_key", "type_key"],
                     ["log_sale_price", "log_list_price", "days_on_market", "sold_month", "sold_year", "sqft"],
                     estimator)
    model = pipe.fit(feats.where(F.col("label").isNotNull() & ~is_holdout("buyer_id")))
    scored = model.transform(feats)
    predictions = scored.select("buyer_id", vector_to_array(F.col("probability"))[1].alias("probability"))
    held = scored.where(F.col("label").isNotNull() & is_holdout("buyer_id"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held) if not held.isEmpty() else None
    return ModelRun(model, predictions, "holdout_auc", auc)


def days_on_market_model(listings: DataFrame, attributes: DataFrame, agents: DataFrame,
                         sales: DataFrame, max_iter: int = 100) -> ModelRun:
    """Learn days on market from sold listings; predict it for unsold listings.

    Features: listing facts, property attributes and the listing agent's
    stored profile. Metric: hold-out median absolute error in days.
    """
    agent = agents.select("agent_id", "rating", "experience_years", "avg_closing_days", "deals_closed")
    feats = (listing_features(listings, attributes)
             .withColumn("log_price", F.when(F.col("price") > 0, F.log("price")))
             .join(agent, "agent_id", "left"))
    sold = feats.join(sales.select("listing_id", F.col("days_on_market").alias("label"))
                      .where(F.col("label").isNotNull()), "listing_id")
    numeric = _LISTING_NUMERIC + _ATTRIBUTE_NUMERIC + ["log_price", "rating", "experience_years",
                                                       "avg_closing_days", "deals_closed"]
    estimator = LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_days",
                                 maxIter=max_iter, regParam=0.01, elasticNetParam=0.0)
    pipe = _pipeline(["city_key", "type_key", "furnishing"], numeric, estimator)
    model = pipe.fit(sold.where(~is_holdout("listing_id")))
    held = model.transform(sold.where(is_holdout("listing_id"))).select(
        F.lit(1).alias("g"), F.abs(F.col("predicted_days") - F.col("label")).alias("err"))
    med = exact_median(held, ["g"], "err").select("median").first()
    unsold = feats.join(sales.select("listing_id"), "listing_id", "left_anti")
    predictions = (model.transform(unsold)
                   .select("listing_id", "city", "agent_id",
                           F.greatest(F.col("predicted_days"), F.lit(0.0)).alias("predicted_days_on_market")))
    return ModelRun(model, predictions, "holdout_median_abs_error_days", med[0] if med else None)
