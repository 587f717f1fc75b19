"""Customer churn prediction, so that at-risk customers can be won back before they are purged.

Labels are derived from the order history. Features are computed as of some years before the cutoff,
and a logistic regression learns which customers placed no orders between then and the cutoff. The
same features are then computed as of the cutoff and scored.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tillbook.functions.dates import years_before
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Added to the days between a customer's first and last order, so a single order has a defined rate.
ORDER_RATE_PRIOR_DAYS = 180

_FEATURES = ["orders_missed", "pace", "orders"]


def predict_inactivity(
    customers: DataFrame, orders: DataFrame, cutoff: date, years: int = 2
) -> DataFrame:
    """Predict the probability of no orders for `years`, per customer who ordered before `cutoff`."""
    training_cutoff = years_before(cutoff, years)
    per_customer = orders.filter(col("order_date") < cutoff).groupBy("customer_id")
    per_customer = per_customer.agg(
        _build_features(training_cutoff).alias("then"),
        _build_features(cutoff).alias("now"),
        (F.max("order_date") < training_cutoff).cast("double").alias("label"),
    )
    features_df = materialize(per_customer.join(customers, "customer_id", "semi"))
    probability = _fit_model(
        features_df.filter(isnotnull("then")).select("then.*", "label")
    )
    scoring_df = features_df.select("customer_id", "now.*")
    return scoring_df.select("customer_id", probability.alias("inactive_probability"))


def _build_features(as_of: date) -> Column:
    """Build log-scaled features before `as_of`: expected orders missed, order rate, order count."""
    order_date = when(col("order_date") < as_of, col("order_date"))
    n_orders = count(order_date)
    first_date = F.min(order_date)
    last_date = F.max(order_date)
    order_rate = n_orders / (datediff(last_date, first_date) + ORDER_RATE_PRIOR_DAYS)
    values = [
        log1p(datediff(lit(as_of), last_date) * order_rate),
        log(order_rate),
        log(n_orders),
    ]
    features = struct([value.alias(name) for value, name in zip(values, _FEATURES)])
    return when(n_orders > 0, features)


def _fit_model(training_df: DataFrame) -> Column:
    """Fit the model and return its prediction as a column expression over the features.

    Training rows are binned on a grid with step 0.25 and weighted by count. The features are
    log-scaled, so the grid stays small for any number of customers, and fitting it in a fixed order
    is reproducible.
    """
    binned_features = [(F.round(col(name) * 4) / 4).alias(name) for name in _FEATURES]
    bin_counts = training_df.groupBy(*binned_features, "label").count()
    grid, metrics = materialize_with_metrics(
        bin_counts.repartition(1).sortWithinPartitions(*_FEATURES, "label"),
        inactive=F.sum(col("label") * col("count")),
        customers=F.sum("count"),
    )
    n_inactive = metrics["inactive"] or 0
    n_customers = metrics["customers"] or 0
    if n_inactive in (0, n_customers):
        return lit((n_inactive + 1) / (n_customers + 2))

    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        grid
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
