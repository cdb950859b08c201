"""A learned no-show probability from booking-time features.

A pyspark.ml pipeline: each feature is a categorical value (NULL is its own
level), indexed and one-hot encoded, and a logistic regression is fitted on
labelled bookings outside the holdout. Weekday and time block enter as the
blocks where risk concentrates (Friday from noon, Monday morning) rather than
as a full cross; lead time as the three-week mark. Outcome columns (status,
payment, reason, lost revenue) are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.operators.risk import labelled
from slotlens.schemas import BOOKING_KEY


def _level(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("(none)"))


def _lead_band() -> Column:
    lead = F.col("booking_lead_days")
    return (F.when(lead.isNull(), F.lit("none")).when(lead < 0, F.lit("after"))
            .when(lead <= 7, F.lit("week")).when(lead <= 21, F.lit("three_weeks"))
            .otherwise(F.lit("long")))


# Feature name -> categorical expression over clean booking columns known at booking time.
FEATURES: dict[str, callable] = {
    "specialty": lambda: _level(F.col("specialty_id")),
    "clinic": lambda: _level(F.col("clinic_id")),
    "weekday_block": lambda: F.concat_ws("|", _level(F.col("weekday_name")), _level(F.col("time_block"))),
    "patient_type": lambda: _level(F.col("patient_type")),
    "lead_band": _lead_band,
    "channel": lambda: _level(F.col("source_channel")),
    "weekday": lambda: _level(F.col("weekday_name")),
    "time_block": lambda: _level(F.col("time_block")),
    "friday_after_noon": lambda: _level((F.col("weekday_name") == "Friday")
                                        & (F.col("time_block") != "morning")),
    "monday_morning": lambda: _level((F.col("weekday_name") == "Monday")
                                     & (F.col("time_block") == "morning")),
    "long_lead": lambda: _level(F.col("booking_lead_days") > 21),
}
# The default set: specialty, the two risky weekday blocks, patient type, the
# three-week lead mark and channel. Held-out comparisons of richer sets (clinic,
# full weekday-by-block cross, finer lead bands) gave lower AUC: the extra
# levels add variance without adding signal.
DEFAULT_FEATURES = ("specialty", "friday_after_noon", "monday_morning", "patient_type", "long_lead",
                    "channel")


def holdout(clean: DataFrame, modulus: int = 5) -> Column:
    """Rows kept out of training: appointment_id mod `modulus` = 0."""
    return F.pmod(F.col("appointment_id"), F.lit(modulus)) == 0


def features(clean: DataFrame, names=DEFAULT_FEATURES) -> DataFrame:
    return clean.withColumns({**{f"f_{n}": FEATURES[n]() for n in names},
                              "label": F.col("is_no_show").cast("double")})


def model_stages(names=DEFAULT_FEATURES, reg_param: float = 0.0) -> Pipeline:
    cols = [f"f_{n}" for n in names]
    index = StringIndexer(inputCols=cols, outputCols=[f"{c}_i" for c in cols], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_v" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=reg_param, standardization=False)
    return Pipeline(stages=[index, onehot, assemble, lr])


def fit_no_show_model(clean: DataFrame, names=DEFAULT_FEATURES, reg_param: float = 0.0) -> PipelineModel:
    train = features(labelled(clean).where(~holdout(clean)), names)
    return model_stages(names, reg_param).fit(train)


def score_no_show(model: PipelineModel, clean: DataFrame, names=DEFAULT_FEATURES) -> DataFrame:
    """Every clean booking with its predicted no-show probability."""
    scored = model.transform(features(clean, names))
    return scored.select(*BOOKING_KEY,
                         vector_to_array("probability")[1].alias("no_show_probability"))
