"""Route chat messages as health-data or fitness-coaching questions.

A text classifier learned from hand labels with Spark ML: lower-cased word
unigrams and bigrams plus character trigrams (which carry the multilingual and
misspelt questions), hashed to a fixed-width vector, IDF-weighted, and a
multinomial naive Bayes model, which trains in a single aggregation pass.
Training and scoring are distributed Spark ML stages.

Labelled messages are scored by cross-fitting: folds are a hash of the stripped
text, so every logged copy of a question lands in the same fold (identical texts
always get one prediction), and each labelled message is predicted by the model
trained on the other folds. Unlabelled messages are scored the same way, so
predictions depend only on the text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.columns import strip_ws
from vitalflow.session import stage_table

N_FOLDS = 5
HEALTH, FITNESS = "health", "fitness"


def _features() -> list:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"(?U)[^\w]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    chars = RegexTokenizer(inputCol="_padded", outputCol="_chars", pattern="", toLowercase=True)
    char3 = NGram(n=3, inputCol="_chars", outputCol="_char3")
    pad = SQLTransformer(statement="SELECT *, concat(' ', _text, ' ') AS _padded FROM __THIS__")
    tf_w = HashingTF(inputCol="_words", outputCol="_tf_w", numFeatures=1 << 14)
    tf_b = HashingTF(inputCol="_bigrams", outputCol="_tf_b", numFeatures=1 << 14)
    tf_c = HashingTF(inputCol="_char3", outputCol="_tf_c", numFeatures=1 << 14)
    idf_w = IDF(inputCol="_tf_w", outputCol="_idf_w")
    idf_b = IDF(inputCol="_tf_b", outputCol="_idf_b")
    idf_c = IDF(inputCol="_tf_c", outputCol="_idf_c")
    vec = VectorAssembler(inputCols=["_idf_w", "_idf_b", "_idf_c"], outputCol="features")
    return [pad, words, bigrams, chars, char3, tf_w, tf_b, tf_c, idf_w, idf_b, idf_c, vec]


def intent_pipeline() -> Pipeline:
    nb = NaiveBayes(labelCol="label", featuresCol="features", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=_features() + [nb])


def _prepare(messages: DataFrame) -> DataFrame:
    text = strip_ws(F.coalesce(F.col("text"), F.lit("")))
    return messages.withColumn("_text", text).withColumn(
        "_fold", F.pmod(F.xxhash64(F.col("_text")), F.lit(N_FOLDS)).cast("int")
    )


def training_set(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct labelled messages with a 0/1 label (1 = health)."""
    m = messages.dropDuplicates(["message_id"]).select("message_id", "user_id", "text")
    lab = labels.select("message_id", F.when(F.col("expected") == HEALTH, 1.0).otherwise(0.0).alias("label"))
    return _prepare(m.join(lab, "message_id", "inner"))


def _label(pred_col: str = "prediction"):
    return F.when(F.col(pred_col) == 1.0, F.lit(HEALTH)).otherwise(F.lit(FITNESS))


def fit_intent_model(train: DataFrame) -> PipelineModel:
    return intent_pipeline().fit(train)


def predict_intents(messages: DataFrame, labels: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per distinct message with ``predicted_intent``.

    Every message is scored by the model of the fold its text hashes to, trained on
    the labels of the other folds: labelled messages are thereby cross-fitted, and
    identical texts always get the same prediction. Where there is nothing to learn from,
    the prediction is null. A model trained on every label is saved to ``model_path`` when
    given (and there are labels), for routing new messages.
    """
    train = stage_table(messages.sparkSession, training_set(messages, labels), "intent-training")
    folds = {r._fold for r in train.select("_fold").distinct().collect()}
    msgs = _prepare(messages.dropDuplicates(["message_id"]).select("message_id", "user_id", "text"))
    if model_path and folds:
        fit_intent_model(train).write().overwrite().save(model_path)
    scored = []
    for k in range(N_FOLDS):
        part = msgs.where(F.col("_fold") == k)
        if not folds - {k}:
            scored.append(part.select("message_id", "user_id", F.lit(None).cast("string").alias("predicted_intent")))
            continue
        part = fit_intent_model(train.where(F.col("_fold") != k)).transform(part)
        scored.append(part.select("message_id", "user_id", _label().alias("predicted_intent")))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out


def cross_fitted_accuracy(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Held-out agreement of the cross-fitted predictions with the hand labels."""
    preds = predict_intents(messages, labels)
    joined = preds.join(labels.select("message_id", "expected"), "message_id", "inner")
    return joined.agg(
        F.count_if(F.col("predicted_intent") == F.col("expected")).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy_pct", F.lit(100.0) * F.col("correct") / F.col("total"))
