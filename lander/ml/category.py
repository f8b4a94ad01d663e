"""Learn an artist row's language category from its content.

Keys do not always carry a usable category (``japanesetop100.csv``, folders, non-Latin
names), so the category is learned from rows whose label is known and predicted
for landed rows.  The model is a Spark ML pipeline: word tokens of the genre list
and the writing systems used in the names, hashed into a fixed-size vector, and a
multinomial naive Bayes classifier.  Training is one distributed aggregation pass;
the model's size is fixed by the hashing width, whatever the data size, and
scoring is a per-row map.  The same data gives the same model and predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lander.schemas import CATEGORY

# The categories the landing zone's partners deliver.
LABELS = ["chinese", "japanese", "korean"]
HASH_WIDTH = 1 << 18


def _script_tags(text):
    """One tag word per character of a script that hints at a language."""
    tagged = F.regexp_replace(text, r"[\p{IsHangul}]", " hangul ")
    tagged = F.regexp_replace(tagged, r"[\p{IsHiragana}\p{IsKatakana}]", " kana ")
    tagged = F.regexp_replace(tagged, r"[\p{IsHan}]", " han ")
    return F.regexp_replace(tagged, r"[^a-z ]", " ")


def content_columns(df: DataFrame) -> DataFrame:
    """Adds ``genre_text`` (lower-cased genre list) and ``script_text`` (script tags of names)."""
    names = F.concat_ws(
        " ",
        *[F.coalesce(F.col(c), F.lit("")) for c in ("artist_name", "top_track", "top_track_album")],
    )
    tags = _script_tags(F.regexp_replace(names, r"[A-Za-z]", " "))
    return df.withColumn("genre_text", F.lower(F.coalesce(F.col("genres"), F.lit("")))).withColumn(
        "script_text", tags
    )


def pipeline() -> Pipeline:
    genre_words = RegexTokenizer(inputCol="genre_text", outputCol="genre_words", pattern=r"[\[\]',\s]+", minTokenLength=1)
    genre_parts = RegexTokenizer(inputCol="genre_text", outputCol="genre_parts", pattern=r"[^a-z&]+", minTokenLength=1)
    scripts = RegexTokenizer(inputCol="script_text", outputCol="scripts", pattern=r"\s+", minTokenLength=1)
    tf_words = HashingTF(inputCol="genre_words", outputCol="f_words", numFeatures=HASH_WIDTH, binary=True)
    tf_parts = HashingTF(inputCol="genre_parts", outputCol="f_parts", numFeatures=HASH_WIDTH, binary=True)
    tf_scripts = HashingTF(inputCol="scripts", outputCol="f_scripts", numFeatures=1 << 4)
    features = VectorAssembler(inputCols=["f_words", "f_parts", "f_scripts"], outputCol="features")
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[genre_words, genre_parts, scripts, tf_words, tf_parts, tf_scripts, features, model])


def training_rows(stored: DataFrame) -> DataFrame:
    """Stored rows whose category is one of the known labels."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    known = stored.where(F.col(CATEGORY).isin(LABELS))
    return content_columns(known).withColumn(
        "label", (F.array_position(labels, F.col(CATEGORY)) - 1).cast("double")
    )


def fit(stored: DataFrame) -> PipelineModel:
    return pipeline().fit(training_rows(stored))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus predicted_category and confidence (the top class probability)."""
    scored = model.transform(content_columns(rows))
    labels = F.array(*[F.lit(x) for x in LABELS])
    probs = vector_to_array("probability")
    return scored.select(
        *keep,
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_category"),
        F.array_max(probs).cast("double").alias("confidence"),
    )
