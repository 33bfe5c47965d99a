"""Tell casual from professional games by what the games themselves say.

A logistic regression over hashed traits: words of the event's name, time
control, how names are written, rating and length ranges. Each trait counts as
present or not, so a source never seen before is judged by what it shares with
the known ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.plans.workspace import new_workspace

PROFESSIONAL = "professional"
HASHED = 1 << 14
LEARNED_FROM = 500_000  # games of each cohort at most, picked by hash
HELD_OUT = 5  # one in so many games is not learned from


def _written_like(name: str) -> Column:
    """The shape of a name: 'Carlsen, Magnus' gives 'a, a', 'bot_42' gives 'a_9'."""
    letters = F.regexp_replace(name, r"\p{L}[\p{L}\p{M}�]*", "a")
    return F.regexp_replace(letters, r"\p{Nd}+", "9")


def game_traits() -> Column:
    """Traits of a parsed game as an array of words."""
    event = F.filter(F.split(F.lower("event"), r"[^\p{L}]+"), lambda w: w != "")
    single = {"control": F.col("time_control"), "end": F.col("termination"),
              "white": _written_like("white"), "black": _written_like("black"),
              "white_elo": F.floor(F.try_divide(F.expr("try_cast(white_elo AS INT)"), F.lit(200))),
              "black_elo": F.floor(F.try_divide(F.expr("try_cast(black_elo AS INT)"), F.lit(200))),
              "plies": F.floor(F.col("num_moves") / 20)}
    named = [F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit("?"))) for k, v in single.items()]
    return F.concat(F.transform(event, lambda w: F.concat(F.lit("event="), w)), F.array(*named))


@dataclass
class CohortModel:
    """Estimates how likely a game is professional; without a ``model`` every game gets ``constant``."""

    constant: float
    model: PipelineModel | None = None
    correct: float | None = None  # share of right labels on games not learned from
    tested: int = 0

    def score(self, games: DataFrame) -> DataFrame:
        """Replace ``traits`` by ``p_professional`` and ``game_type``."""
        kept = [c for c in games.columns if c not in ("traits", "p_professional", "game_type")]
        if self.model is None:
            found = games.select(*kept, F.lit(self.constant).alias("p_professional"))
        else:
            found = self.model.transform(games).select(*kept, F.get(vector_to_array("probability"), F.lit(1)).alias("p_professional"))
        return found.withColumn("game_type", F.when(F.col("p_professional") >= 0.5, PROFESSIONAL).otherwise("casual"))


def fit_cohort_model(games: DataFrame) -> CohortModel:
    """Learn from games with ``traits`` and ``game_type``.

    Both cohorts weigh the same, however many games each has. Up to
    ``LEARNED_FROM`` games of each are used; they are picked by a hash of their
    traits, so the order of games changes nothing and equal games are never
    both learned from and tested. If there is only one cohort, every game gets
    it; without any games the answer is 0.5.
    """
    counts = dict(games.groupBy(F.col("game_type") == PROFESSIONAL).count().collect())
    pro, casual = counts.get(True, 0), counts.get(False, 0)
    if not pro or not casual:
        return CohortModel(0.5 if pro == casual else float(pro > 0))
    label = (F.col("game_type") == PROFESSIONAL).cast("double")
    picked = F.pmod(F.xxhash64("traits"), F.lit(1_000_003))
    tested = F.pmod(picked, F.lit(HELD_OUT)) == 0
    share = F.when(label == 1, F.lit(min(1.0, LEARNED_FROM / pro))).otherwise(F.lit(min(1.0, LEARNED_FROM / casual)))
    rows = games.filter(picked / 1_000_003 < share).select(
        "traits", label.alias("label"), F.when(label == 1, F.lit((pro + casual) / pro)).otherwise(F.lit((pro + casual) / casual)).alias("weight"), tested.alias("tested"))
    steps = [HashingTF(inputCol="traits", outputCol="features", numFeatures=HASHED, binary=True),
             LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, standardization=False)]
    learned = rows.filter("NOT tested")
    if learned.select("label").distinct().count() < 2:  # only where a cohort has a handful of games
        learned = rows
    # A fitted model refers to the session, which cannot go to tasks once it has observed metrics; a stored one does not.
    stored = new_workspace(games.sparkSession, "cohort-model")
    Pipeline(stages=steps).fit(learned).save(stored)
    model = PipelineModel.load(stored)
    right, n = model.transform(rows.filter("tested")).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.count("*")).head()
    return CohortModel(0.5, model, right, n)
