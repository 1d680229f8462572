"""Market response: how much does each offer lift conversion, and can a model predict it?

Breakdowns are one unpivot + one aggregate; uplift is one aggregate + a window over
the handful of offers. The response model is boosted trees on recipient features
(history tier, flags and one indicator per zip code, channel and offer), trained on a
keyed 80% split and evaluated on the rest. It can also score recipients under offers
that they did not get, by exchanging the offer's indicators.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronage.learning.artefacts import load_json, new_version, newest_version, publish, save_json
from patronage.learning.histogram_boosting import BoostedTrees, TreeSettings, fit_boosted_trees
from patronage.operators.clustering import ClusterModel, ValueClusterer
from patronage.operators.encoding import CategoryEncoder
from patronage.operators.profile import rate_by
from patronage.operators.ranking import running_totals
from patronage.operators.splits import holdout_split
from patronage.operators.uplift import offer_uplift, uptick
from patronage.plans.segmentation import rfm_segments
from patronage.operators.lines import kept_lines
from patronage import __version__
from patronage.session import staged, work_root
from patronage.sources import read_table

BREAKDOWN_DIMENSIONS = ["recency", "zip_code", "is_referral", "channel", "offer"]
NUMERIC_FEATURES = ["recency", "history", "used_discount", "used_bogo", "is_referral", "history_cluster"]
CATEGORY_FEATURES = ["zip_code", "channel", "offer"]


def _recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "campaign_recipients")


def market_response_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate by recency, zip code, referral, channel and offer, in one pass."""
    rates = rate_by(_recipients(spark, source_dir), BREAKDOWN_DIMENSIONS, "conversion")
    return rates.select(
        F.col("attribute").alias("dimension"), "value", "rows", F.col("rate").alias("conversion_rate")
    )


def offer_uplift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion, order and revenue uplift of each offer over the no-offer group."""
    return offer_uplift(_recipients(spark, source_dir))


def fit_history_clusters(recipients: DataFrame, k: int = 5) -> ClusterModel:
    return ValueClusterer(k).fit(recipients, ["history"])


def history_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Five purchase-history clusters by ascending mean, with size, range and conversion rate."""
    rec = _recipients(spark, source_dir).transform(staged)
    model = fit_history_clusters(rec, k)
    tiered = model.transform(rec.where(F.col("history").isNotNull()), {"history": "history_cluster"})
    return tiered.groupBy("history_cluster").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.min("history").alias("min_history"),
        F.max("history").alias("max_history"),
        F.avg("history").alias("mean_history"),
        F.avg("conversion").alias("conversion_rate"),
    )


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = rfm_segments(kept_lines(read_table(spark, source_dir, "invoice_lines")))
    return table.select("customer_id", "segment")


def segment_offer_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recipients, conversions and conversion rate per (RFM segment, offer)."""
    joined = _recipients(spark, source_dir).join(_segments(spark, source_dir), "customer_id", "left")
    return joined.groupBy("segment", "offer").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.sum("conversion").cast("long").alias("conversions"),
        (F.sum("conversion") / F.count(F.lit(1))).alias("conversion_rate"),
    )


def segment_offer_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer uplift over the no-offer group within each RFM segment."""
    joined = _recipients(spark, source_dir).join(_segments(spark, source_dir), "customer_id")
    return offer_uplift(joined.where(F.col("segment").isNotNull()), by=["segment"])


class ResponseModel:
    """History clusters, category vocabularies, fill values and boosted trees for conversion."""

    def __init__(self, clusters: ClusterModel, encoder: CategoryEncoder, fills: dict, trees: BoostedTrees):
        self.clusters, self.encoder, self.fills, self.trees = clusters, encoder, fills, trees

    def features(self) -> list[str]:
        return NUMERIC_FEATURES + self.encoder.feature_names()

    @staticmethod
    def _encode(df: DataFrame, clusters: ClusterModel, encoder: CategoryEncoder, fills: dict) -> DataFrame:
        tiered = clusters.transform(df, {"history": "history_cluster"})
        # Missing history is filled with the training mean and its cluster marked -1.
        filled = tiered.withColumns(
            {
                "history": F.coalesce(F.col("history"), F.lit(fills["history"])),
                "history_cluster": F.coalesce(F.col("history_cluster"), F.lit(-1)),
            }
        )
        onehot = CategoryEncoder(binary={}, onehot=encoder.onehot)
        return filled.withColumns(onehot.columns())

    def feature_array(self, offer: str | None = None) -> Column:
        """The features of an encoded row; with ``offer``, as if the recipient had got that offer."""
        indicators = dict(zip(self.encoder.indicator_names("offer"), self.encoder.onehot["offer"]))
        value = lambda name: F.col(name) if offer is None or name not in indicators else F.lit(indicators[name] == offer).cast("int")
        return F.array(*[value(name).cast("double") for name in self.features()])

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with the features and ``conversion_probability``."""
        encoded = self._encode(df, self.clusters, self.encoder, self.fills)
        return encoded.withColumn("conversion_probability", self.trees.probabilities(self.feature_array())[1])

    def score_offers(self, df: DataFrame, offers: list[str]) -> DataFrame:
        """``df`` with ``by_offer``: the conversion probability under each of ``offers``, whatever was sent."""
        encoded = self._encode(df, self.clusters, self.encoder, self.fills)
        under = [F.struct(F.lit(o).alias("offer"), self.trees.probabilities(self.feature_array(o))[1].alias("probability")) for o in offers]
        return encoded.withColumn("by_offer", F.array(*under).cast("array<struct<offer: string, probability: double>>"))

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(
            spark,
            {"clusters": self.clusters.to_json(), "encoder": self.encoder.to_json(), "fills": self.fills},
            f"{path}/preparation",
        )
        self.trees.save(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ResponseModel":
        raw = load_json(spark, f"{path}/preparation")
        return cls(
            ClusterModel.from_json(raw["clusters"]),
            CategoryEncoder.from_json(raw["encoder"]),
            raw["fills"],
            BoostedTrees.load(spark, f"{path}/trees"),
        )

    @classmethod
    def fit(
        cls, split: DataFrame, rounds: int = 100, depth: int = 6, rate: float = 0.3
    ) -> "ResponseModel":
        train = split.where(F.col("split") == "train").transform(staged)
        # History tiers are those of the whole recipient table, as in the history cluster report.
        clusters = fit_history_clusters(split)
        encoder = CategoryEncoder(binary={}, onehot={})
        levels = CategoryEncoder.fit(train, CATEGORY_FEATURES)
        encoder.onehot = {**levels.onehot, **{c: v for c, v in levels.binary.items()}}
        fills = {"history": float(train.agg(F.avg("history")).first()[0] or 0.0)}
        enc = cls._encode(train, clusters, encoder, fills)
        model = cls(clusters, encoder, fills, None)
        rows = enc.select(model.feature_array().alias("x"), "conversion")
        model.trees = fit_boosted_trees(rows, [TreeSettings(depth, rate)], [0, 1], rounds, label="conversion")[0].trees
        return model


def _model_dir(spark: SparkSession, source_dir: str) -> str:
    # Keyed by the tables and the library version, so a model saved by other code is never loaded.
    digest = hashlib.md5(f"{source_dir}|{__version__}".encode()).hexdigest()[:16]
    return f"{work_root(spark)}/patronage/models/response/{digest}"


def response_split(spark: SparkSession, source_dir: str, test_share: float = 0.2, seed: int = 56) -> DataFrame:
    return holdout_split(_recipients(spark, source_dir), "customer_id", test_share, seed)


def response_model(spark: SparkSession, source_dir: str) -> ResponseModel:
    """The newest saved response model for these tables; fitted and saved if there is none."""
    path = newest_version(spark, _model_dir(spark, source_dir)) or save_new_response_model(spark, source_dir)
    return ResponseModel.load(spark, path)


def save_new_response_model(spark: SparkSession, source_dir: str) -> str:
    """Fit on the 80% side of the recipients as they are now and save it as a new version; returns its path."""
    path = new_version(_model_dir(spark, source_dir))
    ResponseModel.fit(response_split(spark, source_dir)).save(spark, path)
    publish(spark, path)
    return path


def holdout_scores(spark: SparkSession, source_dir: str, model: ResponseModel | None = None) -> DataFrame:
    model = model or response_model(spark, source_dir)
    holdout = response_split(spark, source_dir).where(F.col("split") == "test")
    return model.score(holdout)


def conversion_probability_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion probability for every distinct holdout recipient row."""
    scored = holdout_scores(spark, source_dir)
    return scored.select("customer_id", "offer", "conversion", "conversion_probability").dropDuplicates(
        ["customer_id", "offer", "conversion"]
    )


def response_model_uptick(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real against predicted extra orders and revenue per offer over the 20% holdout, from a model fitted on this run."""
    model = ResponseModel.load(spark, save_new_response_model(spark, source_dir))
    return uptick(holdout_scores(spark, source_dir, model))


def recommended_offers(recipients: DataFrame, model: ResponseModel, control: str = "No Offer", order_value: float = 25.0) -> DataFrame:
    """The offer most likely to convert each recipient, and the revenue expected beyond sending none.

    All offers that occur among ``recipients`` are compared; equal ones go to ``control``,
    then to the first by name. The offer that a recipient really got has no influence.
    """
    rows = recipients.dropDuplicates()
    offers = sorted(r[0] for r in rows.select("offer").where("offer IS NOT NULL").distinct().collect())  # a handful of names
    scored = model.score_offers(rows.withColumn("offer", F.lit(None).cast("string")), offers)
    ranked = F.transform("by_offer", lambda o: F.struct((-o["probability"]).alias("p"), (o["offer"] != control).alias("sent"), o["offer"].alias("offer")))
    none = F.get(F.filter("by_offer", lambda o: o["offer"] == control), 0)["probability"]
    best = scored.select("customer_id", F.array_min(ranked).alias("best"), none.alias("control_probability"))
    return best.select(
        "customer_id",
        F.col("best.offer").alias("recommended_offer"),
        (-F.col("best.p")).alias("recommended_probability"),
        "control_probability",
        (order_value * (-F.col("best.p") - F.col("control_probability"))).alias("expected_revenue_gain"),
    )


def offer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best offer for every recipient, by a response model fitted on this run."""
    model = ResponseModel.load(spark, save_new_response_model(spark, source_dir))
    return recommended_offers(_recipients(spark, source_dir), model)


def targeting_curve(recipients: DataFrame, model: ResponseModel, control: str = "No Offer", parts: int = 10) -> DataFrame:
    """Real gain of each offer over ``control`` in every tenth of its recipients, those with the highest predicted gain first.

    An offer is judged on the recipients who got it or ``control``. Their predicted gain
    compares both for the same person, whichever was sent. A rate is null where nobody got the
    offer, or nobody got ``control``.
    """
    rows = recipients.dropDuplicates().where("offer IS NOT NULL")
    offers = sorted(r[0] for r in rows.select("offer").distinct().collect())  # a handful of names
    scored = model.score_offers(rows, offers)
    under = lambda offer: F.get(F.filter("by_offer", lambda o: o["offer"] == offer), 0)["probability"]
    sent = F.col("offer") != control
    judged = F.filter("by_offer", lambda o: (o["offer"] != control) & (~sent | (o["offer"] == F.col("offer"))))
    each = scored.select("customer_id", "conversion", sent.alias("sent"), under(control).alias("base"), F.explode(judged).alias("under"))
    ranked = running_totals(
        each.select("customer_id", "conversion", "sent", F.col("under.offer").alias("offer"), (F.col("base") - F.col("under.probability")).alias("loss"), F.lit(1).alias("one")),
        "offer", ["loss", "customer_id", "sent", "conversion"], {"place": "one"},
    )
    sizes = ranked.groupBy("offer").agg(F.count("*").alias("n"))
    size, longer = F.floor(F.col("n") / parts), F.col("n") % parts  # the first parts hold one more
    head = longer * (size + 1)
    tenth = F.when(F.col("place") <= head, F.ceil(F.col("place") / (size + 1))).otherwise(longer + F.ceil(F.try_divide(F.col("place") - head, size)))
    counted = ranked.join(F.broadcast(sizes), "offer").groupBy("offer", tenth.cast("int").alias("tenth")).agg(
        F.count_if("sent").alias("treated"),
        F.count_if(~F.col("sent")).alias("control"),
        (-F.avg("loss")).alias("mean_predicted_gain"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("conversion"))), F.lit(0)).alias("won"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("conversion"))), F.lit(0)).alias("control_won"),
    )
    so_far = Window.partitionBy("offer").orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0)  # ten rows an offer
    total = lambda c: F.sum(c).over(so_far)
    return counted.select(
        "offer", "tenth", "treated", "control", "mean_predicted_gain",
        (F.try_divide("won", "treated") - F.try_divide("control_won", "control")).alias("observed_gain"),
        (F.try_divide(total("won"), total("treated")) - F.try_divide(total("control_won"), total("control"))).alias("gain_so_far"),
    )


def campaign_targeting_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each offer gains among the holdout recipients that a response model fitted on this run ranks highest."""
    model = ResponseModel.load(spark, save_new_response_model(spark, source_dir))
    holdout = response_split(spark, source_dir).where(F.col("split") == "test")
    return targeting_curve(holdout, model)


OFFER_UPLIFT_SQL = """WITH per AS (
  SELECT offer, count(*) AS rows, avg(conversion) AS conversion_rate FROM campaign_recipients
  WHERE offer IS NOT NULL GROUP BY offer
),
c AS (SELECT max(conversion_rate) AS ctrl FROM per WHERE offer = 'No Offer')
SELECT offer, CAST(rows AS BIGINT) AS rows, conversion_rate,
       round_even((conversion_rate - ctrl) * 100, 2) AS conversion_uplift_pct,
       round_even((conversion_rate - ctrl) * rows, 2) AS order_uplift,
       round_even((conversion_rate - ctrl) * rows * 25, 2) AS revenue_uplift
FROM per, c WHERE offer <> 'No Offer'"""

MARKET_RESPONSE_BREAKDOWNS_SQL = """WITH long AS (
  SELECT 'recency' AS dimension, CAST(recency AS VARCHAR) AS value, conversion FROM campaign_recipients
  UNION ALL SELECT 'zip_code', zip_code, conversion FROM campaign_recipients
  UNION ALL SELECT 'is_referral', CAST(is_referral AS VARCHAR), conversion FROM campaign_recipients
  UNION ALL SELECT 'channel', channel, conversion FROM campaign_recipients
  UNION ALL SELECT 'offer', offer, conversion FROM campaign_recipients
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS rows, avg(conversion) AS conversion_rate
FROM long GROUP BY dimension, value"""
