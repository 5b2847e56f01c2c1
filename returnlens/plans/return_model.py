"""Return-prediction jobs: boosted trees on train-only encodings (fixed settings, or tuned by a
seeded random search), a random forest baseline, feature importances, scoring every order with a
stored model, and oversampling of returned lines.

Every job reads the raw tables, prepares line features with Spark, fits Spark ML models on the
training side only and stores what it produces (model, encodings, metrics, predictions) in a
new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.operators import evaluate as EV
from returnlens.operators import features as FT
from returnlens.operators import model as M
from returnlens.operators import publish as PB
from returnlens.operators import split as SP
from returnlens.operators.explore import rank_top
from returnlens.operators.oversample import smote
from returnlens.plans.model_prep import SEED, TEST_FRACTION, features_of, order_split_of, stratified_split_of
from returnlens.plans.reports import cleaned, graph_of
from returnlens.schema import CATEGORICAL_FEATURES
from returnlens.session import run_folder, stored
from returnlens.sources.csv import read_csv, write_csv

FIXED_SETTINGS = M.BoostedSettings(n_estimators=100, max_depth=5, learning_rate=0.1, subsample=1.0, colsample=1.0)
ROW_COLUMNS = ["order_id", "customer_id", "product_id", "returned_flag", "is_test"]


@dataclass
class TrainingSet:
    """Assembled rows of both sides (ids, label, weight, is_test, features), stored, and the feature
    stages fitted on the training side."""

    rows: DataFrame
    features: PipelineModel
    customer_rates: DataFrame
    product_rates: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))

    def slot_names(self) -> list[str]:
        return FT.slot_names(self.rows)


def training_set(split: DataFrame, leave_one_out: bool = False, leave_order_out: bool = False) -> TrainingSet:
    """Train-only encodings and class weights, then one-hot features fitted on train lines."""
    cust, prod = FT.fit_encoding(split.filter(~F.col("is_test")))
    encoded = stored(FT.apply_encoding(split, cust, prod, leave_one_out=leave_one_out, leave_order_out=leave_order_out), "encoded")
    return assembled(encoded, cust, prod)


def assembled(encoded: DataFrame, cust: DataFrame, prod: DataFrame) -> TrainingSet:
    """Class weights and one-hot features of encoded lines, both learned from the training side."""
    weights = FT.class_weights(encoded.filter(~F.col("is_test")))
    prepared = M.prepare(encoded, CATEGORICAL_FEATURES, FT.ENCODED_NUMERIC, keep_unseen=False, label="returned_flag")
    prepared = FT.with_class_weight(prepared, weights)
    stages = M.feature_pipeline(CATEGORICAL_FEATURES, FT.ENCODED_NUMERIC, keep_unseen=False)
    feature_model = M.fit_pipeline(prepared.filter(~F.col("is_test")), stages)
    rows = stored(feature_model.transform(prepared).select(*ROW_COLUMNS, "label", "weight", "features"), "assembled")
    return TrainingSet(rows, feature_model, cust, prod)


def store_model(folder: str, ts: TrainingSet, classifier_model) -> str:
    """Store the full scoring pipeline and the train-only encodings it needs."""
    PipelineModel(stages=ts.features.stages + [classifier_model]).write().save(f"{folder}/model")
    ts.customer_rates.write.parquet(f"{folder}/customer_rates")
    ts.product_rates.write.parquet(f"{folder}/product_rates")
    return folder


def store_auc(spark: SparkSession, folder: str, scored: DataFrame, score: str = "predicted_proba") -> DataFrame:
    path = f"{folder}/test_auc"
    EV.roc_auc(scored, "returned_flag", score).write.parquet(path)
    return spark.read.parquet(path)


def boosted_return_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced boosted trees with fixed settings (100 trees, depth 5, learning rate 0.1) fitted
    on the stratified training side; every test line scored with its probability of return."""
    ts = training_set(stratified_split_of(spark, tables_dir))
    model = M.boosted_classifier(FIXED_SETTINGS, "weight", SEED).fit(ts.train)
    scored = M.probability_of_return(model.transform(ts.test))
    return scored.select("order_id", "returned_flag", "predicted_proba")


def predict_returns_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free variant: all lines of an order on one side, leave-one-out training encodings,
    fixed boosted settings. Stores the model with its encodings and the test AUC."""
    ts = training_set(order_split_of(spark, tables_dir), leave_one_out=True)
    model = M.boosted_classifier(FIXED_SETTINGS, "weight", SEED).fit(ts.train)
    folder = run_folder(spark, "return-model-by-order")
    store_model(folder, ts, model)
    scored = M.probability_of_return(model.transform(ts.test)).select("order_id", "returned_flag", "predicted_proba")
    path = f"{folder}/test_predictions"
    scored.write.parquet(path)
    stored = spark.read.parquet(path)
    store_auc(spark, folder, stored)
    return stored


def predict_returns_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 20 trees on basic amounts and one-hot attributes (unseen values and
    nulls share one bucket), fitted on a random 80/20 split. Stores the test AUC, exports the
    test predictions as a headed CSV folder (written by the executors) and writes the predicted
    class onto the order nodes."""
    sides = stored(SP.split_random(features_of(spark, tables_dir), TEST_FRACTION, SEED), "sides")
    prepared = M.prepare(sides, CATEGORICAL_FEATURES, FT.BASIC_NUMERIC, keep_unseen=True, label="returned_flag")
    stages = M.feature_pipeline(CATEGORICAL_FEATURES, FT.BASIC_NUMERIC, keep_unseen=True)
    feature_model = M.fit_pipeline(prepared.filter(~F.col("is_test")), stages)
    rows = feature_model.transform(prepared).select(*ROW_COLUMNS, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    forest = M.forest_classifier(20, SEED).fit(rows.filter(~F.col("is_test")))
    folder = run_folder(spark, "return-forest")
    PipelineModel(stages=feature_model.stages + [forest]).write().save(f"{folder}/model")
    scored = M.probability_of_return(forest.transform(rows.filter(F.col("is_test"))))
    path = f"{folder}/test_predictions"
    scored.select("order_id", "returned_flag", "prediction", "predicted_proba").write.parquet(path)
    tested = spark.read.parquet(path)
    store_auc(spark, folder, tested)
    write_csv(tested.select("order_id", "returned_flag", "prediction"), f"{folder}/predictions_csv")
    graph = graph_of(spark, tables_dir)
    PB.publish_predicted_class(graph.orders, tested).write.parquet(f"{folder}/nodes_order")
    rows.unpersist()
    return tested.select("order_id", "returned_flag", "prediction")


SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("draw", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("colsample", T.DoubleType()),
        T.StructField("mean_auc", T.DoubleType()),
        T.StructField("best", T.BooleanType()),
    ]
)


@dataclass
class SearchedModel:
    folder: str
    training: TrainingSet
    model: object
    search: DataFrame


def search_and_refit(
    spark: SparkSession,
    tables_dir: str,
    draws: int = 20,
    folds: int = 3,
    parallelism: int | None = None,
    grid: dict = M.SEARCH_GRID,
    model_folder: str | None = None,
) -> SearchedModel:
    """Random search over the boosted grid by k-fold exact AUC on the training lines, then the
    best setting refit on all training lines and stored with its encodings.

    The search is the expensive step (draws x folds boosted fits): pass a new model_folder to keep
    its model, and score with score_orders() from there, in this or any later session.
    """
    ts = training_set(stratified_split_of(spark, tables_dir))
    folder = model_folder or run_folder(spark, "return-model")
    if parallelism is None:
        # Concurrent fits keep the cores busy while each fit runs its many small per-tree jobs;
        # every fit holds its growing ensemble in the driver, which bounds how many run at once.
        parallelism = 4
    train = M.fold_column(ts.train, folds, SEED, ROW_COLUMNS + ["label"])
    settings = M.draw_settings(draws, SEED, grid)
    results = M.random_search(train, settings, folds, SEED, "weight", parallelism)
    best = M.best_draw(results)
    # One row per draw: a table the size of the search, built on the driver.
    table = spark.createDataFrame(
        [
            (d, s.n_estimators, s.max_depth, s.learning_rate, s.subsample, s.colsample, auc, d == best)
            for d, s, auc in results
        ],
        SEARCH_SCHEMA,
    )
    table.write.parquet(f"{folder}/search")
    model = M.boosted_classifier(settings[best - 1], "weight", SEED).fit(ts.train)
    store_model(folder, ts, model)
    return SearchedModel(folder, ts, model, spark.read.parquet(f"{folder}/search"))


def random_search_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty seeded draws from the 324-setting boosted grid, each scored by three-fold AUC on
    the training lines; the best is refit on all training lines and stored."""
    return search_and_refit(spark, tables_dir).search


IMPORTANCE_SCHEMA = "rank int, feature string, importance double"


def importances_of(spark: SparkSession, searched: SearchedModel, n: int = 10) -> DataFrame:
    # The importance vector has one entry per feature slot: model-sized, not data-sized.
    top = M.top_importances(searched.model, searched.training.slot_names(), n)
    return spark.createDataFrame(top, IMPORTANCE_SCHEMA)


def predict_returns_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned boosted model end to end: search, refit, test predictions with predicted class,
    stored test AUC, ROC curve and top-ten importances, CSV export and publication of the
    predictions onto the order nodes."""
    searched = search_and_refit(spark, tables_dir)
    folder = run_folder(spark, "boosted-predictions")
    scored = M.probability_of_return(searched.model.transform(searched.training.test))
    preds = scored.select(
        "order_id",
        (F.col("predicted_proba") >= 0.5).cast("int").alias("predicted_return"),
        "predicted_proba",
        "returned_flag",
    )
    preds.write.parquet(f"{folder}/test_predictions")
    stored = spark.read.parquet(f"{folder}/test_predictions")
    store_auc(spark, folder, stored)
    EV.roc_curve(stored, "returned_flag", "predicted_proba").write.parquet(f"{folder}/roc_curve")
    importances_of(spark, searched).write.parquet(f"{folder}/feature_importances")
    write_csv(stored.select("order_id", "predicted_return", "predicted_proba"), f"{folder}/predictions_csv")
    graph = graph_of(spark, tables_dir)
    published = stored.select(
        "order_id", (F.col("predicted_return") == 1).alias("predicted_return"), F.col("predicted_proba").alias("predicted_prob")
    )
    PB.publish_predictions(graph.orders, published).write.parquet(f"{folder}/nodes_order")
    return stored.select("order_id", "predicted_return", "predicted_proba")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of the tuned boosted model, named."""
    return importances_of(spark, search_and_refit(spark, tables_dir))


def score_lines(lines: DataFrame, model_folder: str) -> DataFrame:
    """order_id, predicted_return and predicted_prob of every line, by a stored model and its stored
    encodings."""
    spark = lines.sparkSession
    model = PipelineModel.load(f"{model_folder}/model")
    cust = spark.read.parquet(f"{model_folder}/customer_rates")
    prod = spark.read.parquet(f"{model_folder}/product_rates")
    encoded = FT.apply_encoding(lines.withColumn("is_test", F.lit(True)), cust, prod)
    prepared = M.prepare(encoded, CATEGORICAL_FEATURES, FT.ENCODED_NUMERIC, keep_unseen=False, label="returned_flag")
    scored = M.probability_of_return(model.transform(prepared), "predicted_prob")
    return scored.select("order_id", (F.col("predicted_prob") >= 0.5).alias("predicted_return"), "predicted_prob")


def score_orders(spark: SparkSession, tables_dir: str, model_folder: str) -> DataFrame:
    """Score every cleaned line with a stored model and write one prediction per order (the largest
    line probability) onto the order nodes."""
    preds = score_lines(features_of(spark, tables_dir), model_folder)
    graph = graph_of(spark, tables_dir)
    path = f"{run_folder(spark, 'scored-orders')}/nodes_order"
    PB.publish_predictions(graph.orders, preds).write.parquet(path)
    return spark.read.parquet(path).select("order_id", "predicted_return", "predicted_prob")


def score_all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and store the boosted model, load it back and publish one prediction per order."""
    return score_orders(spark, tables_dir, search_and_refit(spark, tables_dir).folder)


def fit_fixed_boosted(spark: SparkSession, tables_dir: str, model_folder: str) -> tuple[TrainingSet, object]:
    """Fit the boosted trees with fixed settings on the stratified training side and store them with
    their encodings in a new folder."""
    ts = training_set(stratified_split_of(spark, tables_dir))
    model = M.boosted_classifier(FIXED_SETTINGS, "weight", SEED).fit(ts.train)
    store_model(model_folder, ts, model)
    return ts, model


def boosted_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of the boosted model with fixed settings, named."""
    ts, model = fit_fixed_boosted(spark, tables_dir, run_folder(spark, "boosted-model"))
    return spark.createDataFrame(M.top_importances(model, ts.slot_names(), 10), IMPORTANCE_SCHEMA)


def boosted_split_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten features that decide most splits of the boosted model with fixed settings, the other
    usual measure of importance; ties go to the smaller name."""
    folder = run_folder(spark, "boosted-splits")
    ts = training_set(stratified_split_of(spark, tables_dir))
    M.boosted_classifier(FIXED_SETTINGS, "weight", SEED).fit(ts.train).write().save(folder)
    counts = M.split_counts(spark, folder, ts.slot_names())
    return rank_top(counts, 10, [F.col("splits").desc(), F.col("feature").asc()], ["feature", "splits"])


def score_orders_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the boosted model with fixed settings, load it back and publish one prediction per
    order."""
    folder = run_folder(spark, "boosted-model")
    fit_fixed_boosted(spark, tables_dir, folder)
    return score_orders(spark, tables_dir, folder)


def best_f1_threshold(scored: DataFrame, label: str = "returned_flag", score: str = "predicted_proba") -> float:
    """The score with the largest F1 of the rule score >= threshold, the largest in ties; 0.5 without
    positive rows."""
    counts = EV.running_totals(EV.score_counts(scored, label, score), "score", ["pos", "neg"], descending=True)
    positives = scored.where(F.col(label) == 1).count()
    f1 = 2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.lit(positives))
    best = counts.agg(F.max(F.struct(f1.alias("f1"), "score"))["score"]).first()[0]
    return best if positives else 0.5


def tune_return_threshold(spark: SparkSession, tables_dir: str, model_folder: str | None = None, settings: M.BoostedSettings = FIXED_SETTINGS) -> DataFrame:
    """Choose the decision threshold without test lines and compare it with 0.5 on them.

    Each third of the training lines is scored by boosted trees, and customer and product rates, that
    learned from the other two; the threshold has the largest F1 over these scores. The model fitted on
    all training lines is stored with it in model_folder, or a new folder."""
    folder = model_folder or run_folder(spark, "tuned-return-model")
    split = stored(stratified_split_of(spark, tables_dir), "sides")
    lines = stored(SP.stratified_folds(split.where("not is_test").drop("is_test"), "returned_flag", 3, SEED), "folds")
    scores = []
    for fold in range(3):
        part = training_set(lines.withColumn("is_test", F.col("fold") == fold).drop("fold"))
        model = M.boosted_classifier(settings, "weight", SEED).fit(part.train)
        scores.append(stored(M.probability_of_return(model.transform(part.test)).select("returned_flag", "predicted_proba"), "fold-scores"))
    tuned = best_f1_threshold(scores[0].unionByName(scores[1]).unionByName(scores[2]))
    ts = training_set(split)
    model = M.boosted_classifier(settings, "weight", SEED).fit(ts.train)
    store_model(folder, ts, model)
    tested = stored(M.probability_of_return(model.transform(ts.test)).select("returned_flag", "predicted_proba"), "test-scores")
    rules = spark.createDataFrame([("default", 0.5), ("tuned", float(tuned))], "rule string, threshold double")
    counted = []
    for rule, threshold in (("default", 0.5), ("tuned", tuned)):
        guess = tested.withColumn("prediction", (F.col("predicted_proba") >= F.lit(threshold)).cast("int"))
        counted.append(EV.confusion_counts(guess).select(F.lit(rule).alias("rule"), "tp", "fp", "tn", "fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    result = rules.join(counted[0].unionByName(counted[1]), "rule").withColumns(
        {"precision": F.try_divide(tp, tp + fp), "recall": F.try_divide(tp, tp + fn), "f1": F.try_divide(2 * tp, 2 * tp + fp + fn)}
    )
    result.coalesce(1).write.parquet(f"{folder}/thresholds")
    return spark.read.parquet(f"{folder}/thresholds")


NEW_ORDERS_FROM = "2023-01-01"


def dated_lines(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """Line features of all dated orders; is_test tells orders placed from the cutoff on."""
    lines = cleaned(spark, tables_dir)
    placed = lines.groupBy("order_id").agg((F.min("order_date") >= F.lit(cutoff).cast("date")).alias("is_test"))
    return FT.line_features(lines).join(placed.where("is_test is not null"), "order_id")


def fit_past_orders(spark: SparkSession, tables_dir: str, model_folder: str, cutoff: str = NEW_ORDERS_FROM) -> None:
    """Fit the boosted trees with fixed settings on the lines of orders placed before the cutoff, each
    line's own order left out of its customer and product rates. The new model_folder receives the
    model, the rates and the ten largest feature importances."""
    ts = training_set(stored(dated_lines(spark, tables_dir, cutoff), "dated-lines"), leave_order_out=True)
    model = M.boosted_classifier(FIXED_SETTINGS, "weight", SEED).fit(ts.train)
    store_model(model_folder, ts, model)
    top = M.top_importances(model, ts.slot_names(), 10)
    spark.createDataFrame(top, IMPORTANCE_SCHEMA).write.parquet(f"{model_folder}/importances")


def score_new_orders(spark: SparkSession, tables_dir: str, model_folder: str, cutoff: str = NEW_ORDERS_FROM) -> DataFrame:
    """One prediction per order placed from the cutoff on, its largest line probability, by a model
    stored in this or an earlier session. Stores the predictions, their ROC AUC and the order nodes
    with the predictions in a new folder."""
    folder = run_folder(spark, "new-orders")
    lines = score_lines(dated_lines(spark, tables_dir, cutoff).where("is_test").drop("is_test"), model_folder)
    best = lines.groupBy("order_id").agg(F.max("predicted_prob").alias("predicted_prob"))
    best.select("order_id", (F.col("predicted_prob") >= 0.5).alias("predicted_return"), "predicted_prob").write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    PB.publish_predictions(graph_of(spark, tables_dir).orders, predictions).write.parquet(f"{folder}/nodes_order")
    known = spark.read.parquet(f"{folder}/nodes_order").where("predicted_prob is not null")
    store_auc(spark, folder, known.select(F.col("returned").cast("int").alias("returned_flag"), "predicted_prob"), "predicted_prob")
    return predictions


def predict_returns_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn returns from past orders, store the model and predict which new orders come back."""
    folder = run_folder(spark, "past-orders-model")
    fit_past_orders(spark, tables_dir, folder)
    return score_new_orders(spark, tables_dir, folder)


def predict_returns_smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on training lines balanced with synthetic returned lines instead of class
    weights. Stores the test predictions, their ROC AUC and a headed CSV folder of them."""
    split = stratified_split_of(spark, tables_dir)
    cust, prod = FT.fit_encoding(split.filter(~F.col("is_test")))
    encoded = FT.apply_encoding(split, cust, prod)
    encoded = stored(encoded.withColumns({c: F.col(c).cast("double") for c in FT.ENCODED_NUMERIC}), "encoded")
    train = smote(encoded.where("not is_test"), FT.ENCODED_NUMERIC, "returned_flag", group=["sub_category"], k=5, seed=SEED)
    ts = assembled(train.drop("is_synthetic").unionByName(encoded.where("is_test")), cust, prod)
    model = M.boosted_classifier(FIXED_SETTINGS, None, SEED).fit(ts.train)
    folder = run_folder(spark, "smote-predictions")
    scored = M.probability_of_return(model.transform(ts.test))
    returned = (F.col("predicted_proba") >= 0.5).cast("int").alias("predicted_return")
    scored.select("order_id", "returned_flag", returned, "predicted_proba").write.parquet(f"{folder}/test_predictions")
    predictions = spark.read.parquet(f"{folder}/test_predictions")
    store_auc(spark, folder, predictions)
    write_csv(predictions, f"{folder}/predictions_csv")
    return predictions


SMOTE_NUMERIC = ["sales", "quantity", "discount", "profit", "ship_delay_days", "unit_price"]


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines of the stratified split balanced with synthetic returned lines, each
    interpolated between a returned line and a near returned line of the same sub-category."""
    split = stratified_split_of(spark, tables_dir)
    train = split.filter(~F.col("is_test")).drop("is_test")
    numeric = train.withColumns({c: F.col(c).cast("double") for c in SMOTE_NUMERIC})
    return smote(numeric, SMOTE_NUMERIC, "returned_flag", group=["sub_category"], k=5, seed=SEED)
