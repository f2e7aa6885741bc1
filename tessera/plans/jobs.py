"""End-to-end batch jobs: each reads the raw tables, writes its reports and returns its summary.

Every output is written with overwrite, so rerunning a job after a failure
replaces what a partial run left behind.  Outputs go to ``out_dir`` or, by
default, to a folder named after the job under the session's shared directory
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cluster as C
from tessera.operators import ratings as R
from tessera.operators import recommend as M
from tessera.operators import spatial as S
from tessera.operators import text as X
from tessera.operators.evaluate import classification_metrics, rmse
from tessera.session import fresh_path, work_path
from tessera.sources import tables
from tessera.sources.sinks import write_csv, write_quarantine, write_single_csv, write_vectors

SEED = 42


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or work_path(spark, "jobs", job)).rstrip("/")


def spam_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train logistic regression and a linear SVM on TF-IDF features; one metrics row per model.

    Lines from files other than the four message files are written to
    ``<out>/unknown_files``.  Features are fitted on training rows only.
    """
    out = _out(spark, out_dir, "spam_classifier")
    corpus, unknown = X.split_corpus(tables.mail_lines(spark, tables_dir))
    write_quarantine(unknown, f"{out}/unknown_files")
    data = X.with_terms(corpus).select("msg_id", "label", "is_train", "terms")
    featurized = X.featurize(data).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = featurized.where("is_train"), featurized.where(~F.col("is_train"))
    reports = []
    for name, estimator in (("logistic", X.logistic_regression()), ("svm", X.linear_svm())):
        model = estimator.fit(train)
        reports.append(X.model_report(X.score(model, test), name))
    result = reports[0].unionByName(reports[1])
    rows = result.collect()
    featurized.unpersist()
    return spark.createDataFrame(rows, result.schema)


def spam_tuning_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, strengths: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1, 1.0)
) -> DataFrame:
    """Choose the L2 strength of the logistic filter by cross-validation on training messages.

    Returns one row of metrics per strength; ``is_best`` marks the highest accuracy (tie: the larger
    strength).  That setting is fitted on all training rows and saved as ``<out>/model``; its metrics
    on test rows go to ``<out>/report``.
    """
    out = _out(spark, out_dir, "spam_tuning")
    corpus, _ = X.split_corpus(tables.mail_lines(spark, tables_dir))
    data = X.with_terms(corpus)
    train, test = data.where("is_train"), data.where(~F.col("is_train"))
    report = classification_metrics(X.cross_validate(X.text_folds(train), list(strengths)))
    rows = sorted(report.collect(), key=lambda r: r.l2)
    best = max(rows, key=lambda r: (r.accuracy, r.l2)).l2
    estimator = X.logistic_regression().setRegParam(best).setStandardization(False)
    Pipeline(stages=[X.feature_pipeline(), estimator]).fit(train.select("label", "terms")).write().overwrite().save(f"{out}/model")
    X.model_report(X.score(PipelineModel.load(f"{out}/model"), test), "logistic").write.mode("overwrite").parquet(f"{out}/report")
    return spark.createDataFrame([(*r, r.l2 == best) for r in rows], report.schema.add("is_best", "boolean"))


def naive_bayes_spam_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a naive Bayes filter, save it, and score every test message with the saved model.

    Writes ``<out>/model`` and ``<out>/report``, one row of metrics like those of ``spam_classifier_job``.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_path(spark, "jobs", "naive_bayes_spam")
    corpus, _ = X.split_corpus(tables.mail_lines(spark, tables_dir))
    data = X.with_terms(corpus).select("msg_id", "label", "is_train", "terms")
    X.fit_naive_bayes(data.where("is_train")).write.mode("overwrite").parquet(f"{out}/model")
    scored = score_saved_naive_bayes(spark, f"{out}/model", data.where(~F.col("is_train")))
    X.model_report(scored, "naive_bayes").write.mode("overwrite").parquet(f"{out}/report")
    return scored


def score_saved_naive_bayes(spark: SparkSession, model_path: str, messages: DataFrame) -> DataFrame:
    """Score (msg_id, label, terms) with a model that ``naive_bayes_spam_job`` has saved."""
    return X.score_naive_bayes(spark.read.parquet(model_path), messages)


def digit_cluster_count_job(spark: SparkSession, tables_dir: str, counts: range = range(2, 21), max_iter: int = 100) -> DataFrame:
    """Cost and silhouette of k-means for each number of clusters; ``is_best`` marks the largest silhouette."""
    valid, _ = C.split_pixel_lines(tables.digit_lines(spark, tables_dir))
    stats = C.fit_scaler(valid)
    # All fits read the same vectors, so these are made and counted once.  Each fit caches the bare
    # vectors in the form its steps read; it would not if this table had no other column.
    vectors = valid.select("row_no", array_to_vector(C.standardize(F.col("pixels"), stats)).alias("features"))
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    distinct = C.distinct_vectors_upto(vectors.select(vector_to_array("features").alias("z")), counts.stop)
    rows = [(k, *C.clustering_quality(C.kmeans(k, max_iter, seed=SEED).fit(C.features(vectors)), vectors)) for k in counts if k <= distinct]
    vectors.unpersist()
    best = max(rows, key=lambda r: (r[3], -r[0]), default=None)
    return spark.createDataFrame(
        [(*r, r is best) for r in rows], "k int, n_rows bigint, cost double, silhouette double, is_best boolean"
    )


def digit_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         k: int = 10, max_iter: int = 100) -> DataFrame:
    """Standardize pixel vectors, run k-means and write centroids in pixel units.

    Writes ``<out>/rejected_lines`` (malformed lines) and ``<out>/centroids``
    (one comma-joined line of 784 values per centroid).
    """
    out = _out(spark, out_dir, "digit_clustering")
    valid, rejected = C.split_pixel_lines(tables.digit_lines(spark, tables_dir))
    write_quarantine(rejected, f"{out}/rejected_lines")
    stats = C.fit_scaler(valid)
    z = valid.select("row_no", C.standardize(F.col("pixels"), stats).alias("z")).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_kmeans(z, k=k, max_iter=max_iter, seed=SEED)
    centres = C.centroids(model, stats, C.assign(model, z))
    rows = centres.collect()
    z.unpersist()
    result = spark.createDataFrame(rows, centres.schema)
    write_vectors(result, "centroid", f"{out}/centroids", order_by=["cluster"])
    return result


def film_recommender_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_iter: int = 50) -> DataFrame:
    """Compare the bias baseline with ALS on a 70/30 split and write the exploration reports.

    Writes ``most_rated`` (titles, one file), ``top_rated_genres`` (title,
    genre), ``pair_support`` (film_a, film_b, support) and
    ``recommendations`` (user_id, film_id) as headerless CSV folders.
    """
    out = _out(spark, out_dir, "film_recommender")
    films = tables.films(spark, tables_dir)
    events = tables.film_ratings(spark, tables_dir)
    current = R.current_ratings(events).persist(StorageLevel.MEMORY_AND_DISK)

    counts = R.film_rating_counts(current, films)
    top = R.most_rated_films(counts)
    write_single_csv(top, f"{out}/most_rated", order_by=["rank"], columns=["title"])
    means = R.genre_film_means(current, films)
    write_csv(R.top_rated_film_genres(means).orderBy("rank").select("title", "genre"), f"{out}/top_rated_genres")
    first = R.first_films(films)
    support = R.pair_support(R.restrict_to_films(R.distinct_interactions(events), first))
    write_csv(support, f"{out}/pair_support")

    split = current.withColumn("is_train", M.hashed_split(F.col("user_id"), F.col("film_id"), 0.7, SEED))
    train = split.where("is_train").select("user_id", "film_id", "rating")
    test = split.where(~F.col("is_train")).select("user_id", "film_id", "rating")

    baseline = M.BiasBaseline().fit(train)
    base_err = rmse(baseline.transform(test)).select(F.lit("baseline").alias("model"), "n_scored", "rmse")
    als_model = M.fit_als(train, M.als(max_iter=max_iter, seed=SEED, checkpoint_interval=2))
    als_err = rmse(M.als_predict(als_model, test)).select(F.lit("als").alias("model"), "n_scored", "rmse")
    write_csv(M.top_item_per_user(als_model).select("user_id", "film_id"), f"{out}/recommendations")
    result = base_err.unionByName(als_err)
    rows = result.collect()
    current.unpersist()
    return spark.createDataFrame(rows, "model string, n_scored bigint, rmse double")


def district_post_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             strategies: list[str] | None = None) -> DataFrame:
    """Count posts per district once per join strategy and write each result.

    Repeated locations are collapsed into weights before any join.  Unusable
    district lines go to ``<out>/rejected_districts``; each strategy writes
    ``<out>/<strategy>`` as a single headerless CSV of (district_id, n_posts).
    Every strategy must give the same rows; the job fails if one does not.
    """
    out = _out(spark, out_dir, "district_post_counts")
    polygons, rejected = S.parse_districts(tables.districts(spark, tables_dir))
    write_quarantine(rejected, f"{out}/rejected_districts")
    polygons = polygons.persist(StorageLevel.MEMORY_AND_DISK)
    points = S.weighted_points(tables.geo_posts(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    results = {}
    for name in strategies or list(S.STRATEGIES):
        counts = S.posts_per_district(S.point_district_matches(points, polygons, name))
        write_single_csv(counts, f"{out}/{name}", order_by=["district_id"])
        results[name] = spark.read.schema("district_id bigint, n_posts bigint").csv(f"{out}/{name}").collect()
    points.unpersist()
    polygons.unpersist()
    first = sorted(next(iter(results.values())))
    for name, rows in results.items():
        if sorted(rows) != first:
            raise RuntimeError(f"join strategy {name} disagrees with the others")
    return spark.createDataFrame(first, "district_id bigint, n_posts bigint")
