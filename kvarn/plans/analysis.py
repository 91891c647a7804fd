"""Analysis jobs over the book catalogue, ratings and embeddings: profiling, regression, k-NN.

The regression explains book price by publication year and language
(``price ~ pub_year + language``); the classifier labels embedding vectors by
their nearest neighbours; the profiling jobs produce the tables the
exploratory charts are drawn from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.functions.vectors import element, euclidean_distance
from kvarn.operators import classify as C
from kvarn.operators import profile as P
from kvarn.operators import regression as R
from kvarn.operators.level_regression import fit_levels
from kvarn.session import folder_key, work_path
from kvarn.sources.tables import Tables

NUMERIC = ["pub_year"]
CATEGORICAL = ["language"]
TARGET = "price"
PRICE_EDGES = [0, 100, 200, 500, 1000, 2500]
PRICE_BANDS = ["budget", "standard", "premium", "luxury", "collector"]


# ---------------------------------------------------------------------------
# Profiling


def book_describe(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe(Tables(spark, folder).books, ["price", "pub_year"])


def book_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    books = Tables(spark, folder).books
    return books.select("isbn", "price", P.cut(F.col("price"), PRICE_EDGES, PRICE_BANDS).alias("band"))


def rating_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    ratings = Tables(spark, folder).movie_ratings.select(F.col("rating").alias("value"))
    return P.histogram(ratings, bins)


def price_histogram_shared(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    long = t.books.select(F.lit("books").alias("series"), F.col("price").cast("double").alias("value")).unionByName(
        t.order_rows.select(F.lit("order_rows").alias("series"), F.col("price").cast("double").alias("value")))
    return P.histogram(long, bins, series="series", shared=True)


def book_price_box(spark: SparkSession, folder: str) -> DataFrame:
    box = P.box_stats(Tables(spark, folder).books, "price", "language")
    return box.select("language", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def book_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    books = Tables(spark, folder).books
    fences = P.box_stats(books, "price", "language")
    return P.outliers(books, "price", "language", fences).select("isbn", "language", "price")


def book_price_year_density(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    books = Tables(spark, folder).books
    return P.density_2d(books, "price", "pub_year", bins).select(
        F.col("x_bin").alias("price_bin"), F.col("y_bin").alias("year_bin"), "n")


# ---------------------------------------------------------------------------
# Regression


def _fit(spark: SparkSession, folder: str, where=None) -> tuple[R.OlsModel, DataFrame]:
    books = Tables(spark, folder).books
    if where is not None:
        books = books.filter(where)
    return R.fit(books, NUMERIC, CATEGORICAL, TARGET), books


def _used(books: DataFrame) -> DataFrame:
    return R.complete_cases(books, [*NUMERIC, *CATEGORICAL, TARGET])


def author_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much dearer each author's books are than the first author's, the year of publication allowed for.

    A book with several authors counts for each.  There are as many terms as authors, so they stay a distributed table.
    """
    t = Tables(spark, folder)
    written = t.book_authors.distinct().join(t.books.select("isbn", "price", "pub_year"), "isbn")
    return fit_levels(written, ["pub_year"], "author_id", "price").coefficients()


def ols_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    books = Tables(spark, folder).books
    used = F.col("price").isNotNull() & F.col("pub_year").isNotNull() & F.col("language").isNotNull()
    return books.agg(F.count(F.lit(1)).alias("rows_total"), F.count_if(used).alias("rows_used")).withColumn(
        "rows_dropped", F.col("rows_total") - F.col("rows_used"))


def ols_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    books = _used(Tables(spark, folder).books)
    design = R.make_design(books, NUMERIC, CATEGORICAL)
    return R.design_long(books, design, "isbn")


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    return spark.createDataFrame(list(zip(model.terms, model.coef)), "term string, estimate double")


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    model, books = _fit(spark, folder)
    return model.predict(_used(books)).select("isbn", "prediction")


def ols_residuals(spark: SparkSession, folder: str) -> DataFrame:
    model, books = _fit(spark, folder)
    return model.residuals(_used(books)).select("isbn", "residual")


def ols_holdout_predict(spark: SparkSession, folder: str, cutoff: int = 2015) -> DataFrame:
    """Fit on books up to ``cutoff``, score later books; an unseen language fails the job."""
    model, _ = _fit(spark, folder, F.col("pub_year") <= cutoff)
    books = Tables(spark, folder).books
    score = books.filter((F.col("pub_year") > cutoff) & F.col("language").isNotNull())
    return model.predict(score).select("isbn", "prediction")


def ols_anova(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    row = (model.n, model.p, model.d, model.df_error, model.sse, model.sst, model.ssr, model.msr, model.mse)
    return spark.createDataFrame([row], "n bigint, p int, df_model int, df_error bigint, sse double, sst double, "
                                        "ssr double, msr double, mse double")


def ols_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    return spark.createDataFrame([(model.mse, model.rmse(), model.r2(), model.adj_r2(), model.rank)],
                                 "mse double, rmse double, r2 double, adj_r2 double, rank int")


def ols_f_test(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    f, p = model.f_test()
    return spark.createDataFrame([(f, p)], "f double, p_value double")


def ols_covariance(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    cov = model.covariance()
    rows = [(a, b, float(cov[i, j])) for i, a in enumerate(model.terms) for j, b in enumerate(model.terms)]
    return spark.createDataFrame(rows, "term_i string, term_j string, value double")


def ols_t_tests(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fit(spark, folder)
    return spark.createDataFrame(model.t_tests(), "term string, estimate double, se double, t double, p_value double")


def ols_confidence_intervals(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    model, _ = _fit(spark, folder)
    return spark.createDataFrame(model.intervals(alpha), "term string, lower double, upper double")


def summary_rows(model: R.OlsModel, alpha: float = 0.05) -> list[tuple]:
    f, fp = model.f_test()
    ci = {t: (lo, hi) for t, lo, hi in model.intervals(alpha)}
    return [(t, b, se, tv, p, ci[t][0], ci[t][1], model.r2(), model.adj_r2(), f, fp, model.rmse())
            for t, b, se, tv, p in model.t_tests()]


SUMMARY_SCHEMA = ("term string, estimate double, se double, t double, p_value double, ci_lower double, "
                  "ci_upper double, r2 double, adj_r2 double, f double, f_p_value double, rmse double")


def ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The whole regression job; the fitted model is stored so later scoring needs no training rows."""
    model, _ = _fit(spark, folder)
    R.save_model(spark, model, work_path(spark, "models", folder_key(folder), "price_ols"))
    return spark.createDataFrame(summary_rows(model), SUMMARY_SCHEMA)


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    books = Tables(spark, folder).books.select(
        F.col("price").cast("double").alias("price"), F.col("pub_year").cast("double").alias("pub_year"),
        F.length("title").cast("double").alias("title_chars"))
    rows = R.pearson(books, ["price", "pub_year", "title_chars"])
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, r double, p_value double")


def pearson_design(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of the encoded design terms, from the moments the fit already computed."""
    model, _ = _fit(spark, folder)
    sxx = np.array(model.corr_moments)
    if model.design.intercept:
        sxx[0, :] = 0.0
        sxx[:, 0] = 0.0
    n = [[model.n] * model.p for _ in range(model.p)]
    rows = R.correlation_rows(model.terms, n, sxx)
    return spark.createDataFrame(rows, "term_a string, term_b string, n bigint, r double, p_value double")


# ---------------------------------------------------------------------------
# Embeddings: distances, k-NN, half-plane labels


def _split(emb: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = emb.filter((F.col("vec_id") % 10 != 0) & F.col("label").isNotNull())
    probes = emb.filter(F.col("vec_id") % 10 == 0)
    return train, probes


def embedding_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every vector to the vector of the smallest vec_id (one row read as a literal)."""
    emb = Tables(spark, folder).embeddings
    first = emb.orderBy("vec_id").limit(1).select("embedding").first()
    vec = None if first is None else first["embedding"]
    probe = F.lit(None).cast("array<double>") if vec is None else F.array(
        *[F.lit(None).cast("double") if x is None else F.lit(float(x)) for x in vec])
    return emb.select("vec_id", euclidean_distance(F.col("embedding"), probe).alias("distance"))


def knn_neighbors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    train, probes = _split(Tables(spark, folder).embeddings)
    return C.neighbors(train, probes.select("vec_id", "embedding"), k)


def knn_classify(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return C.classify(knn_neighbors(spark, folder, k))


def classifier_accuracy(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    emb = Tables(spark, folder).embeddings
    pred = knn_classify(spark, folder, k).join(
        emb.select(F.col("vec_id").alias("probe_id"), F.col("label").alias("truth")), "probe_id")
    return C.accuracy(pred).select("truth", "predicted", "n", "accuracy")


def _points(emb: DataFrame) -> DataFrame:
    return emb.select("vec_id", element(F.col("embedding"), 0).alias("x"), element(F.col("embedding"), 1).alias("y"))


def halfplane_label(spark: SparkSession, folder: str) -> DataFrame:
    pts = _points(Tables(spark, folder).embeddings)
    return pts.withColumn("side", C.halfplane(F.col("x"), F.col("y")))


def halfplane_class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    pts = halfplane_label(spark, folder).filter(F.col("side").isNotNull())
    counts = pts.groupBy("side").agg(F.count(F.lit(1)).alias("n"))
    sides = pts.agg(F.count(F.lit(1))).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    return sides.join(counts, "side", "left").select(F.col("side").cast("int"), F.coalesce("n", F.lit(0)).alias("n"))


def labelled_points_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write '(x,y), label' lines (x with 2 decimals, y with 1) over earlier output and read them back."""
    from kvarn.sources.sinks import fixed_decimals, write_lines

    pts = halfplane_label(spark, folder).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    lines = pts.select(F.concat(
        F.lit("("), fixed_decimals(F.col("x"), 2), F.lit(","), fixed_decimals(F.col("y"), 1), F.lit("), "),
        F.col("side").cast("string")).alias("value"))
    return write_lines(lines, work_path(spark, "sinks", folder_key(folder), "labelled_points"))
