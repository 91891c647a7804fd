"""Member, film and profiling jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from kvarn.plans import analysis, analysis_sql, bookstore, bookstore_sql, films, films_sql, members, members_sql
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "member_full_name": (members.member_full_name, members_sql.MEMBER_FULL_NAME),
    "member_gender_class": (members.member_gender_class, members_sql.MEMBER_GENDER_CLASS),
    "member_birth_year": (members.member_birth_year, members_sql.MEMBER_BIRTH_YEAR),
    "personal_no_digits": (members.personal_no_digits, members_sql.PERSONAL_NO_DIGITS),
    "member_duplicate_usernames": (members.member_duplicate_usernames, members_sql.MEMBER_DUPLICATE_USERNAMES),
    "member_username_suffix": (members.member_username_suffix, members_sql.MEMBER_USERNAME_SUFFIX),
    "member_average_age": (members.member_average_age, members_sql.MEMBER_AVERAGE_AGE),
    "member_delete_rule": (members.member_delete_rule, members_sql.MEMBER_DELETE_RULE),
    "member_referrer_label": (members.member_referrer_label, members_sql.MEMBER_REFERRER_LABEL),
    "member_cleanup": (members.member_cleanup, members_sql.MEMBER_CLEANUP),
    "people_directory": (members.people_directory, members_sql.PEOPLE_DIRECTORY),
    "author_age": (members.author_age, members_sql.AUTHOR_AGE),
    "member_shop_sequence": (members.member_shop_sequence, members_sql.MEMBER_SHOP_SEQUENCE),
    "order_position": (members.order_position, members_sql.ORDER_POSITION),
    "repeat_buyers_two_years": (members.repeat_buyers_two_years, members_sql.REPEAT_BUYERS_TWO_YEARS),
    "orders_incremental_merge": (bookstore.orders_incremental_merge, members_sql.ORDERS_INCREMENTAL_MERGE),
    "rating_value_counts": (films.rating_value_counts, films_sql.RATING_VALUE_COUNTS),
    "movie_rating_quantiles": (films.movie_rating_quantiles, films_sql.MOVIE_RATING_QUANTILES),
    "current_ratings": (films.current_ratings, films_sql.CURRENT_RATINGS),
    "movie_rating_stats": (films.movie_rating_stats, films_sql.MOVIE_RATING_STATS),
    "movie_weighted_rating": (films.movie_weighted_rating, films_sql.MOVIE_WEIGHTED_RATING),
    "clean_tags": (films.clean_tags, films_sql.CLEAN_TAGS),
    "strip_title_year": (films.strip_title_year, films_sql.STRIP_TITLE_YEAR),
    "genre_explode": (films.genre_explode, films_sql.GENRE_EXPLODE),
    "movies_genre_prefix": (films.movies_genre_prefix, films_sql.MOVIES_GENRE_PREFIX),
    "title_search": (films.title_search, films_sql.TITLE_SEARCH),
    "movie_genre_vectors": (films.movie_genre_vectors, films_sql.MOVIE_GENRE_VECTORS),
    "genre_unit_vectors": (films.genre_unit_vectors, films_sql.GENRE_UNIT_VECTORS),
    "movie_tag_documents": (films.movie_tag_documents, films_sql.MOVIE_TAG_DOCUMENTS),
    "book_describe": (analysis.book_describe, analysis_sql.BOOK_DESCRIBE),
    "book_price_bands": (analysis.book_price_bands, analysis_sql.BOOK_PRICE_BANDS),
    "rating_histogram": (analysis.rating_histogram, analysis_sql.RATING_HISTOGRAM),
    "price_histogram_shared": (analysis.price_histogram_shared, analysis_sql.PRICE_HISTOGRAM_SHARED),
    "book_price_box": (analysis.book_price_box, analysis_sql.BOOK_PRICE_BOX),
    "book_price_outliers": (analysis.book_price_outliers, analysis_sql.BOOK_PRICE_OUTLIERS),
    "ols_complete_cases": (analysis.ols_complete_cases, analysis_sql.OLS_COMPLETE_CASES),
    "halfplane_label": (analysis.halfplane_label, analysis_sql.HALFPLANE_LABEL),
    "halfplane_class_sizes": (analysis.halfplane_class_sizes, analysis_sql.HALFPLANE_CLASS_SIZES),
    "embedding_distance": (analysis.embedding_distance, analysis_sql.EMBEDDING_DISTANCE),
    "knn_neighbors": (analysis.knn_neighbors, analysis_sql.KNN_NEIGHBORS),
    "knn_classify": (analysis.knn_classify, analysis_sql.KNN_CLASSIFY),
    "classifier_accuracy": (analysis.classifier_accuracy, analysis_sql.CLASSIFIER_ACCURACY),
    "author_sales_ranking": (bookstore.author_sales_ranking, bookstore_sql.AUTHOR_SALES_RANKING),
    "shop_stock_value": (bookstore.shop_stock_value, bookstore_sql.SHOP_STOCK_VALUE),
    "monthly_rating_activity": (films.monthly_rating_activity, films_sql.MONTHLY_RATING_ACTIVITY),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf), sql, sf)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, name):
    fn, sql = CASES[name]
    folder = data_dir("odd")
    assert_same(fn(spark, folder), sql, folder)
