"""Member-register jobs: identity-number rules, unique usernames, referrers and visit history.

Exact repeated member rows count once everywhere; rows equal in ``member_id``
are copies, so de-duplication is one hash aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvarn.functions.identity import birth_year, gender_class, number_digits, years_between
from kvarn.functions.text import full_name
from kvarn.operators.links import follow_links
from kvarn.operators.maintenance import delete_where
from kvarn.operators.relational import concat_distinct_in_order, number_within, with_position
from kvarn.session import folder_key, work_path
from kvarn.sources.sinks import materialize
from kvarn.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).members.dropDuplicates()


def _name() -> Column:
    return full_name(F.col("first_name"), F.col("last_name"))


def unique_usernames(df: DataFrame, col: str = "username", order: str = "member_id",
                     new_col: str = "new_username") -> DataFrame:
    """Number the rows of each exact username by ``order``; the first keeps it, the k-th gets k appended.

    ``collision`` flags rows whose new name still equals another row's new name
    (a suffix can hit an existing name: 'ann', 'ann', 'ann2').
    """
    numbered = number_within(df, [col], [F.col(order).asc()], "_n")
    renamed = numbered.withColumn(
        new_col, F.when(F.col("_n") == 1, F.col(col)).otherwise(F.concat(F.col(col), F.col("_n").cast("string")))
    ).drop("_n")
    return flag_collisions(renamed, new_col)


def flag_collisions(df: DataFrame, col: str, flag: str = "collision") -> DataFrame:
    """``flag`` is true when another row holds the same value of ``col``."""
    counts = df.groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_holders"))
    return df.join(counts, F.col(col).eqNullSafe(F.col("_value")), "left").withColumn(
        flag, F.coalesce(F.col("_holders") > 1, F.lit(False))
    ).drop("_holders", "_value")


def _delete_rule(gender: Column, year: Column) -> Column:
    return (gender == "Female") & (year < 1970)


def member_full_name(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select("member_id", _name().alias("name"))


def member_gender_class(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select("member_id", "personal_no", gender_class(F.col("personal_no")).alias("gender"))


def member_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select(
        "member_id", "personal_no", birth_year(F.col("personal_no"), AS_OF).alias("birth_year")
    )


def personal_no_digits(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select("member_id", "personal_no", number_digits(F.col("personal_no")).alias("digits"))


def member_duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    members = _members(spark, folder)
    return members.groupBy("username").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")


def member_username_suffix(spark: SparkSession, folder: str) -> DataFrame:
    members = _members(spark, folder).select("member_id", "username")
    return unique_usernames(members).select("member_id", "username", "new_username", "collision")


def member_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Average age per gender class, truncated toward zero, plus the exact mean."""
    members = _members(spark, folder).select(
        gender_class(F.col("personal_no")).alias("gender"),
        (F.lit(AS_OF.year) - birth_year(F.col("personal_no"), AS_OF)).alias("age"),
    )
    agg = members.groupBy("gender").agg(F.count("age").alias("members"), F.sum("age").alias("_sum"))
    return agg.select(
        "gender",
        "members",
        F.when(F.col("members") > 0, F.expr("_sum div members")).cast("int").alias("average_age"),
        F.when(F.col("members") > 0, F.col("_sum") / F.col("members")).cast("double").alias("mean_age"),
    )


def member_delete_rule(spark: SparkSession, folder: str) -> DataFrame:
    members = _members(spark, folder)
    rule = _delete_rule(gender_class(F.col("personal_no")), birth_year(F.col("personal_no"), AS_OF))
    return delete_where(members, rule).select("member_id", "personal_no", "username")


def member_referrer_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's referrer name; 'Nobody' without one, null for a dangling or nameless referrer."""
    members = _members(spark, folder).select("member_id", "referred_by", _name().alias("name"))
    referrers = members.select(F.col("member_id").alias("_rid"), F.col("name").alias("_rname"))
    joined = members.join(referrers, members["referred_by"] == referrers["_rid"], "left")
    return joined.select(
        "member_id", "name",
        F.when(F.col("referred_by").isNull(), F.lit("Nobody")).otherwise(F.col("_rname")).alias("referrer"),
    )


def member_referral_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Who referred each member, who referred them, and so on: the members' numbers, nearest first, and why the chain ends.

    It ends at a member whom nobody referred (``top``), before a referrer who is not
    a member (``missing``) or before someone already in it (``cycle``).
    """
    members = Tables(spark, folder).members.select("member_id", "referred_by").dropDuplicates(["member_id"])
    found = follow_links(members, "member_id", "referred_by")
    return found.select("member_id", F.array_join(F.col("chain").cast("array<string>"), " ").alias("chain"),
                        F.size("chain").alias("length"), "ending")


def member_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Add full name and gender, make usernames unique, delete women born before 1970.

    Usernames are numbered before the deletion; collisions are judged among
    the remaining rows.  The cleaned register is written as a new table.
    """
    members = _members(spark, folder)
    enriched = members.withColumns({
        "name": _name(),
        "gender": gender_class(F.col("personal_no")),
        "_year": birth_year(F.col("personal_no"), AS_OF),
    })
    numbered = number_within(enriched, ["username"], [F.col("member_id").asc()], "_n").withColumn(
        "username", F.when(F.col("_n") == 1, F.col("username")).otherwise(F.concat("username", F.col("_n").cast("string")))
    )
    kept = delete_where(numbered, _delete_rule(F.col("gender"), F.col("_year")))
    flagged = flag_collisions(kept, "username").select(
        "member_id", "personal_no", "username", "first_name", "last_name", "email", "phone", "name", "gender",
        "collision",
    )
    path = work_path(spark, "tables", folder_key(folder), "members_clean")
    return materialize(flagged, path)


def people_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and members appended by column name; columns one side lacks are null."""
    t = Tables(spark, folder)
    authors = t.authors.select(
        F.lit("author").alias("kind"), F.col("author_id").alias("person_id"), "first_name", "last_name", "birth_date"
    )
    members = t.members.select(
        F.lit("member").alias("kind"), F.col("member_id").alias("person_id"), "first_name", "last_name", "email"
    )
    return authors.unionByName(members, allowMissingColumns=True).select(
        "kind", "person_id", "first_name", "last_name", "email", "birth_date"
    )


def author_age(spark: SparkSession, folder: str) -> DataFrame:
    authors = Tables(spark, folder).authors
    return authors.select("author_id", "birth_date", years_between(F.col("birth_date"), AS_OF).alias("age"))


# ---------------------------------------------------------------------------
# Order history


def member_shop_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shops per member in order of first visit, e.g. '1 17 4'."""
    orders = Tables(spark, folder).book_orders.filter(F.col("member_id").isNotNull())
    return concat_distinct_in_order(
        orders, "member_id", F.col("shop_id").cast("string"), [F.col("order_date"), F.col("order_no")], " ", "shops"
    )


def order_position(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position of every distinct order by (order_date, order_no), computed distributed."""
    orders = Tables(spark, folder).book_orders.select("order_no", "order_date").dropDuplicates()
    return with_position(orders, [F.col("order_date").asc(), F.col("order_no").asc()]).select(
        "order_no", "order_date", "position"
    )


def repeat_buyers_two_years(spark: SparkSession, folder: str, first: int = 2025, second: int = 2026) -> DataFrame:
    """Members with orders in both years: the intersection of the two buyer sets in one aggregate."""
    orders = Tables(spark, folder).book_orders.filter(
        (F.col("order_date") >= F.lit(dt.date(first, 1, 1)))
        & (F.col("order_date") < F.lit(dt.date(second + 1, 1, 1)))
        & F.col("member_id").isNotNull()
    )
    year = F.year("order_date")
    per_member = orders.groupBy("member_id").agg(
        F.max(year == first).alias("_a"), F.max(year == second).alias("_b")
    )
    return per_member.filter(F.col("_a") & F.col("_b")).select("member_id")
