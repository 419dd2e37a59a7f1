"""Jobs over logins, card swipes and user profiles: string functions and row patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import scalar
from tidepool.functions.time import clean_label
from tidepool.functions.udfs import string_length
from tidepool.operators.patterns import consecutive, location_runs, repeated
from tidepool.operators.sequence import Step, match_rows
from tidepool.operators.sequential import with_neighbors
from tidepool.session import use_utc
from tidepool.sources.tables import bids_by_item, read_table

LOGIN_ORDER = ["ts_ms", "attempt_id"]


def _day() -> F.Column:
    """The UTC day of an attempt: the slice for per-user scans."""
    return F.floor(F.col("ts_ms") / 86_400_000)


def _logins(spark, root) -> DataFrame:
    return read_table(spark, root, "login_attempts").withColumn("_fail", clean_label("status") == "fail")


def _login_matches(out: DataFrame) -> DataFrame:
    return out.select("user_name", F.col("attempt_id_1").alias("first_attempt_id"),
                      F.col("attempt_id_2").alias("second_attempt_id"), F.col("attempt_id_3").alias("third_attempt_id"),
                      F.col("ts_ms_1").alias("first_ts_ms"), F.col("ts_ms_3").alias("last_ts_ms"))


def failed_login_repeats(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Every three consecutive failed logins of a user, other attempts allowed between them."""
    out = repeated(_logins(spark, root), "user_name", LOGIN_ORDER, F.col("_fail"), n, ("attempt_id", "ts_ms"), _day())
    return _login_matches(out)


def failed_login_consecutive(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Every three adjacent attempts of a user that all failed."""
    out = consecutive(_logins(spark, root), "user_name", LOGIN_ORDER, F.col("_fail"), n, ("attempt_id", "ts_ms"), _day())
    return _login_matches(out)


def card_location_change(spark: SparkSession, root: str, within="10 minutes") -> DataFrame:
    """Card purchases followed within ten minutes by one or more purchases at another place."""
    use_utc(spark)
    cards = read_table(spark, root, "card_swipes").withColumn("swipe_time", F.col("swipe_time").cast("timestamp"))
    return location_runs(cards, "card_id", "swipe_time", "swipe_id", "location", "action", within)


def match_sequence_general(spark: SparkSession, root: str) -> DataFrame:
    """The general matcher on three patterns: V-shaped bid prices per item (resume at the
    rebound), card purchases moving place within ten minutes (every start), and three
    adjacent failed logins (every start).  One row per match."""
    use_utc(spark)
    prices = bids_by_item(spark, root).where(F.col("price").isNotNull()).select(
        "item", "bid_id", F.unix_millis("bidtime").alias("ts_ms"), F.col("price").cast("double").alias("price"))
    prices = with_neighbors(prices.withColumn("day", _day()), "item", ["ts_ms", "bid_id"], "day", ["price"], back=2, ahead=0)
    falls = F.col("price") < F.col("_prev1_price")
    v_shape = [Step(F.lit(True)), Step(falls), Step(falls, repeat=True), Step(F.col("price") > F.col("_prev2_price"))]
    swipes = read_table(spark, root, "card_swipes").select(
        "card_id", "swipe_id", F.unix_millis(F.col("swipe_time").cast("timestamp")).alias("ts_ms"), "action", clean_label("location").alias("place"))
    placed = (F.col("action") == "purchase") & F.col("place").isNotNull()
    found = {
        "bid_v_shape": match_rows(prices, "item", "ts_ms", "bid_id", v_shape, skip="to_last"),
        "card_location_change": match_rows(swipes, "card_id", "ts_ms", "swipe_id", [Step(placed), Step(placed, repeat=True)], 600_000, "place"),
        "failed_login_consecutive": match_rows(_logins(spark, root), "user_name", "ts_ms", "attempt_id", [Step(F.col("_fail"))] * 3)}
    named = [d.select(F.lit(name).alias("pattern"), F.col(d.columns[0]).alias("match_key"), *d.columns[1:]) for name, d in found.items()]
    return reduce(DataFrame.unionByName, named)


def fn_length_case(spark: SparkSession, root: str) -> DataFrame:
    """Length, lower case and initial capitals of place names, and a letter from the swipe id."""
    loc = F.col("location")
    return read_table(spark, root, "card_swipes").select(
        "swipe_id", F.char_length(loc).alias("char_len"), F.lower(loc).alias("loc_lower"),
        scalar.initcap_words(loc).alias("loc_initcap"),
        scalar.char_from_code(F.lit(97) + F.pmod(F.col("swipe_id"), F.lit(26))).alias("letter"))


def fn_pad(spark: SparkSession, root: str) -> DataFrame:
    """Card ids right-padded with '*' to 14 characters and places left-padded with '.' to 16, cut when longer."""
    return read_table(spark, root, "card_swipes").select(
        "swipe_id", F.rpad("card_id", 14, "*").alias("card_rpad"), F.lpad("location", 16, ".").alias("loc_lpad"))


def fn_edit(spark: SparkSession, root: str) -> DataFrame:
    """Overlay, repeat, replace, reverse and substring on login user names and addresses."""
    u, ip = F.col("user_name"), F.col("ip")
    return read_table(spark, root, "login_attempts").select(
        "attempt_id", scalar.overlay(u, "***", 2, 3).alias("masked"),
        scalar.repeat_text("-", F.char_length(u) - 8).alias("dashes"), F.replace(ip, F.lit("."), F.lit(":")).alias("ip_colon"),
        F.reverse(u).alias("name_rev"), F.substring(ip, 1, 3).alias("ip_head"))


def fn_concat(spark: SparkSession, root: str) -> DataFrame:
    """Name and address joined with '|', with and without null propagation."""
    return read_table(spark, root, "user_profiles").select(
        "user_id", F.concat("name", F.lit("|"), "address").alias("joined"),
        F.concat_ws("|", "name", "address").alias("joined_ws"))


def udf_string_length(spark: SparkSession, root: str) -> DataFrame:
    """UTF-16 length of the name, and of name plus address, null counting as zero."""
    return read_table(spark, root, "user_profiles").select(
        "user_id", string_length(F.col("name")).alias("name_len"),
        string_length(F.col("name"), F.col("address")).alias("both_len"))


# Expected results over the same tables, in DuckDB SQL.
_L = r"""(SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'fail' AS f FROM login_attempts)"""

FAILED_LOGIN_REPEATS_SQL = f"""
SELECT * FROM (
  SELECT user_name, attempt_id AS first_attempt_id,
         lead(attempt_id, 1) OVER w AS second_attempt_id, lead(attempt_id, 2) OVER w AS third_attempt_id,
         ts_ms AS first_ts_ms, lead(ts_ms, 2) OVER w AS last_ts_ms
  FROM {_L} WHERE f WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, attempt_id)) WHERE third_attempt_id IS NOT NULL
"""

FAILED_LOGIN_CONSECUTIVE_SQL = f"""
SELECT user_name, first_attempt_id, second_attempt_id, third_attempt_id, first_ts_ms, last_ts_ms FROM (
  SELECT user_name, f, lead(f, 1) OVER w AS f2, lead(f, 2) OVER w AS f3, attempt_id AS first_attempt_id,
         lead(attempt_id, 1) OVER w AS second_attempt_id, lead(attempt_id, 2) OVER w AS third_attempt_id,
         ts_ms AS first_ts_ms, lead(ts_ms, 2) OVER w AS last_ts_ms
  FROM {_L} WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, attempt_id)) WHERE f AND f2 AND f3
"""

FN_LENGTH_CASE_SQL = """
SELECT swipe_id, length(location)::INT AS char_len, lower(location) AS loc_lower,
       array_to_string(list_transform(string_split(location, ' '),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS loc_initcap,
       chr((97 + swipe_id % 26)::INT) AS letter
FROM card_swipes
"""

FN_PAD_SQL = "SELECT swipe_id, rpad(card_id, 14, '*') AS card_rpad, lpad(location, 16, '.') AS loc_lpad FROM card_swipes"

FN_EDIT_SQL = """
SELECT attempt_id, substr(user_name, 1, 1) || '***' || substr(user_name, 5) AS masked,
       repeat('-', greatest(length(user_name) - 8, 0)) AS dashes, replace(ip, '.', ':') AS ip_colon,
       reverse(user_name) AS name_rev, substr(ip, 1, 3) AS ip_head
FROM login_attempts
"""

FN_CONCAT_SQL = """
SELECT user_id, name || '|' || address AS joined, concat_ws('|', name, address) AS joined_ws FROM user_profiles
"""
