"""Declared schemas of the site's tables, as stored and as cleaned."""

from pyspark.sql import types as T

_str = T.StringType()
_long = T.LongType()
_dbl = T.DoubleType()

MOVIE_TEXT_FIELDS = (
    "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors",
)

MOVIES = T.StructType(
    [T.StructField("mid", _long)] + [T.StructField(f, _str) for f in MOVIE_TEXT_FIELDS]
)

USERS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("username", _str),
    T.StructField("password", _str),
    T.StructField("first", T.BooleanType()),
    T.StructField("genres", _str),
    T.StructField("timestamp", _long),
])

RATINGS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("mid", _long),
    T.StructField("score", _dbl),
    T.StructField("timestamp", _long),
])

TAGS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("mid", _long),
    T.StructField("tag", _str),
    T.StructField("timestamp", _long),
])

RATING_LOG = T.StructType([
    T.StructField("seq", _long),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("line", _str),
])

SIGNUPS = T.StructType([
    T.StructField("username", _str),
    T.StructField("password", _str),
    T.StructField("signed_up_at", T.TimestampNTZType()),
])

PREF_UPDATES = T.StructType([
    T.StructField("username", _str),
    T.StructField("genres", _str),
    T.StructField("updated_at", T.TimestampNTZType()),
])

API_REQUESTS = T.StructType([
    T.StructField("req_id", _long),
    T.StructField("username", _str),
    T.StructField("route", _str),
    T.StructField("mid", _long),
    T.StructField("text", _str),
    T.StructField("num", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("mid", _long),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

USER_FACTORS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

RAW_SCHEMAS = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "tags": TAGS,
    "rating_log": RATING_LOG,
    "signups": SIGNUPS,
    "pref_updates": PREF_UPDATES,
    "api_requests": API_REQUESTS,
    "movie_factors": MOVIE_FACTORS,
    "user_factors": USER_FACTORS,
}

# Cleaned users: the raw preference string becomes a list, the password is dropped.
CLEAN_USERS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("username", _str),
    T.StructField("first", T.BooleanType()),
    T.StructField("pref_genres", T.ArrayType(_str)),
    T.StructField("timestamp", _long),
])

# Ranked recommendation rows, the working form of every list.
RECS = T.StructType([
    T.StructField("uid", _long),
    T.StructField("rank", T.IntegerType()),
    T.StructField("mid", _long),
    T.StructField("score", _dbl),
])
