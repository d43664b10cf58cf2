"""Fixed values of the recommendation site's data model."""

# The twenty genre labels the statistics job ranks movies under.
GENRE_LABELS = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
    "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
    "Romance", "Science", "Tv", "Thriller", "War", "Western",
)

# Accepted rating scores: half stars from 0.5 to 5.0.
HALF_STAR_SCORES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Epoch values at or above this are milliseconds, below it seconds.
MILLIS_THRESHOLD = 100_000_000_000

# Marker that the server writes in front of every online rating in its log.
RATING_MARKER = "MOVIE_RATING_PREFIX:"

# Hash buckets (of 50) of the genre words, as the content features use them.
GENRE_WORD_BUCKETS = {
    "animation": 3, "foreign": 6, "fantasy": 9, "mystery": 9, "documentary": 12,
    "science": 13, "fiction": 14, "horror": 16, "war": 19, "music": 20,
    "western": 24, "romance": 26, "crime": 31, "comedy": 32, "action": 33,
    "adventure": 33, "thriller": 36, "movie": 39, "history": 43, "drama": 44,
    "family": 47, "tv": 47,
}
GENRE_BUCKET_COUNT = 50

# Cosine similarity a movie pair must exceed to be neighbours.
SIMILARITY_THRESHOLD = 0.6

# Factor model settings of the offline recommender.
ALS_RANK = 50
ALS_ITERATIONS = 5
ALS_REG = 0.01
USER_RECS_SIZE = 20

# Grid searched by the tuning job.
TUNING_RANKS = (100, 200, 250)
TUNING_REGS = (1.0, 0.1, 0.01, 0.001)

# Real-time recommender limits: candidates per event, recent ratings used,
# history kept per user, and the score above which a rating counts as liked.
STREAM_CANDIDATES = 20
STREAM_RECENT = 20
STREAM_HISTORY = 40
LIKE_THRESHOLD = 3.0

# Weights of the blended recommendation legs (factor neighbours, text
# neighbours, real-time list).
HYBRID_WEIGHTS = (0.3, 0.3, 0.4)

# BM25 parameters of the movie search.
BM25_K1 = 1.2
BM25_B = 0.75

# Text fields of the search documents.
SEARCH_FIELDS = ("name", "descri", "genres", "actors", "directors", "tags")

# Tag rows from this epoch second on (2025-01-01 UTC) were posted online.
ONLINE_TAGS_FROM = 1_735_689_600

# Default list size of the site's list routes.
DEFAULT_PAGE_SIZE = 6
