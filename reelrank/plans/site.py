"""One folder of site tables with its shared intermediates, each computed at most once.

Plans that need the same derived table several times (the similarity graph,
the offline lists, the search index, the real-time lists) take a `SiteData`
so that a composite job, such as answering every request route, builds each
of them once and reads the saved rows afterwards.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelrank.constants import SEARCH_FIELDS
from reelrank.operators import catalog, stats
from reelrank.operators import collaborative as cf
from reelrank.operators import realtime as rt
from reelrank.operators import search as srch
from reelrank.plans import inputs
from reelrank.sources.tables import materialize


class SiteData:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return inputs.raw(self.spark, self.data_dir, name)

    def requests(self, *routes: str) -> DataFrame:
        return inputs.requests(self.spark, self.data_dir, *routes)

    @cached_property
    def movies(self) -> DataFrame:
        return inputs.movies(self.spark, self.data_dir)

    @cached_property
    def users(self) -> DataFrame:
        return inputs.users(self.spark, self.data_dir)

    @cached_property
    def accepted(self) -> DataFrame:
        return inputs.accepted_ratings(self.spark, self.data_dir)

    @cached_property
    def latest(self) -> DataFrame:
        return inputs.latest_ratings(self.spark, self.data_dir)

    @cached_property
    def tags(self) -> DataFrame:
        return inputs.tags(self.spark, self.data_dir)

    @cached_property
    def averages(self) -> DataFrame:
        return materialize(stats.average_scores(self.accepted))

    @cached_property
    def genre_top(self) -> DataFrame:
        return materialize(stats.genre_top_movies(self.movies, self.averages))

    @cached_property
    def movie_factors(self) -> DataFrame:
        return inputs.movie_factors(self.spark, self.data_dir)

    @cached_property
    def user_factors(self) -> DataFrame:
        return inputs.user_factors(self.spark, self.data_dir)

    @cached_property
    def similarity(self) -> DataFrame:
        """Factor-cosine movie graph (src_mid, mid, score, rank)."""
        return materialize(cf.item_similarity(self.movie_factors))

    @cached_property
    def user_recs(self) -> DataFrame:
        """Offline top-20 lists from the stored factor vectors."""
        return materialize(cf.user_recs(self.accepted, self.user_factors, self.movie_factors))

    @cached_property
    def documents(self) -> DataFrame:
        return catalog.movies_with_tags(self.movies, catalog.tags_by_movie(self.tags))

    @cached_property
    def search_index(self) -> DataFrame:
        """Postings of all six text fields with df, idf and BM25."""
        postings = materialize(srch.build_index(self.documents, SEARCH_FIELDS))
        return materialize(srch.scored_postings(postings))

    @cached_property
    def events(self) -> DataFrame:
        """Accepted rating events of the whole log."""
        return rt.parse_events(rt.extract_payloads(self.raw("rating_log")))

    @cached_property
    def realtime_recs(self) -> DataFrame:
        """The real-time lists as the streaming recommender leaves them after the whole log."""
        return materialize(rt.realtime_recs(self.events, self.accepted, self.similarity))
