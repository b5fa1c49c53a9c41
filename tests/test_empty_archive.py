"""Queries on an archive whose tables are empty: no errors, and the summary
rows say so (count 0, no size, no average)."""

from __future__ import annotations

import pytest

from mailscope.plans import corpus, custodians, graph, learning, messages, people, quotes, reach, recipients, review, search, sizes, threads, words
from mailscope.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty_archive"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_summaries_of_nothing(spark, empty_archive):
    assert tuple(sizes.email_size_stats(spark, empty_archive).first()) == (None, 0, None)
    assert tuple(words.word_length_stats(spark, empty_archive).first()) == (0, None, None)
    assert sizes.text_size_percentiles(spark, empty_archive).first()["n"] == 0


@pytest.mark.parametrize(
    "query",
    [
        recipients.top_recipients,
        recipients.top_recipients_from_tags,
        recipients.approx_top_recipients,
        corpus.clean_corpus,
        corpus.tfidf_top_terms_per_custodian,
        messages.recipient_cooccurrence,
        messages.cross_custodian_duplicates,
        graph.correspondence_pagerank,
        graph.correspondence_components,
        graph.correspondence_communities,
        people.missing_custodian_copies,
        people.frequent_recipient_groups,
        quotes.quoted_mail_sources,
        review.production_set,
        search.search_index,
        search.ranked_search,
        custodians.custodian_silences,
        custodians.name_marking,
        reach.information_reach,
        threads.reply_times,
        threads.thread_participants,
        learning.responsive_classifier,
        learning.topic_clusters,
    ],
)
def test_no_rows_no_errors(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
