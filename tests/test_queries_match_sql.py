"""Every query with reference SQL returns what DuckDB computes from the same tables.

Runs on the sf0.01 archive and on the small archive of odd rows (NULLs,
repeated rows, repeated keys).  Ranked queries must also agree on order.
"""

from __future__ import annotations

import pytest

from mailscope.plans import archive, corpus, custodians, messages, people, recipients, review, search, sizes, threads, words

from .conftest import data_dir
from .helpers import duck, same_bag, spark_rows, sql_rows

CASES = {
    "missing_custodian_copies": (people.missing_custodian_copies, people.MISSING_CUSTODIAN_COPIES_SQL, False),
    "production_set": (review.production_set, review.PRODUCTION_SET_SQL, False),
    "reply_times": (threads.reply_times, threads.REPLY_TIMES_SQL, False),
    "thread_participants": (threads.thread_participants, threads.THREAD_PARTICIPANTS_SQL, False),
    "search_index": (search.search_index, search.SEARCH_INDEX_SQL, False),
    "search_term_report": (search.search_term_report, search.SEARCH_TERM_REPORT_SQL, False),
    "ranked_search": (search.ranked_search, search.RANKED_SEARCH_SQL, True),
    "custodian_silences": (custodians.custodian_silences, custodians.CUSTODIAN_SILENCES_SQL, False),
    "authored_text": (corpus.authored_text, corpus.AUTHORED_TEXT_SQL, False),
    "recipient_alias_resolution": (people.recipient_alias_resolution, people.RECIPIENT_ALIAS_RESOLUTION_SQL, False),
    "custodian_overlap": (people.custodian_overlap, people.CUSTODIAN_OVERLAP_SQL, False),
    "domain_mail_export": (people.domain_mail_export, people.DOMAIN_MAIL_EXPORT_SQL, False),
    "email_size_stats": (sizes.email_size_stats, sizes.EMAIL_SIZE_STATS_SQL, False),
    "email_size_stats_by_path": (sizes.email_size_stats_by_path, sizes.EMAIL_SIZE_STATS_BY_PATH_SQL, False),
    "size_stats_by_file_type": (sizes.size_stats_by_file_type, sizes.SIZE_STATS_BY_FILE_TYPE_SQL, False),
    "size_stats_by_custodian": (sizes.size_stats_by_custodian, sizes.SIZE_STATS_BY_CUSTODIAN_SQL, False),
    "size_histogram": (sizes.size_histogram, sizes.SIZE_HISTOGRAM_SQL, False),
    "largest_text_files": (sizes.largest_text_files, sizes.LARGEST_TEXT_FILES_SQL, True),
    "text_size_percentiles": (sizes.text_size_percentiles, sizes.TEXT_SIZE_PERCENTILES_SQL, False),
    "ingest_file_manifest": (sizes.ingest_file_manifest, sizes.INGEST_FILE_MANIFEST_SQL, False),
    "extract_recipients": (recipients.extract_recipients, recipients.EXTRACT_RECIPIENTS_SQL, False),
    "top_recipients": (recipients.top_recipients, recipients.TOP_RECIPIENTS_SQL, True),
    "top_recipients_weighted": (recipients.top_recipients_weighted, recipients.TOP_RECIPIENTS_WEIGHTED_SQL, True),
    "recipient_counts": (recipients.recipient_counts, recipients.RECIPIENT_COUNTS_SQL, False),
    "top_recipients_sql": (recipients.top_recipients_sql, recipients.TOP_RECIPIENTS_SQL, True),
    "top_recipients_via_handoff": (
        recipients.top_recipients_via_handoff,
        recipients.TOP_RECIPIENTS_FROM_TAGS_SQL,
        True,
    ),
    "validate_recipient_lines": (recipients.validate_recipient_lines, recipients.VALIDATE_RECIPIENT_LINES_SQL, False),
    "top_recipients_from_tags": (recipients.top_recipients_from_tags, recipients.TOP_RECIPIENTS_FROM_TAGS_SQL, True),
    "top_recipients_weighted_from_tags": (
        recipients.top_recipients_weighted_from_tags,
        recipients.TOP_RECIPIENTS_WEIGHTED_FROM_TAGS_SQL,
        True,
    ),
    "recipient_counts_by_role": (recipients.recipient_counts_by_role, recipients.RECIPIENT_COUNTS_BY_ROLE_SQL, False),
    "top_recipients_per_custodian": (
        recipients.top_recipients_per_custodian,
        recipients.TOP_RECIPIENTS_PER_CUSTODIAN_SQL,
        False,
    ),
    "vocabulary": (words.vocabulary, words.VOCABULARY_SQL, False),
    "word_length_stats": (words.word_length_stats, words.WORD_LENGTH_STATS_SQL, False),
    "word_length_stats_strict": (words.word_length_stats_strict, words.WORD_LENGTH_STATS_STRICT_SQL, False),
    "word_frequencies": (words.word_frequencies, words.WORD_FREQUENCIES_SQL, False),
    "top_words": (words.top_words, words.TOP_WORDS_SQL, True),
    "word_length_histogram": (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL, False),
    "word_length_stats_by_custodian": (
        words.word_length_stats_by_custodian,
        words.WORD_LENGTH_STATS_BY_CUSTODIAN_SQL,
        False,
    ),
    "clean_corpus": (corpus.clean_corpus, corpus.CLEAN_CORPUS_SQL, False),
    "clean_corpus_partitioned": (corpus.clean_corpus_partitioned, corpus.CLEAN_CORPUS_PARTITIONED_SQL, False),
    "stopword_removal_stats": (corpus.stopword_removal_stats, corpus.STOPWORD_REMOVAL_STATS_SQL, False),
    "stop_word_frequencies": (corpus.stop_word_frequencies, corpus.STOP_WORD_FREQUENCIES_SQL, False),
    "top_content_words": (corpus.top_content_words, corpus.TOP_CONTENT_WORDS_SQL, True),
    "line_stats_per_file": (corpus.line_stats_per_file, corpus.LINE_STATS_PER_FILE_SQL, False),
    "ingest_body_lines": (corpus.ingest_body_lines, corpus.INGEST_BODY_LINES_SQL, False),
    "tfidf_top_terms_per_custodian": (
        corpus.tfidf_top_terms_per_custodian,
        corpus.TFIDF_TOP_TERMS_PER_CUSTODIAN_SQL,
        False,
    ),
    "top_senders": (messages.top_senders, messages.TOP_SENDERS_SQL, True),
    "message_fanout": (messages.message_fanout, messages.MESSAGE_FANOUT_SQL, False),
    "fanout_histogram": (messages.fanout_histogram, messages.FANOUT_HISTOGRAM_SQL, False),
    "recipient_domain_counts": (messages.recipient_domain_counts, messages.RECIPIENT_DOMAIN_COUNTS_SQL, False),
    "recipient_first_last_seen": (messages.recipient_first_last_seen, messages.RECIPIENT_FIRST_LAST_SEEN_SQL, False),
    "sender_recipient_edges": (messages.sender_recipient_edges, messages.SENDER_RECIPIENT_EDGES_SQL, False),
    "top_communication_pairs": (messages.top_communication_pairs, messages.TOP_COMMUNICATION_PAIRS_SQL, True),
    "date_sent_validation": (messages.date_sent_validation, messages.DATE_SENT_VALIDATION_SQL, False),
    "monthly_message_volume": (messages.monthly_message_volume, messages.MONTHLY_MESSAGE_VOLUME_SQL, False),
    "subject_thread_sizes": (messages.subject_thread_sizes, messages.SUBJECT_THREAD_SIZES_SQL, False),
    "tag_name_profile": (messages.tag_name_profile, messages.TAG_NAME_PROFILE_SQL, False),
    "duplicate_tag_rows": (messages.duplicate_tag_rows, messages.DUPLICATE_TAG_ROWS_SQL, False),
    "ingest_message_tags": (messages.ingest_message_tags, messages.INGEST_MESSAGE_TAGS_SQL, False),
    "attachment_summary": (messages.attachment_summary, messages.ATTACHMENT_SUMMARY_SQL, False),
    "cross_custodian_duplicates": (messages.cross_custodian_duplicates, messages.CROSS_CUSTODIAN_DUPLICATES_SQL, False),
    "recipient_cooccurrence": (messages.recipient_cooccurrence, messages.RECIPIENT_COOCCURRENCE_SQL, False),
    "review_codes_latest": (review.review_codes_latest, review.REVIEW_CODES_LATEST_SQL, False),
    "review_conflicts": (review.review_conflicts, review.REVIEW_CONFLICTS_SQL, False),
    "privilege_log": (review.privilege_log, review.PRIVILEGE_LOG_SQL, False),
    "manifest_body_reconciliation": (
        archive.manifest_body_reconciliation,
        archive.MANIFEST_BODY_RECONCILIATION_SQL,
        False,
    ),
    "declared_vs_actual_size": (archive.declared_vs_actual_size, archive.DECLARED_VS_ACTUAL_SIZE_SQL, False),
    "message_catalog": (archive.message_catalog, archive.MESSAGE_CATALOG_SQL, False),
    "custodian_summary": (archive.custodian_summary, archive.CUSTODIAN_SUMMARY_SQL, False),
    "mail_received_per_custodian": (archive.mail_received_per_custodian, archive.MAIL_RECEIVED_PER_CUSTODIAN_SQL, False),
    "sender_avg_size": (archive.sender_avg_size, archive.SENDER_AVG_SIZE_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive_dir(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, archive_dir, name):
    query, sql, ordered = CASES[name]
    got = spark_rows(query(spark, archive_dir))
    want = sql_rows(duck(archive_dir), sql)
    if ordered:
        assert got == want
    else:
        assert len(got) == len(want)
        assert same_bag(got, want)
