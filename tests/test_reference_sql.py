"""Every deterministic query equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from heldout.plans import analysis, corpus, evaluation, model, requests, steps, terms, usage
from heldout.plans.reference_sql import all_reference_sql
from tests.conftest import table_dirs
from tests.helpers import assert_same_rows

QUERIES = {
    "trigram_model": model.trigram_model,
    "fold_counts_step": model.fold_counts_step,
    "corpus_total": model.corpus_total,
    "class_parameters_step": model.class_parameters_step,
    "probability_step": model.probability_step,
    "sort_report_step": model.sort_report_step,
    "resume_from_counts": model.resume_from_counts,
    "resume_from_parameters": model.resume_from_parameters,
    "stage_tsv_roundtrip": model.stage_tsv_roundtrip,
    "trigram_model_from_documents": model.trigram_model_from_documents,
    "count_of_counts": analysis.count_of_counts,
    "adjusted_counts": analysis.adjusted_counts,
    "unpivot_contributions": analysis.unpivot_contributions,
    "wide_parameters": analysis.wide_parameters,
    "pivot_parameters": analysis.pivot_parameters,
    "deleted_estimate": analysis.deleted_estimate,
    "model_consistency_checks": analysis.model_consistency_checks,
    "fold_balance": analysis.fold_balance,
    "frequency_spectrum": analysis.frequency_spectrum,
    "seed_stability": analysis.seed_stability,
    "model_cross_entropy": analysis.model_cross_entropy,
    "top_ngrams_by_count": analysis.top_ngrams_by_count,
    "top_k_continuations": analysis.top_k_continuations,
    "conditional_next_word": analysis.conditional_next_word,
    "prefix_fanout": analysis.prefix_fanout,
    "top_continuations_from_saved": analysis.top_continuations_from_saved,
    "split_prefix_word": analysis.split_prefix_word,
    "predict_next_word": requests.predict_next_word,
    "unanswered_requests": requests.unanswered_requests,
    "request_coverage_by_client": requests.request_coverage_by_client,
    "request_popularity": requests.request_popularity,
    "next_word_report_for_prefixes": requests.next_word_report_for_prefixes,
    "scan_raw_records": corpus.scan_raw_records,
    "parse_ngram_records": corpus.parse_ngram_records,
    "filter_min_tokens": corpus.filter_min_tokens,
    "filter_stop_words": corpus.filter_stop_words,
    "assign_folds": corpus.assign_folds,
    "ngram_records_from_text": corpus.ngram_records_from_text,
    "corpus_statistics": corpus.corpus_statistics,
    "shard_statistics": corpus.shard_statistics,
    "rejected_records_by_reason": corpus.rejected_records_by_reason,
    "stop_word_hits": corpus.stop_word_hits,
    "sampled_corpus_statistics": corpus.sampled_corpus_statistics,
    "upsert_raw_records": corpus.upsert_raw_records,
    "parse_saved_counts": corpus.parse_saved_counts,
    "parse_saved_parameters": corpus.parse_saved_parameters,
    "parse_saved_probabilities": corpus.parse_saved_probabilities,
    "saved_stage_validation": corpus.saved_stage_validation,
    "upsert_fold_counts": corpus.upsert_fold_counts,
    "word_count": terms.word_count,
    "word_count_from_documents": terms.word_count_from_documents,
    "document_text_lines": terms.document_text_lines,
    "explode_terms": terms.explode_terms,
    "normalize_terms": terms.normalize_terms,
    "term_counts_by_source": terms.term_counts_by_source,
    "term_line_frequency": terms.term_line_frequency,
    "top_terms": terms.top_terms,
    "distinct_term_count": terms.distinct_term_count,
    "term_counts_by_day": terms.term_counts_by_day,
    "trigram_model_in_steps": steps.trigram_model_in_steps,
    "next_word_accuracy": evaluation.next_word_accuracy,
    "held_out_cross_entropy": evaluation.held_out_cross_entropy,
    "stop_list_comparison": evaluation.stop_list_comparison,
    "yearly_ngram_usage": usage.yearly_ngram_usage,
    "next_words_by_decade": usage.next_words_by_decade,
    "phrase_completion": requests.phrase_completion,
    "report_changes": analysis.report_changes,
}

SQL = all_reference_sql()


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    for tables_dir in table_dirs(data_root):
        assert_same_rows(QUERIES[name](spark, tables_dir), tables_dir, SQL[name])
