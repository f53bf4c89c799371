"""Every named job of the library, by name: what the command line runner and tests use."""

from __future__ import annotations

from classlake.plans import activity
from classlake.plans import attendance
from classlake.plans import difficulty
from classlake.plans import grading
from classlake.plans import history
from classlake.plans import json_members
from classlake.plans import maintenance
from classlake.plans import models
from classlake.plans import orders
from classlake.plans import people
from classlake.plans import repairs
from classlake.plans import scripts
from classlake.plans import search
from classlake.plans import sessions
from classlake.streaming import log_streams

JOBS = {
    "above_average_learners": activity.above_average_learners,
    "activity_rollup": activity.activity_rollup,
    "activity_sessions_stream": log_streams.activity_sessions_stream,
    "approx_daily_learners": activity.approx_daily_learners,
    "approx_duration_quantiles": activity.approx_duration_quantiles,
    "attendance_book": attendance.attendance_book,
    "client_versions_distinct": sessions.client_versions_distinct,
    "close_open_sessions": sessions.close_open_sessions,
    "cohort_hierarchy_paths": people.cohort_hierarchy_paths,
    "cohort_permission_masks": people.cohort_permission_masks,
    "cohort_roster_json": people.cohort_roster_json,
    "cohort_task_grid": grading.cohort_task_grid,
    "cohort_term_overlap": people.cohort_term_overlap,
    "cohort_weekly_dashboard": activity.cohort_weekly_dashboard,
    "command_mix_per_learner": activity.command_mix_per_learner,
    "copied_scripts": scripts.copied_scripts,
    "copied_script_timeline": scripts.copied_script_timeline,
    "copy_clusters": scripts.copy_clusters,
    "course_key_violations": maintenance.course_key_violations,
    "course_tables_bootstrap": maintenance.course_tables_bootstrap,
    "daily_activity_gap_fill": activity.daily_activity_gap_fill,
    "distinct_counts_per_day": activity.distinct_counts_per_day,
    "dropout_model": models.dropout_model,
    "duration_bands": activity.duration_bands,
    "duration_histogram": activity.duration_histogram,
    "duration_percentiles": activity.duration_percentiles,
    "duration_rows_statistics": activity.duration_rows_statistics,
    "enroll_new_learners": maintenance.enroll_new_learners,
    "error_repairs": repairs.error_repairs,
    "errors_by_cohort": activity.errors_by_cohort,
    "failure_rate_by_command": activity.failure_rate_by_command,
    "failure_rate_stream": log_streams.failure_rate_stream,
    "failure_streak_max": activity.failure_streak_max,
    "failures_last_hour": activity.failures_last_hour,
    "frequent_statement_shapes": activity.frequent_statement_shapes,
    "gap_between_statements": activity.gap_between_statements,
    "grade_at_push": grading.grade_at_push,
    "grade_board_csv_export": grading.grade_board_csv_export,
    "grade_board_persist": grading.grade_board_persist,
    "grade_book_publish": grading.grade_book_publish,
    "grade_change_audit": grading.grade_change_audit,
    "grade_changes_merge": grading.grade_changes_merge,
    "grade_changes_stream_merge": log_streams.grade_changes_stream_merge,
    "grade_changes_upsert": grading.grade_changes_upsert,
    "grade_status_clean": grading.grade_status_clean,
    "grader_comparison": grading.grader_comparison,
    "grades_jdbc_copy": grading.grades_jdbc_copy,
    "hourly_activity": activity.hourly_activity,
    "json_member_report": json_members.json_member_report,
    "late_submission_view": scripts.late_submission_view,
    "latest_script_per_task": scripts.latest_script_per_task,
    "learner_activity_deciles": activity.learner_activity_deciles,
    "learner_error_digest": activity.learner_error_digest,
    "learner_history": history.learner_history,
    "learner_name_normalise": people.learner_name_normalise,
    "learner_profile_fields": people.learner_profile_fields,
    "learner_progress_report": grading.learner_progress_report,
    "learner_retention_by_week": activity.learner_retention_by_week,
    "learner_rule_violations": people.learner_rule_violations,
    "learner_touchpoints_union": people.learner_touchpoints_union,
    "learners_active_both_months": activity.learners_active_both_months,
    "learners_with_errors": activity.learners_with_errors,
    "mentor_chain_roots": people.mentor_chain_roots,
    "mentor_pairs": people.mentor_pairs,
    "merge_learner_accounts": maintenance.merge_learner_accounts,
    "missed_deadlines": scripts.missed_deadlines,
    "order_revenue_by_region": orders.order_revenue_by_region,
    "params_typed_read": activity.params_typed_read,
    "peer_average_excluding_self": grading.peer_average_excluding_self,
    "profile_languages_expand": people.profile_languages_expand,
    "purge_departed_learner_logs": maintenance.purge_departed_learner_logs,
    "referenced_table_names": activity.referenced_table_names,
    "refresh_cohort_activity": maintenance.refresh_cohort_activity,
    "repeated_statement_texts": activity.repeated_statement_texts,
    "roster_csv_load": maintenance.roster_csv_load,
    "roster_logins_not_enrolled": maintenance.roster_logins_not_enrolled,
    "running_failure_count": activity.running_failure_count,
    "saved_script_replay": scripts.saved_script_replay,
    "score_activity_regression": grading.score_activity_regression,
    "score_hypothetical_rank": grading.score_hypothetical_rank,
    "score_peer_groups": grading.score_peer_groups,
    "score_percent_arithmetic": grading.score_percent_arithmetic,
    "scores_above_all_peers": grading.scores_above_all_peers,
    "script_body_fingerprint": scripts.script_body_fingerprint,
    "script_derived_columns": scripts.script_derived_columns,
    "script_keyword_search": scripts.script_keyword_search,
    "script_search_index": search.script_search_index,
    "script_statements_split": scripts.script_statements_split,
    "scripts_tried_before_push": scripts.scripts_tried_before_push,
    "server_peak_sessions": sessions.server_peak_sessions,
    "session_idle_time": activity.session_idle_time,
    "session_summary": sessions.session_summary,
    "slow_statement_filter": activity.slow_statement_filter,
    "slow_statement_page": activity.slow_statement_page,
    "slowest_statements_per_learner": activity.slowest_statements_per_learner,
    "sqlstate_category_function": activity.sqlstate_category_function,
    "sqlstate_class_names": activity.sqlstate_class_names,
    "statement_failure_model": models.statement_failure_model,
    "statement_fingerprint": activity.statement_fingerprint,
    "statement_log_ingest": maintenance.statement_log_ingest,
    "statement_log_stream_restart": log_streams.statement_log_stream_restart,
    "statement_sample": activity.statement_sample,
    "statements_in_sessions": sessions.statements_in_sessions,
    "statements_touching_table": activity.statements_touching_table,
    "submission_timing": scripts.submission_timing,
    "task_difficulty": difficulty.task_difficulty,
    "task_error_hotspots": sessions.task_error_hotspots,
    "task_order_per_learner": scripts.task_order_per_learner,
    "task_submission_outer": scripts.task_submission_outer,
    "task_tag_overlap": scripts.task_tag_overlap,
    "task_tags_unnest": scripts.task_tags_unnest,
    "tasks_never_submitted": scripts.tasks_never_submitted,
    "top_learners_per_cohort": grading.top_learners_per_cohort,
    "top_scores_with_ties": grading.top_scores_with_ties,
    "transaction_outcomes": sessions.transaction_outcomes,
    "unsaved_changes": scripts.unsaved_changes,
    "usage_cube": activity.usage_cube,
    "weekly_report_labels": activity.weekly_report_labels,
}
