"""Every job with reference SQL returns exactly the SQL's rows (as a multiset)."""

from __future__ import annotations

import os

import pytest

from academica.plans import (curriculum, discipline, enrolment, grading, history, integrity, monitoring,
                             reports, term)
from academica.sql_checks import REFERENCE_SQL
from academica.streaming import jobs as streams, results
from conftest import data_root
from sql_compare import compare, duck

JOBS = {
    "exam_result_load": grading.exam_result_load,
    "exam_result_quarantine": grading.exam_result_quarantine,
    "letter_grades": grading.letter_grades,
    "letter_grade_rule": grading.letter_grade_rule,
    "letter_grade_char2": grading.letter_grade_char2,
    "letter_grade_distribution": grading.letter_grade_distribution,
    "student_transcript": grading.student_transcript,
    "grade_update_items": grading.grade_update_items,
    "check_keys_exist": grading.check_keys_exist_query,
    "bulk_grade_update": grading.bulk_grade_update,
    "graded_results_after_updates": grading.graded_results_after_updates,
    "registration_gate": enrolment.registration_gate,
    "registration_gate_stream": streams.registration_gate_stream,
    "registration_gate_strict": enrolment.registration_gate_strict,
    "gate_rejections_by_course": enrolment.gate_rejections_by_course,
    "register_change_validation": enrolment.register_change_validation,
    "registration_id_assignment": enrolment.registration_id_assignment,
    "register_change_merge": enrolment.register_change_merge,
    "registration_merge_stream": streams.registration_merge_stream,
    "registration_history": history.registration_history,
    "result_attribution": history.result_attribution,
    "term_close": term.term_close,
    "registration_audit": enrolment.registration_audit,
    "registration_audit_stream": streams.registration_audit_stream,
    "check_delete_restrict": enrolment.check_delete_restrict_query,
    "course_enrolment_counts": enrolment.course_enrolment_counts,
    "duplicate_registrations": enrolment.duplicate_registrations,
    "course_report": reports.course_report,
    "course_report_for_course": reports.course_report_for_course,
    "course_summary": reports.course_summary,
    "course_summary_for_course": reports.course_summary_for_course,
    "exam_schedule": reports.exam_schedule,
    "exam_schedule_text": reports.exam_schedule_text,
    "course_report_text": reports.course_report_text,
    "student_exam_timetable": reports.student_exam_timetable,
    "exam_clashes": reports.exam_clashes,
    "professor_course_load": reports.professor_course_load,
    "student_lookup_by_name": reports.student_lookup_by_name,
    "warning_issuance": discipline.warning_issuance,
    "suspension_candidates": discipline.suspension_candidates,
    "student_suspension": discipline.student_suspension,
    "suspension_audit": discipline.suspension_audit,
    "warn_then_suspend": discipline.warn_then_suspend,
    "blocked_sessions": monitoring.blocked_sessions,
    "blocked_sessions_stream": streams.blocked_sessions_stream,
    "waiting_sessions": monitoring.waiting_sessions,
    "blocker_sessions": monitoring.blocker_sessions,
    "root_blockers": monitoring.root_blockers,
    "deadlock_cycles": monitoring.deadlock_cycles,
    "privileges_of": monitoring.privileges_of,
    "has_privilege": monitoring.has_privilege,
    "account_status": monitoring.account_status,
    "privilege_report": monitoring.privilege_report,
    "sessions_without_create_session": monitoring.sessions_without_create_session,
    "locked_account_sessions": monitoring.locked_account_sessions,
    "check_not_null": integrity.check_not_null_query,
    "check_primary_key": integrity.check_primary_key_query,
    "check_foreign_key": integrity.check_foreign_key_query,
    "check_length": integrity.check_length_query,
    "integrity_report": integrity.integrity_report,
    "load_academic_tables": integrity.load_academic_tables,
    "prerequisite_closure": curriculum.prerequisite_closure,
    "prerequisite_cycles": curriculum.prerequisite_cycles,
    "enrolment_path": curriculum.enrolment_path,
    "wait_episodes": monitoring.wait_episodes,
    "passed_courses_stream": results.passed_courses_stream,
    "next_courses": curriculum.next_courses,
}


def test_every_reference_sql_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    extra, missing = compare(JOBS[name](spark, path), duck(path), REFERENCE_SQL[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
