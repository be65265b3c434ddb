"""Reference SQL for the jobs whose result SQL can state exactly.

Each statement runs in DuckDB over the record tables registered as views under
their own names, and must return the same rows as the job.  The statements live
beside each job's code; this module only gathers them by job name.  Streaming
jobs must end with the same rows as their batch form, so they share its SQL.
"""

from __future__ import annotations

from academica.plans import curriculum as c, discipline as d, enrolment as e
from academica.plans import grading as g, history as h, integrity as i, monitoring as m, reports as r, term as t
from academica.streaming import results as p

REFERENCE_SQL: dict[str, str] = {
    "exam_result_load": g.EXAM_RESULT_LOAD_SQL,
    "exam_result_quarantine": g.EXAM_RESULT_QUARANTINE_SQL,
    "letter_grades": g.LETTER_GRADES_SQL,
    "letter_grade_rule": g.LETTER_GRADE_RULE_SQL,
    "letter_grade_char2": g.LETTER_GRADE_CHAR2_SQL,
    "letter_grade_distribution": g.LETTER_GRADE_DISTRIBUTION_SQL,
    "student_transcript": g.STUDENT_TRANSCRIPT_SQL,
    "grade_update_items": g.GRADE_UPDATE_ITEMS_SQL,
    "check_keys_exist": g.CHECK_KEYS_EXIST_SQL,
    "bulk_grade_update": g.BULK_GRADE_UPDATE_SQL,
    "graded_results_after_updates": g.GRADED_RESULTS_AFTER_UPDATES_SQL,
    "registration_gate": e.REGISTRATION_GATE_SQL,
    "registration_gate_stream": e.REGISTRATION_GATE_SQL,
    "registration_gate_strict": e.REGISTRATION_GATE_STRICT_SQL,
    "gate_rejections_by_course": e.GATE_REJECTIONS_BY_COURSE_SQL,
    "register_change_validation": e.REGISTER_CHANGE_VALIDATION_SQL,
    "registration_id_assignment": e.REGISTRATION_ID_ASSIGNMENT_SQL,
    "register_change_merge": e.REGISTER_CHANGE_MERGE_SQL,
    "registration_merge_stream": e.REGISTER_CHANGE_MERGE_SQL,
    "registration_history": h.REGISTRATION_HISTORY_SQL,
    "result_attribution": h.RESULT_ATTRIBUTION_SQL,
    "term_close": t.TERM_CLOSE_SQL,
    "registration_audit": e.REGISTRATION_AUDIT_SQL,
    "registration_audit_stream": e.REGISTRATION_AUDIT_SQL,
    "check_delete_restrict": e.CHECK_DELETE_RESTRICT_SQL,
    "course_enrolment_counts": e.COURSE_ENROLMENT_COUNTS_SQL,
    "duplicate_registrations": e.DUPLICATE_REGISTRATIONS_SQL,
    "course_report": r.COURSE_REPORT_SQL,
    "course_report_for_course": r.COURSE_REPORT_FOR_COURSE_SQL,
    "course_summary": r.COURSE_SUMMARY_SQL,
    "course_summary_for_course": r.COURSE_SUMMARY_FOR_COURSE_SQL,
    "exam_schedule": r.EXAM_SCHEDULE_SQL,
    "exam_schedule_text": r.EXAM_SCHEDULE_TEXT_SQL,
    "course_report_text": r.COURSE_REPORT_TEXT_SQL,
    "student_exam_timetable": r.STUDENT_EXAM_TIMETABLE_SQL,
    "exam_clashes": r.EXAM_CLASHES_SQL,
    "professor_course_load": r.PROFESSOR_COURSE_LOAD_SQL,
    "student_lookup_by_name": r.STUDENT_LOOKUP_BY_NAME_SQL,
    "warning_issuance": d.WARNING_ISSUANCE_SQL,
    "suspension_candidates": d.SUSPENSION_CANDIDATES_SQL,
    "student_suspension": d.STUDENT_SUSPENSION_SQL,
    "suspension_audit": d.SUSPENSION_AUDIT_SQL,
    "warn_then_suspend": d.WARN_THEN_SUSPEND_SQL,
    "blocked_sessions": m.BLOCKED_SESSIONS_SQL,
    "blocked_sessions_stream": m.BLOCKED_SESSIONS_SQL,
    "waiting_sessions": m.WAITING_SESSIONS_SQL,
    "blocker_sessions": m.BLOCKER_SESSIONS_SQL,
    "root_blockers": m.ROOT_BLOCKERS_SQL,
    "deadlock_cycles": m.DEADLOCK_CYCLES_SQL,
    "privileges_of": m.PRIVILEGES_OF_SQL,
    "has_privilege": m.HAS_PRIVILEGE_SQL,
    "account_status": m.ACCOUNT_STATUS_SQL,
    "privilege_report": m.PRIVILEGE_REPORT_SQL,
    "sessions_without_create_session": m.SESSIONS_WITHOUT_CREATE_SESSION_SQL,
    "locked_account_sessions": m.LOCKED_ACCOUNT_SESSIONS_SQL,
    "check_not_null": i.CHECK_NOT_NULL_SQL,
    "check_primary_key": i.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_key": i.CHECK_FOREIGN_KEY_SQL,
    "check_length": i.CHECK_LENGTH_SQL,
    "integrity_report": i.INTEGRITY_REPORT_SQL,
    "load_academic_tables": i.LOAD_ACADEMIC_TABLES_SQL,
    "prerequisite_closure": c.PREREQUISITE_CLOSURE_SQL,
    "prerequisite_cycles": c.PREREQUISITE_CYCLES_SQL,
    "enrolment_path": c.ENROLMENT_PATH_SQL,
    "wait_episodes": m.WAIT_EPISODES_SQL,
    "passed_courses_stream": p.PASSED_COURSES_SQL,
    "next_courses": c.NEXT_COURSES_SQL,
}
