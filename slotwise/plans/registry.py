"""Every job by name, for the command line."""

from __future__ import annotations

from slotwise.plans import availability_jobs, booking_jobs, catalog_jobs, export_jobs, review_jobs, session_jobs
from slotwise.streaming import jobs as stream_jobs


def _public(module) -> dict:
    return {
        name: fn for name, fn in vars(module).items()
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_")
        and not isinstance(fn, type)
    }


JOBS = {}
for _module in (catalog_jobs, review_jobs, availability_jobs, booking_jobs, export_jobs, session_jobs):
    JOBS.update(_public(_module))
JOBS.update({
    "intake_booking_requests": stream_jobs.intake_booking_requests,
    "upsert_contacts": stream_jobs.upsert_contacts,
    "replay_sessions": stream_jobs.replay_sessions,
    "replay_availability_log": stream_jobs.replay_availability_log,
    "submissions_per_hour_stream": stream_jobs.submissions_per_hour_stream,
    "active_sessions_stream": stream_jobs.active_sessions_stream,
})
