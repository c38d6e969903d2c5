"""Each job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from rentlens.plans import arrivals, arrivals_sql
from rentlens.plans import lexicon as lexicon_jobs
from rentlens.plans import placements as placement_jobs
from rentlens.plans import placements_sql
from rentlens.plans import posts as post_jobs
from rentlens.plans import posts_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = {
    "load_lexicon": (lexicon_jobs.load_lexicon, posts_sql.LOAD_LEXICON),
    "lexicon_sizes": (lexicon_jobs.lexicon_sizes, posts_sql.LEXICON_SIZES),
    "resolve_post_dates": (post_jobs.resolve_post_dates, posts_sql.RESOLVE_POST_DATES),
    "validate_observations": (post_jobs.validate_observations, posts_sql.VALIDATE_OBSERVATIONS),
    "collect_group_posts": (post_jobs.collect_group_posts, posts_sql.COLLECT_GROUP_POSTS),
    "triage_posts": (post_jobs.triage_posts, posts_sql.TRIAGE_POSTS),
    "classify_observations": (post_jobs.classify_observations, posts_sql.CLASSIFY_OBSERVATIONS),
    "count_segments": (post_jobs.count_segments, posts_sql.COUNT_SEGMENTS),
    "agent_author_counts": (post_jobs.agent_authors, posts_sql.AGENT_AUTHOR_COUNTS),
    "review_agreement": (post_jobs.review_agreement, posts_sql.REVIEW_AGREEMENT),
    "audit_links": (post_jobs.audit_links, posts_sql.AUDIT_LINKS),
    "group_activity": (post_jobs.group_activity, posts_sql.GROUP_ACTIVITY),
    "reposted_links": (post_jobs.reposted_links, posts_sql.REPOSTED_LINKS),
    "room_image_check": (placement_jobs.room_image_check, placements_sql.ROOM_IMAGE_CHECK),
    "plan_placements": (placement_jobs.plan_placements, placements_sql.PLAN_PLACEMENTS),
    "resume_placements": (placement_jobs.resume_placements, placements_sql.RESUME_PLACEMENTS),
    "collect_lateness": (arrivals.collect_lateness, arrivals_sql.COLLECT_LATENESS),
    "campaign_summary": (placement_jobs.campaign_summary, placements_sql.CAMPAIGN_SUMMARY),
    "latest_outcomes": (placement_jobs.latest_outcomes, placements_sql.LATEST_OUTCOMES),
    "group_post_success": (placement_jobs.group_post_success, placements_sql.GROUP_POST_SUCCESS),
    "run_durations": (placement_jobs.run_durations, placements_sql.RUN_DURATIONS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    base = str(data_root() / scale)
    assert_same_rows(job(spark, base), duck(sql, base))
