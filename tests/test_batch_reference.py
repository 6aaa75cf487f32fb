"""Every batch job with a reference SQL statement gives the same rows as
DuckDB running that statement, on clean and on dirty tables."""

import pytest

from hiresight.plans import batch
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "distinct_locations": batch.DISTINCT_LOCATIONS_SQL,
    "location_catalog": batch.LOCATION_CATALOG_SQL,
    "location_catalog_global": batch.LOCATION_CATALOG_GLOBAL_SQL,
    "location_job_counts": batch.LOCATION_JOB_COUNTS_SQL,
    "short_titles": batch.SHORT_TITLES_SQL,
    "role_job_counts": batch.ROLE_JOB_COUNTS_SQL,
    "company_job_counts": batch.COMPANY_JOB_COUNTS_SQL,
    "agency_job_counts": batch.AGENCY_JOB_COUNTS_SQL,
    "agency_open_positions": batch.AGENCY_OPEN_POSITIONS_SQL,
    "company_location_counts": batch.COMPANY_LOCATION_COUNTS_SQL,
    "company_mentions": batch.COMPANY_MENTIONS_SQL,
    "unified_postings": batch.UNIFIED_POSTINGS_SQL,
    "role_mentions_all": batch.ROLE_MENTIONS_ALL_SQL,
    "workplace_share_by_category": batch.WORKPLACE_SHARE_BY_CATEGORY_SQL,
    "remote_count": batch.REMOTE_COUNT_SQL,
    "remote_count_boolean": batch.REMOTE_COUNT_BOOLEAN_SQL,
    "remote_share": batch.REMOTE_SHARE_SQL,
    "remote_share_by_company": batch.REMOTE_SHARE_BY_COMPANY_SQL,
    "average_salary": batch.AVERAGE_SALARY_SQL,
    "average_salary_by_pay_period": batch.AVERAGE_SALARY_BY_PAY_PERIOD_SQL,
    "average_salary_per_location": batch.AVERAGE_SALARY_PER_LOCATION_SQL,
    "average_salary_per_role": batch.AVERAGE_SALARY_PER_ROLE_SQL,
    "tech_skill_demand": batch.TECH_SKILL_DEMAND_SQL,
    "skill_demand_by_class": batch.SKILL_DEMAND_BY_CLASS_SQL,
    "skill_pairs": batch.SKILL_PAIRS_SQL,
    "skill_keywords": batch.SKILL_KEYWORDS_SQL,
    "keyword_ranking": batch.KEYWORD_RANKING_SQL,
    "top_keywords": batch.TOP_KEYWORDS_SQL,
    "keyword_counts_by_source": batch.KEYWORD_COUNTS_BY_SOURCE_SQL,
    "word_count_lines": batch.WORD_COUNT_LINES_SQL,
    "positional_field_counts": batch.POSITIONAL_FIELD_COUNTS_SQL,
    "uppercase_export": batch.UPPERCASE_EXPORT_SQL,
    "posting_freshness": batch.POSTING_FRESHNESS_SQL,
    "sponsored_share_by_domain": batch.SPONSORED_SHARE_BY_DOMAIN_SQL,
    "skill_demand_by_month": batch.SKILL_DEMAND_BY_MONTH_SQL,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    actual = rows_of_spark(getattr(batch, name)(spark, base))
    expected = rows_of_duck(duck(base), JOBS[name])
    assert_same_rows(actual, expected)
