"""What a cleaning run stores beside the cleaned rows."""

from tests.compare import check_against_sql, same_rows
from turnstile import jobs
from turnstile.plans import audits_sql, clean_sql
from turnstile.sources.feeds import FeedPaths, read_tickets


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_section_and_weather_runs_store_counts(spark, folder_001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "run_folder", lambda _, job: f"{tmp_path}/{job}")
    check_against_sql(jobs.clean_sections(spark, folder_001), clean_sql.CLEAN_SECTIONS_SQL, folder_001)
    check_against_sql(jobs.clean_weather(spark, folder_001), clean_sql.CLEAN_WEATHER_SQL, folder_001)
    check_against_sql(spark.read.parquet(f"{tmp_path}/clean_weather/counts"), audits_sql.WEATHER_NULL_PROFILE_SQL, folder_001)
    section_counts = rows(spark.read.parquet(f"{tmp_path}/clean_sections/counts"))
    same_rows(section_counts, [r for r in rows(jobs.feed_row_audit(spark, folder_001)) if r[0] == "sections"])
