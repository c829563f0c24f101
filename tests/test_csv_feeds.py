"""CSV feeds: the text of fields, columns by header name, and a star built from nothing else."""

import pytest

from turnstile.plans import star
from turnstile.sources.feeds import CSV, FeedPaths, MissingColumnError, csv_scan, read_sections

# Made-up rows: blanks at the ends, commas, quotes, line breaks, an empty and a quoted empty field.
SHEET = '''extra,home_city,section_capacity,event_date,section,line_no
x," Alder, East ",10,3/1/2025,"The ""Roof""\nterrace",2
,Birch,"",3/8/2025,  lower  ,3
'''


def write(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_fields_keep_their_text_and_columns_are_found_by_name(spark, tmp_path):
    rows = read_sections(spark, write(tmp_path / "sheet.csv", SHEET), CSV).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (2, "3/1/2025", 'The "Roof"\nterrace', "10", " Alder, East "),
        (3, "3/8/2025", "  lower  ", None, "Birch"),
    ]


def test_a_missing_column_stops_the_job(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="city"):
        csv_scan(spark, write(tmp_path / "stations.csv", "station_id\nS1\n"), ("city", "station_id"))


def test_an_unknown_form_stops_the_job(spark, folder_001):
    with pytest.raises(ValueError, match="xml"):
        read_sections(spark, f"{folder_001}/event_sections.parquet", "xml")


def test_a_star_from_csv_equals_the_one_from_parquet(spark, folder_001, tmp_path):
    given = FeedPaths.in_folder(folder_001)
    feeds = FeedPaths.csv_in_folder(str(tmp_path))
    for name in ("tickets", "sections", "weather_obs", "stations"):
        table = spark.read.parquet(getattr(given, name))
        writer = table.select(*reversed(table.columns)).write.option("header", True).option("escape", '"')
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(getattr(feeds, name))
    one, other = (star.build_star(spark, f, staging=str(tmp_path / f.form)).fact_ticket_sales for f in (given, feeds))
    assert one.exceptAll(other).isEmpty()
    assert other.exceptAll(one).isEmpty()
