from shelfwise.operators.calendar import build_calendar
from shelfwise.sources.tables import read_table


def test_build_calendar_reproduces_the_loaded_calendar(spark, small):
    given = read_table(spark, small, "calendar")
    holidays = [(r.month, r.dom) for r in given.where("is_holiday").select("month", "dom").distinct().collect()]
    span = given.agg({"d": "min"}).first()[0], given.agg({"d": "max"}).first()[0]
    built = build_calendar(spark, span[0], span[1], holidays)
    assert built.schema.simpleString() == given.schema.simpleString()
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, given.collect()))


def test_iso_week_and_weekday_at_year_edges(spark):
    rows = {r.d.isoformat(): r for r in build_calendar(spark, "2020-12-28", "2021-01-04").collect()}
    assert rows["2021-01-01"].week_of_year == 53 and rows["2021-01-01"].dow == 5
    assert rows["2021-01-04"].week_of_year == 1 and rows["2021-01-04"].dow == 1
    assert rows["2021-01-03"].is_weekend and not rows["2021-01-01"].is_holiday
