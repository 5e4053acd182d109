"""Stored CSV records, some of them deliberately malformed for the test."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertext.plans import stored_csv as S

SCHEMA = "folder string, file_name string, record_no long, record string"


def fields_of(spark, records):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, r string")
    return [r[1] for r in sorted(df.select("i", S.csv_fields(F.col("r"))).collect())]


def test_quotes_must_enclose_a_field(spark):
    got = fields_of(spark, ['a,"b, ""c""\n",', '""', '""""', '', 'a\x01,\x01\x03b', '"a"b,c', 'a"b"', '"a,b', 'a,b"', '"a",b"c"', '"a" ,b'])
    assert got == [["a", 'b, "c"\n', ""], [""], ['"'], [""], ["a\x01", "\x01\x03b"], None, None, None, None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='a,"\n \x01\x02\x03é', max_size=6), min_size=2, max_size=5), min_size=40, max_size=80))
def test_written_records_are_split_into_the_same_fields(spark, rows):
    records = []
    for row in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        records.append(out.getvalue())
    assert fields_of(spark, records) == rows


def post(author, created, ups="1", more=""):
    return f'i,t,{author},x,{created},,{ups},0,2,u,d.example,n,f,0,3,,False,s{more}'


def test_files_are_reported_and_posts_counted(spark):
    posts = [post("Author", "Created"), post("ann", "2015/1/2 3:04:05"), post("", "2015/01/02 23:00:00"), post("bob", "2015/02/30 00:00:00"),
             post("bob", "2015/01/03 00:00:00", ups="many"), post("bob", "2015/01/04 00:00:00", more=",extra"), '"open']
    rows = [("posts", "p.csv", i + 1, r) for i, r in enumerate(posts)]
    rows += [("comments", "c.csv", 1, "header"), ("comments", "c.csv", 2, "i,p,t,a,x,86399.0,,1,0,1,s"), ("comments", "c.csv", 3, "i,p,t,a,x,-1.5,,1,0,1,s"),
             ("comments", "empty.csv", 1, "header"), ("indices", "x.csv", 2, "2016-02-29,1,2,3,4,5,6,7"),
             ("feeds", "f.csv", 2, 'u,2012-01-01T23:59:59Z,1,N/A,"a, b",N/A,,,700000000000000001,l')]
    records = S.split_records(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in S.file_report(records).collect()} == {
        ("posts", "p.csv", 6, 4, 2, date(2015, 1, 2), date(2015, 1, 3)), ("comments", "c.csv", 2, 2, 0, date(1969, 12, 31), date(1970, 1, 1)),
        ("comments", "empty.csv", 0, 0, 0, None, None), ("indices", "x.csv", 1, 1, 0, date(2016, 2, 29), date(2016, 2, 29)),
        ("feeds", "f.csv", 1, 1, 0, date(2012, 1, 1), date(2012, 1, 1))}
    tweet, = S.typed_table(records, "feeds").collect()
    assert (tweet.id, tweet.favorites, tweet.text, tweet.geo, tweet.date) == (700000000000000001, None, "a, b", None, datetime(2012, 1, 1, 23, 59, 59))
    typed = lambda folder, column: [r[0] for r in S.typed_table(records, folder).orderBy("record_no").select(column).collect()]
    assert typed("posts", "created") == [datetime(2015, 1, 2, 3, 4, 5), datetime(2015, 1, 2, 23), None, datetime(2015, 1, 3)]
    assert typed("comments", "created") == [datetime(1970, 1, 1, 23, 59, 59), datetime(1969, 12, 31, 23, 59, 58, 500000)]
    assert typed("indices", "date") == [date(2016, 2, 29)]
    assert {tuple(r) for r in S.post_record_stats(S.post_records(records)).collect()} == {
        ("day", "2015/01/02", 2, 2, 0, 4, 6), ("author", "ann", 1, 1, 0, 2, 3), ("author", "", 1, 1, 0, 2, 3),
        ("domain", "d.example", 2, 2, 0, 4, 6), ("bad", "", 4, None, None, None, None)}
    assert [tuple(r) for r in S.post_record_stats(S.post_records(records.limit(0))).collect()] == [("bad", "", 0, None, None, None, None)]


@pytest.mark.parametrize("run, last", [(S.run_post_csv_stats, "post_record_stats"), (S.run_csv_collection_load, "file_report")])
def test_records_are_split_once(spark, odd_dir, tmp_path, monkeypatch, run, last):
    read, made = [], {name: getattr(S, name) for name in ("_quarantine", last)}
    for name in made:
        monkeypatch.setattr(S, name, lambda records, *more, name=name: read.extend(records.inputFiles()) or made[name](records, *more))
    run(spark, odd_dir, str(tmp_path / "out"))
    assert read and not [path for path in read if "csv_files" in path]


def test_every_record_is_loaded_or_set_apart(spark, odd_dir, tmp_path):
    out = str(tmp_path / "load")
    report = S.run_csv_collection_load(spark, odd_dir, out)
    loaded = sum(spark.read.parquet(f"{out}/{folder}").count() for folder in S.STORED_COLUMNS)
    set_apart = spark.read.parquet(f"{out}/quarantine").count()
    records = spark.read.parquet(f"{odd_dir}/csv_files.parquet").where("record_no > 1").count()
    assert loaded + set_apart == records == report.agg(F.sum("records")).first()[0]
    assert set_apart == report.agg(F.sum("bad")).first()[0] > 0
    stats = S.run_post_csv_stats(spark, odd_dir, str(tmp_path / "stats"))
    total = {r[0]: r[1] for r in stats.groupBy("dimension").agg(F.sum("posts")).collect()}
    posts = spark.read.parquet(f"{odd_dir}/csv_files.parquet").where("record_no > 1 and folder = 'posts'").count()
    assert {total[d] + total["bad"] for d in ("day", "author", "domain")} == {posts}
