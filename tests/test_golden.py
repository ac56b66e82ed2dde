"""Hand-worked feature values on a tiny set of stores.

The rows below are made up for the test. Each row of the expected table pins
one rule: a one-hour lead across midnight counts as a day, totals need both
channels, dates missing from the calendar keep their calendar parts, a
negative lead is kept, absent years count as -1 (not 0), history-only stores
get no profile, and codes are fitted on requested stores only.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd
import pytest

from compare import assert_same_rows
from covercast.plans.features import extended_features
from covercast.schemas import INPUT_SCHEMAS
from covercast.sources.tables import Inputs

TABLES = {
    "air_visit_data": """air_store_id,visit_date,visitors
air_a,2016-01-04,10
air_a,2016-01-11,20
air_a,2016-01-12,6
air_a,2017-01-09,60
air_b,2017-01-09,8
air_b,2017-01-10,12
air_z,2016-01-04,7""",
    "air_store_info": """air_store_id,air_genre_name,air_area_name,latitude,longitude
air_a,Izakaya,Tōkyō,35.5,139.75
air_b,Cafe,Ōsaka,34.75,135.5
air_c,Izakaya,Fukuoka,33.5,130.5
air_z,Bar,Aomori,40.75,140.75""",
    "air_reserve": """air_store_id,visit_datetime,reserve_datetime,reserve_visitors
air_a,2016-01-04 00:30:00,2016-01-03 23:30:00,2
air_a,2016-01-04 19:00:00,2015-12-31 10:00:00,4
air_a,2016-01-11 18:00:00,2016-01-11 09:00:00,3
air_a,2017-01-16 19:00:00,2017-01-09 12:00:00,5""",
    "hpg_reserve": """hpg_store_id,visit_datetime,reserve_datetime,reserve_visitors
hpg_1,2016-01-04 20:00:00,2016-01-02 08:00:00,5
hpg_2,2017-01-09 12:00:00,2017-01-11 12:00:00,2
hpg_9,2016-01-04 20:00:00,2016-01-01 08:00:00,9""",
    "hpg_store_info": """hpg_store_id,hpg_genre_name,hpg_area_name,latitude,longitude
hpg_1,Bar,Tōkyō,35.5,139.75""",
    "store_id_relation": """air_store_id,hpg_store_id
air_a,hpg_1
air_b,hpg_2""",
    "date_info": """calendar_date,day_of_week,holiday_flg
2016-01-04,Monday,0
2016-01-11,Monday,1
2017-01-09,Monday,1
2017-01-10,Tuesday,0
2017-01-12,Thursday,0
2017-01-13,Friday,0
2017-01-14,Saturday,0
2017-01-15,Sunday,0
2017-01-16,Monday,0
2017-01-18,Wednesday,0""",
    "sample_submission": """id,visitors
air_a_2017-01-16,0
air_a_2017-01-18,0
air_b_2017-01-16,0
air_c_2017-01-16,0""",
}

EXPECTED = """split,id,dow,day_of_week,holiday_flg,week_mean_visitors,week_median_visitors,week_count_observations,all_median_visitors,2016_count_observations,2017_count_observations,air_genre_name,air_area_name,rs1_x,rv1_x,rs1_y,rv1_y,total_reserv_sum,total_reserv_mean,total_reserv_dt_diff_mean
train,air_a_2016-01-04,0,1,0,30,20,3,15,3,1,1,1,5,6,2,5,11,4,2.25
train,air_a_2016-01-11,0,1,1,30,20,3,15,3,1,1,1,0,3,-1,-1,-1,-1,-1
train,air_a_2016-01-12,1,-1,-1,6,6,1,15,3,1,1,1,-1,-1,-1,-1,-1,-1,-1
train,air_a_2017-01-09,0,1,1,30,20,3,15,3,1,1,1,-1,-1,-1,-1,-1,-1,-1
train,air_b_2017-01-09,0,1,1,8,8,1,10,-1,2,0,2,-1,-1,-2,2,-1,-1,-1
train,air_b_2017-01-10,1,5,0,12,12,1,10,-1,2,0,2,-1,-1,-1,-1,-1,-1,-1
train,air_z_2016-01-04,0,1,0,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1,-1
test,air_a_2017-01-16,0,1,0,30,20,3,15,3,1,1,1,7,5,-1,-1,-1,-1,-1
test,air_a_2017-01-18,2,6,0,-1,-1,-1,15,3,1,1,1,-1,-1,-1,-1,-1,-1,-1
test,air_b_2017-01-16,0,1,0,8,8,1,10,-1,2,0,2,-1,-1,-1,-1,-1,-1,-1
test,air_c_2017-01-16,0,1,0,-1,-1,-1,-1,-1,-1,1,0,-1,-1,-1,-1,-1,-1,-1"""


def _value(text: str, type_name: str):
    if text == "":
        return None
    if type_name == "date":
        return dt.date.fromisoformat(text)
    if type_name == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    if type_name in ("bigint", "int"):
        return int(text)
    if type_name == "double":
        return float(text)
    return text


def make_inputs(spark, tables: dict[str, str]) -> Inputs:
    """Typed DataFrames from CSV text; an empty field is NULL."""
    frames = {}
    for name, text in tables.items():
        schema = INPUT_SCHEMAS[name]
        reader = csv.DictReader(io.StringIO(text))
        rows = [
            tuple(_value(rec[f.name], f.dataType.simpleString()) for f in schema.fields) for rec in reader
        ]
        frames[name] = spark.createDataFrame(rows, schema)
    return Inputs(**frames)


@pytest.fixture(scope="module")
def golden(spark):
    return extended_features(make_inputs(spark, TABLES)).toPandas()


def test_golden_extended_features(golden):
    expected = pd.read_csv(io.StringIO(EXPECTED))
    assert_same_rows(golden, expected, columns=list(expected.columns), label="golden")


def test_no_feature_is_null(golden):
    assert not golden.drop(columns=["split", "id", "air_store_id", "visit_date", "visitors"]).isna().any().any()


def test_forty_features_in_order(golden):
    from covercast.schemas import extended_feature_names

    assert list(golden.columns) == ["split", "id", "air_store_id", "visit_date", "visitors"] + extended_feature_names()
    assert len(extended_feature_names()) == 40
