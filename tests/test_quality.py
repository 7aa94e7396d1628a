"""Data-quality reports: against DuckDB SQL on the sf0.01 and odd tables, on
small hand-made tables with known answers, and against the ingest jobs'
quarantine.  The hand-made rows are invented for these tests."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from frames import assert_frames_match, duck, duck_frame, scale_dir, to_pandas
from starloom.plans import ingest, quality
from starloom.plans.common import VALID_TRAIN_OBS
from starloom.sources.schemas import SCHEMAS

NAN = float("nan")

# Made-up observations: object 1 is ordinary, object 2 holds most rows, and
# the remaining rows each fail one validity check (or two, counted under the
# first).
TRAIN_OBS = [
    (1, 59000.0, 0, 1.0, 1.0, 0), (1, 59001.0, 1, 2.0, 1.0, 1),
    (2, 59000.0, 2, 5.0, 1.0, 0), (2, 59001.0, 2, 6.0, 1.0, 0), (2, 59002.0, 2, 7.0, 1.0, 1),
    (2, 59003.0, 3, 5.0, 1.0, 0), (2, 59004.0, 3, 4.0, 1.0, 0), (2, 59005.0, 3, 3.0, 1.0, 0),
    (1, None, 0, 1.0, 1.0, 0),          # no time
    (1, None, None, 1.0, 1.0, 0),       # no time and no band: counted as no time
    (1, NAN, 0, 1.0, 1.0, 0),           # NaN time
    (2, 59006.0, None, 1.0, 1.0, 0),    # no band
    (2, 59007.0, 6, 1.0, 1.0, 0),       # band outside 0..5
    (2, 59008.0, -1, 1.0, 1.0, 0),      # band outside 0..5
]
TEST_OBS = [
    (10, 59000.0, 0, 3.0, 1.0, 0), (10, 59001.0, 1, 4.0, 1.0, 1), (11, 59000.0, 5, 2.0, 1.0, 0),
]
# Made-up metadata: id 2 is labelled with an unknown code, id 10 occurs in
# both tables, id 12 has metadata but no observations.
META = dict(ra=1.0, decl=2.0, gal_l=3.0, gal_b=4.0, ddf=0, hostgal_specz=0.1, hostgal_photoz=0.2,
            hostgal_photoz_err=0.01, distmod=40.0, mwebv=0.02)
TRAIN_META = [dict(object_id=1, **META, target=90), dict(object_id=2, **META, target=99),
              dict(object_id=10, **META, target=42)]
TEST_META = [dict(object_id=10, **META), dict(object_id=11, **META), dict(object_id=12, **META)]
CLASSES = [(6, 1.0), (15, 2.0), (42, 1.0), (90, 1.0)]


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quality"))
    tables = {
        "train_observations": TRAIN_OBS, "test_observations": TEST_OBS, "target_classes": CLASSES,
        "train_metadata": [tuple(r[f.name] for f in SCHEMAS["train_metadata"]) for r in TRAIN_META],
        "test_metadata": [tuple(r[f.name] for f in SCHEMAS["test_metadata"]) for r in TEST_META],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


REPORTS = [
    ("quarantine_report", "QUARANTINE_REPORT_SQL", ["table_name", "reason"]),
    ("hot_objects", "HOT_OBJECTS_SQL", ["table_name", "object_id"]),
    ("feature_drift", "FEATURE_DRIFT_SQL", ["feature"]),
    ("class_profiles", "CLASS_PROFILES_SQL", ["target", "feature"]),
    ("class_separation", "CLASS_SEPARATION_SQL", ["feature"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf, name, sql, keys):
    folder = scale_dir(sf)
    got = to_pandas(getattr(quality, name)(spark, folder))
    want = duck_frame(duck(folder), getattr(quality, sql))
    assert_frames_match(got, want, keys, rel=1e-7, abs_=1e-7)


def test_quarantine_counts_known(spark, small_dir):
    got = {(r.table_name, r.reason): (r.rows, r.table_rows) for r in quality.quarantine_report(spark, small_dir)
           .collect()}
    assert got[("train_observations", "no time")] == (2, 14)
    assert got[("train_observations", "NaN time")] == (1, 14)
    assert got[("train_observations", "no band")] == (1, 14)
    assert got[("train_observations", "band outside 0..5")] == (2, 14)
    assert all(got[("test_observations", r)] == (0, 3) for r in ("no time", "NaN time", "no band"))
    assert got[("train_metadata", "unknown label")] == (1, 3)
    assert got[("train_metadata", "repeated id")] == (1, 3)
    assert got[("test_metadata", "unknown label")] == (0, 3)
    assert got[("test_metadata", "repeated id")] == (1, 3)
    assert len(got) == 12


def test_quarantine_report_agrees_with_ingest(spark, small_dir, tmp_path):
    ingest.ingest_observations(spark, small_dir, "train_observations", out_dir=str(tmp_path / "obs"))
    ingest.ingest_metadata(spark, small_dir, out_dir=str(tmp_path / "meta"))
    report = quality.quarantine_report(spark, small_dir).toPandas()
    obs_q = spark.read.parquet(str(tmp_path / "obs" / "quarantine")).groupBy("reason").count().toPandas()
    want = report[(report.table_name == "train_observations") & (report.rows > 0)]
    assert dict(zip(obs_q.reason, obs_q["count"])) == dict(zip(want.reason, want.rows))
    meta_q = spark.read.parquet(str(tmp_path / "meta" / "quarantine")).toPandas()
    assert sorted(meta_q.object_id) == [2, 10, 10]
    assert report[report.table_name.str.endswith("metadata")].rows.sum() == len(meta_q)


def test_hot_objects_routing(spark, small_dir):
    # Object 2 holds 6 of the 8 valid training rows.
    got = quality.hot_objects(spark, small_dir, threshold=5, min_share=0.5).toPandas()
    train = got[got.table_name == "train_observations"].set_index("object_id")
    assert list(train.index) == [2]
    assert train.loc[2, "rows"] == 6 and train.loc[2, "routed"]
    assert math.isclose(train.loc[2, "share"], 6 / 8)
    test = got[got.table_name == "test_observations"].set_index("object_id")
    assert list(test.index) == [10] and not test.loc[10, "routed"]


def test_hot_objects_share_only(spark, small_dir):
    got = quality.hot_objects(spark, small_dir, threshold=1_000, min_share=0.0).toPandas()
    assert not got.routed.any()
    for _, part in got.groupby("table_name"):
        assert math.isclose(part.share.sum(), 1.0)


def test_feature_drift_brute_force(spark, small_dir):
    got = quality.feature_drift(spark, small_dir).toPandas().set_index("feature")
    assert list(got.index) == quality.DRIFT_COLUMNS
    # Training features over objects 1 and 2: flux means 1.5 and 5.0.
    fm = pd.Series([1.5, 5.0])
    assert math.isclose(got.loc["flux_mean", "train_mean"], fm.mean())
    assert math.isclose(got.loc["flux_mean", "train_std"], fm.std(ddof=0))
    # Test objects 10 (two rows) and 11 (one row): sample deviation of one row is missing.
    assert math.isclose(got.loc["flux_std", "test_missing"], 0.5)
    # Constant metadata: zero deviation, so no shift.
    assert got.loc["ra", "train_std"] == 0 and pd.isna(got.loc["ra", "mean_shift"])
    shift = (got.loc["flux_mean", "test_mean"] - fm.mean()) / fm.std(ddof=0)
    assert math.isclose(got.loc["flux_mean", "mean_shift"], shift)


def test_class_profiles_known(spark, small_dir):
    got = quality.class_profiles(spark, small_dir).toPandas()
    # Object 10's class has no training observations, so only 90 and 99 remain.
    assert sorted(got.target.unique()) == [90, 99]
    assert list(got[got.target == 90].feature) == quality.DRIFT_COLUMNS
    flux = got[got.feature == "flux_mean"].set_index("target")
    # One object per class: flux means 1.5 and 5.0, overall 3.25 with deviation 1.75.
    assert (flux.objects == 1).all()
    assert math.isclose(flux.loc[90, "mean"], 1.5) and flux.loc[90, "std"] == 0
    assert math.isclose(flux.loc[90, "all_mean"], 3.25) and math.isclose(flux.loc[90, "all_std"], 1.75)
    assert math.isclose(flux.loc[90, "gap"], -1.0) and math.isclose(flux.loc[99, "gap"], 1.0)
    # Both objects have at least two rows, so their flux deviation is present.
    assert (got[got.feature == "flux_std"].missing == 0).all()
    # Constant metadata: zero overall deviation, so no gap.
    ra = got[got.feature == "ra"]
    assert (ra.all_std == 0).all() and ra.gap.isna().all()


def test_class_profiles_overall_equals_drift(spark):
    # The overall figures are those of the labelled side of the drift report
    # whenever every labelled object has a class.
    folder = scale_dir("sf0.01")
    prof = quality.class_profiles(spark, folder).toPandas()
    drift = quality.feature_drift(spark, folder).toPandas().set_index("feature")
    overall = prof.groupby("feature")[["all_mean", "all_std"]].first()
    for f in quality.DRIFT_COLUMNS:
        assert overall.loc[f, "all_mean"] == pytest.approx(drift.loc[f, "train_mean"], rel=1e-9, abs=1e-12, nan_ok=True)
        assert overall.loc[f, "all_std"] == pytest.approx(drift.loc[f, "train_std"], rel=1e-9, abs=1e-12, nan_ok=True)
    # Class object counts add up to the labelled objects with valid observations.
    want = duck_frame(duck(folder), f"""
        SELECT count(DISTINCT o.object_id) AS n FROM ({VALID_TRAIN_OBS}) o
        JOIN train_metadata m USING (object_id) WHERE m.target IS NOT NULL""").n[0]
    assert prof.groupby("target").objects.first().sum() == want


def test_class_separation_one_object_per_class(spark, small_dir):
    got = quality.class_separation(spark, small_dir).toPandas().set_index("feature")
    assert sorted(got.index) == sorted(quality.DRIFT_COLUMNS)
    # One object in each of two classes: all variance lies between classes,
    # so eta squared is 1 and the ratio is undefined (no within-class spread).
    flux = got.loc["flux_mean"]
    assert flux.classes == 2 and flux.objects == 2
    assert math.isclose(flux.between_ss, 2 * 1.75 ** 2) and flux.within_ss == 0
    assert flux.eta_squared == 1.0 and pd.isna(flux.f_ratio)
    # Constant metadata: no variance at all.
    assert got.loc["ra", "between_ss"] == 0 and pd.isna(got.loc["ra", "eta_squared"])


def test_class_separation_agrees_with_profiles(spark):
    folder = scale_dir("sf0.01")
    sep = quality.class_separation(spark, folder).toPandas().set_index("feature")
    prof = quality.class_profiles(spark, folder).toPandas()
    prof = prof[prof.missing < 1]
    present = prof.objects * (1 - prof.missing)
    within = (present * prof["std"] ** 2).groupby(prof.feature).sum()
    between = (present * (prof["mean"] - prof.all_mean) ** 2).groupby(prof.feature).sum()
    for f in quality.DRIFT_COLUMNS:
        assert sep.loc[f, "within_ss"] == pytest.approx(within[f], rel=1e-9, abs=1e-9)
        assert sep.loc[f, "between_ss"] == pytest.approx(between[f], rel=1e-9, abs=1e-9)
    # Strongest first.
    ratios = sep.f_ratio.dropna().tolist()
    assert ratios == sorted(ratios, reverse=True)
