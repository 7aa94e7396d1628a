"""Episodes from a stream against a plain pass over the whole table."""

from __future__ import annotations

import random

from starloom.sources.schemas import OBSERVATIONS
from starloom.streaming import episodes as module
from starloom.streaming.episodes import EpisodeTable, follow_episodes, followed_episodes


def plain(rows):
    out = {}
    for r in sorted({r for r in rows if r[5] == 1 and r[1] is not None and r[2] is not None and 0 <= r[2] <= 5}, key=lambda r: r[:2]):
        own = out.setdefault(r[0], [])
        if not own or r[1] - own[-1][-1][1] >= 30:
            own.append([])
        own[-1].append(r)
    return sorted((o, e[0][1], e[-1][1], len(e), len({r[2] for r in e}), max((r[3] for r in e if r[3] is not None), default=None))
                  for o, own in out.items() for e in own)


def made_up_rows(rng):
    rows = [(o, 59580 + round(rng.random() * 900, 1), rng.choice([0, 1, 5, 6, None]), rng.choice([None, 1.5, 3.0]), 1.0, rng.randint(0, 1))
            for o in range(30) for _ in range(o)]
    rows += [(50, float(59580 + 15 * k), 1, 1.0, None, 1) for k in range(0, 40, 2)]  # exactly 30 days apart
    return rows + rng.choices(rows, k=100) + [(51, None, 1, 1.0, 1.0, 1)]


def test_any_split_and_order_gives_the_same_episodes(spark, tmp_path):
    rng = random.Random(2)
    rows = made_up_rows(rng)
    rows += [(50, 59595.0, 2, None, None, 1)]  # joins two episodes
    for attempt, files in enumerate((1, 6)):
        rng.shuffle(rows)
        base = f"{tmp_path}/{attempt}"
        table = EpisodeTable(spark, f"{base}/table", buckets=4)
        for k in range(files):  # the stream stops after each file and starts again
            spark.createDataFrame(rows[k::files], OBSERVATIONS).coalesce(1).write.parquet(f"{base}/in/f{k}")
            follow_episodes(spark, f"{base}/in/*", table, f"{base}/checkpoint")
        assert sorted(map(tuple, followed_episodes(table).collect()), key=lambda r: r[:2]) == plain(rows)


def test_a_batch_adds_one_file_to_each_bucket(spark, tmp_path):
    table = EpisodeTable(spark, f"{tmp_path}/table", buckets=3)
    spark.createDataFrame(made_up_rows(random.Random(4)), OBSERVATIONS).write.parquet(f"{tmp_path}/in/a")
    follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
    assert [len(list(b.glob("*.parquet"))) for b in sorted(tmp_path.glob("table/_bucket=*"))] == [1, 1, 1]


def test_a_batch_reads_its_detections_and_the_stored_episodes_once(spark, tmp_path, monkeypatch):
    plans, append = [], EpisodeTable.append

    def noted(self, episodes, batch_id):
        plans.append(episodes._jdf.queryExecution().optimizedPlan().toString())
        append(self, episodes, batch_id)

    monkeypatch.setattr(module.EpisodeTable, "append", noted)
    table = EpisodeTable(spark, f"{tmp_path}/table", buckets=4)
    for k in range(2):
        spark.createDataFrame(made_up_rows(random.Random(k)), OBSERVATIONS).write.parquet(f"{tmp_path}/in/{k}")
        follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
    plans.append(followed_episodes(table)._jdf.queryExecution().optimizedPlan().toString())
    assert [p.count(" Relation [") for p in plans] == [1, 1, 1]
    assert [p.count(" InMemoryRelation [") for p in plans] == [1, 1, 0]  # the deduplicated detections
    assert not any("LogicalRDD" in p for p in plans)  # they would be deduplicated again


def test_detections_without_an_object_have_no_episode(spark, tmp_path):
    rows = made_up_rows(random.Random(5))
    table = EpisodeTable(spark, f"{tmp_path}/table", buckets=4)
    for k in range(2):
        lost = [(None, 59580.0 + k, 1, 1.0, 1.0, 1)]
        spark.createDataFrame(rows[k::2] + lost, OBSERVATIONS).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
        follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, followed_episodes(table).collect()), key=lambda r: r[:2]) == plain(rows)


def test_a_batch_that_fails_after_writing_counts_once(spark, tmp_path, monkeypatch):
    rows = made_up_rows(random.Random(3))
    table = EpisodeTable(spark, f"{tmp_path}/table", buckets=4)
    spark.createDataFrame(rows[::2], OBSERVATIONS).write.parquet(f"{tmp_path}/in/a")
    follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
    spark.createDataFrame(rows[1::2], OBSERVATIONS).write.parquet(f"{tmp_path}/in/b")
    append = EpisodeTable.append

    def stopped(self, episodes, batch_id):
        append(self, episodes, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(module.EpisodeTable, "append", stopped)
    try:
        follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
        raise AssertionError("the stream went on")
    except Exception as error:
        assert "stopped before" in str(error)
    monkeypatch.undo()
    follow_episodes(spark, f"{tmp_path}/in/*", table, f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, followed_episodes(table).collect()), key=lambda r: r[:2]) == plain(rows)
