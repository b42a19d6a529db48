"""Tests for shuffle volume with automatic broadcast joins disabled. All rows are synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pytest

from playmart.incremental.facts import join_batch_incrementally
from playmart.incremental.star import merge_table
from playmart.models import embeddings
from playmart.operators.joins import prefilter_match_candidates
from playmart.operators.nearest import top_inner_products
from playmart.operators.similarity import edit_distance_join
from playmart.plans.erasure import erase_accounts
from playmart.plans.inserts import load_history
from playmart.plans.jobs import export_wide_songplays
from playmart.plans.star import filter_plays_by_match
from playmart.quality.validation import audit
from playmart.runtime import literal_rows
from playmart.warehouse.maintenance import vacuum
from playmart.warehouse.schema import SONGPLAYS, SONGPLAYS_BY_MONTH, STAR_TABLES
from tests.compare import assert_rows_equal, edit_distance, collect_sorted_rows
from tests.samples import (
    NEW_YEAR_MS,
    make_event,
    song,
    make_star_schema,
    write_data_folder,
)


@pytest.fixture
def shuffled(spark, settings):
    """Return a context manager that yields shuffle write metrics (`rows` and `bytes`), populated on exit."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    @contextmanager
    def measure_shuffle():
        metrics = SimpleNamespace()
        first_stage_id = get_next_stage_id()
        yield metrics
        tracker = spark.sparkContext.statusTracker()
        stage_ids = filter(
            tracker.getStageInfo, range(first_stage_id, get_next_stage_id())
        )
        stages = [
            context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]
        metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
        metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)

    return measure_shuffle


def make_play_events(n_plays, start=0, **overrides):
    return [
        make_event(ts=NEW_YEAR_MS + 1_000 * n, userid=n % 5, **overrides)
        for n in range(start, start + n_plays)
    ]


@pytest.mark.parametrize(
    ("blocks_per_span", "per_tile", "max_rows"), [(128, 4_096, 6_000), (16, 30, 12_000)]
)
def test_queries_are_not_replicated_per_block(
    spark, shuffled, monkeypatch, blocks_per_span, per_tile, max_rows
):
    monkeypatch.setattr(
        "playmart.operators.nearest.BLOCKS_PER_SPAN", blocks_per_span, raising=False
    )
    monkeypatch.setattr(
        "playmart.operators.nearest.MAX_QUERIES_PER_TILE", per_tile, raising=False
    )
    # Equal vector norms prevent pruning, and integer scores produce many ties.
    queries, items = np.split(
        np.random.default_rng(0).choice([-1.0, 1.0], (500, 12)), [100]
    )
    scores = queries @ items.T
    rankings = np.argsort(-scores, kind="stable").tolist()
    with shuffled() as metrics:
        result_df = top_inner_products(
            literal_rows(
                spark,
                list(enumerate(queries.tolist())),
                query="int",
                vector="array<double>",
            ),
            literal_rows(
                spark,
                list(enumerate(items.tolist())),
                item="int",
                vector="array<double>",
            ),
            literal_rows(
                spark,
                [(query, ranking[0]) for query, ranking in enumerate(rankings)],
                query="int",
                item="int",
            ),
            k=3,
            block_size=5,
        )
        top_k = [
            (query, ranking[rank], rank)
            for query, ranking in enumerate(rankings)
            for rank in (1, 2, 3)
        ]
        assert_rows_equal(
            result_df,
            [
                (query, item, float(scores[query, item]), rank)
                for query, item, rank in top_k
            ],
        )
    assert metrics.rows < max_rows


def test_track_keys_do_not_collide_on_ambiguous_concatenation(spark):
    names = [("a:b", "c"), ("a", "b:c"), ("a", None), (None, "a"), ("a", ""), ("", "a")]
    events = [
        make_event(artist=artist, song=title, userid=n)
        for n, (artist, title) in enumerate(names)
    ]
    songs = [
        song(artist_name=artist, title=title, song_id=str(n))
        for n, (artist, title) in enumerate(names)
    ]
    assert collect_sorted_rows(
        make_star_schema(spark, events, songs).rows(SONGPLAYS), "user_id", "song_id"
    ) == [(n, n) for n in "0145"]


def test_rematched_plays_shuffle_once_for_join_and_once_for_write(
    spark, warehouse, shuffled
):
    join_batch_incrementally(
        warehouse, make_star_schema(spark, make_play_events(2_000), []), "batch-0"
    )
    with shuffled() as metrics:
        join_batch_incrementally(
            warehouse, make_star_schema(spark, [], [song()]), "batch-1"
        )
    assert warehouse.read(SONGPLAYS).count() == 2_000
    assert 2_000 < metrics.rows < 5_000


def test_new_plays_are_added_to_join_state_without_extra_shuffle(
    spark, warehouse, shuffled
):
    with shuffled() as metrics:
        join_batch_incrementally(
            warehouse,
            make_star_schema(spark, make_play_events(2_000), [song()]),
            "batch-0",
        )
    assert warehouse.read(SONGPLAYS).count() == 2_000
    assert 2_000 < metrics.rows < 5_000


def test_large_batch_still_prefilters_table_with_low_overlap(spark, monkeypatch):
    monkeypatch.setattr("playmart.operators.joins.MAX_BROADCAST_HASHES", 10)
    assert collect_sorted_rows(
        prefilter_match_candidates(spark.range(1_000), spark.range(998, 2_000), 1_002)
    ) == [(998,), (999,)]
    assert (
        prefilter_match_candidates(spark.range(1_000), spark.range(500), 500)
        .filter("id < 500")
        .count()
        == 500
    )


def test_audit_deduplicates_plays_during_comparison(spark, warehouse, shuffled):
    star = make_star_schema(
        spark, [make_event(sessionid=n) for n in (0, *range(2_000))], [song()]
    )
    load_history(warehouse, star, STAR_TABLES)
    with shuffled() as metrics:
        report = collect_sorted_rows(audit(warehouse, star))
    assert ("songplays", 2_000, 2_000, 0, 0, 0) in report
    assert 2_000 < metrics.rows < 7_000


def test_export_does_not_shuffle_plays_per_dimension(spark, shuffled, tmp_path):
    events = [*make_play_events(2_000, gender="M"), *make_play_events(5, gender="F")]
    data_dir = write_data_folder(
        tmp_path / "data", log_events=events, song_records=[song(), song(title="Also")]
    )
    with shuffled() as metrics:
        wide_df = export_wide_songplays(spark, data_dir)
    assert (
        collect_sorted_rows(wide_df, "title", "artist_name", "gender")
        == [("Also", "Ana", "F")] * 2_000
    )
    assert 2_000 < metrics.rows < 7_000


def test_adjacent_play_counts_ignore_direction_and_duplicates(spark):
    events = [
        make_event(ts=NEW_YEAR_MS + 1_000 * n, song=title)
        for n, title in enumerate("ABAC")
    ]
    star = make_star_schema(
        spark, events * 2, [song(song_id=title, title=title) for title in "ABC"]
    )
    assert collect_sorted_rows(
        embeddings._count_adjacent_plays(star.valid_candidates(SONGPLAYS))
    ) == [("A", "B", 2), ("A", "C", 1)]


def test_unmatched_filter_does_not_shuffle_matched_plays(spark, shuffled):
    star = make_star_schema(
        spark,
        [
            *make_play_events(2_000),
            make_event(song="Later", userid=7),
            make_event(song=None, userid=8),
        ],
        [song()],
    )
    with shuffled() as metrics:
        assert collect_sorted_rows(
            filter_plays_by_match(star.events, star.songs, matched=False), "userid"
        ) == [(7,), (8,)]
    assert 0 < metrics.rows < 100


def test_edit_distance_join_segments_text_only_for_hot_keys(spark, shuffled):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("aaéè\U0001f3b5"), rng.integers(10)))
        for _ in range(1_000)
    ]
    rows = [(max(n // 20, 1), text) for n, text in enumerate(texts)]
    probes_df = literal_rows(spark, rows, key="int", probe="string")
    with shuffled() as metrics:
        actual = collect_sorted_rows(
            edit_distance_join(
                probes_df,
                probes_df.toDF("key", "target"),
                ["key"],
                "probe",
                "target",
                2,
            )
        )
    pairs = {
        (key, a, b, edit_distance(a, b))
        for key, a in rows
        for other_key, b in rows
        if key == other_key
    }
    assert set(actual) == {pair for pair in pairs if pair[3] <= 2}
    assert 1_000 < metrics.rows < 10_000


def test_vacuum_shuffles_table_once_and_keeps_lowest_ids(spark, warehouse, shuffled):
    table = warehouse.create(SONGPLAYS)
    table.append(
        make_star_schema(spark, make_play_events(2_000), [song()]).rows(SONGPLAYS)
    )
    first_load = collect_sorted_rows(table.read())
    table.append(
        make_star_schema(spark, make_play_events(100), [song()]).rows(SONGPLAYS)
    )
    with shuffled() as metrics:
        vacuum(warehouse, [SONGPLAYS])
    assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == first_load
    assert 2_000 < metrics.rows < 3_000


def test_merge_aggregates_batch_titles_once(spark, warehouse, shuffled):
    events = [
        make_event(),
        make_event(userid=None),
        *(make_event(song=f"Unknown {n}") for n in range(2_000)),
    ]
    with shuffled() as metrics:
        table = merge_table(
            warehouse, make_star_schema(spark, events, [song()]), SONGPLAYS_BY_MONTH
        )
    assert table.read().count() == 1
    assert 2_000 < metrics.rows < 5_000


@pytest.mark.parametrize(("max_accounts", "max_rows"), [(1, 500), (0, 5_000)])
def test_erasing_few_accounts_avoids_table_shuffle(
    spark, warehouse, shuffled, monkeypatch, max_accounts, max_rows
):
    monkeypatch.setattr(
        "playmart.plans.erasure.MAX_BROADCAST_HASHES", max_accounts, raising=False
    )
    load_history(
        warehouse,
        make_star_schema(spark, make_play_events(2_000), [song()]),
        [SONGPLAYS],
    )
    expected = collect_sorted_rows(warehouse.read(SONGPLAYS).filter("user_id != '1'"))
    with shuffled() as metrics:
        erase_accounts(warehouse, literal_rows(spark, [(1,)], user_id="bigint"))
    assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == expected
    assert 0 < metrics.rows < max_rows
