"""Test the invariants of jobs whose exact output is unspecified."""

import statistics
from collections import Counter, defaultdict

import pytest

from arpent.jobs import cleaning, profiling, storage
from arpent.jobs.outputs import OUTPUT_DIR_CONF_KEY
from tests import planar
from tests.helpers import assert_same_rows


def test_column_statistics_are_within_tolerance(territory):
    addresses = territory.rows("addresses")
    rows = territory.run(profiling.column_statistics)
    assert tuple(row.column_name for row in rows) == profiling.ADDRESS_TEXT_COLUMNS
    for row in rows:
        non_null = [
            address[row.column_name]
            for address in addresses
            if address[row.column_name] is not None
        ]
        lengths = list(map(len, non_null))
        assert (row.n_rows, row.n_null, row.max_chars) == (
            len(addresses),
            len(addresses) - len(non_null),
            max(lengths),
        )
        assert row.n_distinct == pytest.approx(len(set(non_null)), rel=0.03, abs=1)
        assert row.median_chars in lengths
        assert sum(n < row.median_chars for n in lengths) <= 0.51 * len(lengths)
        assert sum(n > row.median_chars for n in lengths) <= 0.51 * len(lengths)


def test_estimated_heights_outperform_median_baseline_on_test_set(
    spark, territory, configure, tmp_path
):
    configure({OUTPUT_DIR_CONF_KEY: str(tmp_path)})
    use_by_gid = {row["gid"]: row["desti_dom"] for row in territory.rows("buildings")}
    rows = territory.run(cleaning.estimate_building_heights)
    assert sorted(row.gid for row in rows) == sorted(use_by_gid)
    train_heights_by_use = defaultdict(list)
    for row in rows:
        assert row.subset == (
            "unknown"
            if row.known_height is None
            else "train" if row.gid % 5 else "test"
        )
        if row.subset == "train":
            train_heights_by_use[use_by_gid[row.gid]].append(row.known_height)
    heights = [height for group in train_heights_by_use.values() for height in group]
    assert min(heights) <= min(row.estimate for row in rows) and max(
        row.estimate for row in rows
    ) <= max(heights)

    medians = {
        use: statistics.median(group) for use, group in train_heights_by_use.items()
    }
    test_rows = [row for row in rows if row.subset == "test"]
    model_mae = statistics.mean(
        abs(row.estimate - row.known_height) for row in test_rows
    )
    global_median = statistics.median(heights)
    baseline_mae = statistics.mean(
        abs(medians.get(use_by_gid[row.gid], global_median) - row.known_height)
        for row in test_rows
    )
    assert model_mae < baseline_mae
    report = spark.read.parquet(f"{tmp_path}/estimate_building_heights/errors").first()
    assert tuple(report) == (
        len(test_rows),
        pytest.approx(model_mae),
        pytest.approx(baseline_mae, rel=0.05),
    )


def test_write_sorted_output_is_globally_ordered(territory):
    rows = sorted(
        territory.run(storage.write_sorted), key=lambda row: (row.file_no, row.row_no)
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["gid"], row["commune"]) for row in territory.rows("addresses")],
    )
    sort_keys = [(row.commune is None, row.commune) for row in rows]
    assert sort_keys == sorted(sort_keys)
    counts = Counter(row.file_no for row in rows)
    assert [row[2:] for row in rows] == [
        (n, i + 1) for n in range(1, len(counts) + 1) for i in range(counts[n])
    ]


def test_clustered_files_are_balanced_and_spatially_compact(territory):
    def compute_bounds(geom):
        return (
            planar.box(planar.positions(geom)) if planar.members(geom) else [None] * 4
        )

    def bbox_area(rows):
        xmin, ymin, xmax, ymax = planar.box(
            (row.xmin, row.ymin) for row in rows if row.xmin is not None
        )
        return (xmax - xmin) * (ymax - ymin)

    rows = territory.run(storage.write_spatially_clustered)
    expected = [
        (row["gid"], *compute_bounds(row["geom"]))
        for row in territory.rows("buildings")
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    counts = Counter(row.file_no for row in rows)
    assert len(counts) > 1 and max(counts.values()) < 2 * min(counts.values())
    assert sum(
        bbox_area([row for row in rows if row.file_no == file_no]) for file_no in counts
    ) < 2 * bbox_area(rows)
