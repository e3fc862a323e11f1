"""Tests for detecting overlaps between files of long daily series."""

from datetime import timedelta

from basinflow.operators import quality
from basinflow.settings import DAYMET
from tests.support import at, collect_sorted_rows, table

NOONS = [at("1965-01-01 12:00") + timedelta(days=offset) for offset in range(4000)]


def test_finds_exact_overlaps_without_per_day_lookup_rows(spark, monkeypatch):
    lookup_sizes = []
    original_join = quality.lookup_join

    def spy_lookup_join(rows, lookup, *args, **kwargs):
        lookup_sizes.append(lookup.count())
        return original_join(rows, lookup, *args, **kwargs)

    monkeypatch.setattr(quality, "lookup_join", spy_lookup_join)
    files = {
        "a": NOONS[:3000],
        "b": NOONS[500:3500],
        "c": NOONS[3499::2],
        "d": NOONS[3500::2],
    }
    rows = [
        {"file_name": name, "ts": ts}
        for name, timestamps in files.items()
        for ts in timestamps
    ]
    overlaps_df = quality.find_overlapping_files(
        {DAYMET: table(spark, DAYMET.table, rows)}
    )
    assert collect_sorted_rows(
        overlaps_df, "file_a", "file_b", "n_shared", "first_ts", "last_ts"
    ) == [
        ("a", "b", 2500, NOONS[500], NOONS[2999]),
        ("b", "c", 1, NOONS[3499], NOONS[3499]),
    ]
    assert max(lookup_sizes) < 50
