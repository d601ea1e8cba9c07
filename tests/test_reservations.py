"""Numbers reserved by several runs at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from lakestrata.workspace import reserve_numbers


def test_runs_at_once_never_share_a_number(spark, tmp_path):
    state = str(tmp_path / "ids")
    sizes = [1, 7, 3, 20, 1, 5, 2, 9] * 5
    with ThreadPoolExecutor(8) as pool:
        after = list(pool.map(lambda n: reserve_numbers(spark, state, n, 100), sizes))
    taken = sorted(x for last, n in zip(after, sizes) for x in range(last + 1, last + n + 1))
    assert taken == list(range(101, 101 + sum(sizes)))


def test_many_rounds_of_runs_at_once_never_share_a_number(spark, tmp_path):
    for k in range(12):
        with ThreadPoolExecutor(8) as pool:
            after = list(pool.map(lambda _: reserve_numbers(spark, str(tmp_path / f"ids {k}"), 1), range(24)))
        assert sorted(after) == list(range(24))
