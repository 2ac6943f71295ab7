import pytest

from pitwall.plans import  racing


def test_standings_rank_ties_skip(spark, sf_dir):
    df = racing.driver_standings(spark, sf_dir).collect()
    by_season = {}
    for r in df:
        by_season.setdefault(r.race_year, []).append(r)
    for rows in by_season.values():
        for r in rows:
            ahead = sum(
                1
                for o in rows
                if (o.total_points is not None and (r.total_points is None or o.total_points > r.total_points))
                or (o.total_points == r.total_points and o.wins > r.wins)
            )
            assert r.rank == ahead + 1
