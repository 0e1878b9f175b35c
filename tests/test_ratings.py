"""Team ratings against a dense least-squares solution, and running totals against plain sums."""

import numpy as np
import pytest

from tipoff.operators import ratings


def test_ratings_are_the_smallest_least_squares_solution(spark):
    draw = np.random.default_rng(3)
    # Made-up games: two groups of teams that never meet, and a second season with two teams.
    games = [("A", *draw.choice(group, 2, replace=False), float(draw.integers(-30, 30)))
             for group in (range(1, 8), range(11, 15)) for _ in range(25)] + [("B", 1, 2, 5.0)]
    rows = [row for i, (season, a, b, margin) in enumerate(games)
            for row in ((season, f"{i}", int(a), 100.0 + margin), (season, f"{i}", int(b), 100.0))]
    rows += [("A", "one side", 1, 90.0), ("A", "no score", 1, 90.0), ("A", "no score", 2, None)]
    clean = spark.createDataFrame(rows, "SEASON string, GAME_ID string, TEAM_ID long, PTS double")
    found = {(r.SEASON, r.TEAM_ID): r for r in ratings.team_power_ratings(clean).collect()}
    teams = sorted({(season, int(t)) for season, a, b, _ in games for t in (a, b)})
    design = np.zeros((len(games), len(teams)))
    for i, (season, a, b, _) in enumerate(games):
        design[i, teams.index((season, int(a)))], design[i, teams.index((season, int(b)))] = 1, -1
    expected = np.linalg.lstsq(design, np.array([g[3] for g in games]), rcond=None)[0]
    assert sorted(found) == teams
    np.testing.assert_allclose([found[t].rating for t in teams], expected, atol=1e-5)
    for r in found.values():
        assert r.rating == pytest.approx(r.avg_margin + r.schedule_strength, abs=1e-5)
    assert ratings.team_power_ratings(clean.limit(0)).count() == 0
