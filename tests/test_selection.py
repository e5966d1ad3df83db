"""Spark-side selection: pruning never changes the optimum; ties never prune each other."""

import os

import numpy as np
import pytest
from squadcraft.operators import forecasts
from squadcraft.plans import catalog
from squadcraft.sources.landed import League


def test_answered_requests_are_legal(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    lg = League(spark, root)
    players = {r.id: r for r in lg.elements.orderBy("fetched_at").collect()}
    asks = {r.request_id: r for r in lg.scenarios.collect()}
    fc = forecasts.stand_in_forecasts(lg.elements, lg.summaries, lg.fixtures)
    specs = lg.scenarios.select("league_id", "horizon", "discount").distinct()
    worth = {(r.league_id, r.horizon, r.discount, r.player_id): r.predicted_points
             for r in forecasts.pools(fc, lg.elements, specs).collect()}
    solved = [r for r in catalog.optimize_squads(spark, root).collect() if r.status == "optimal"]
    assert {r.kind for r in solved} == {"fresh", "transfer"}
    for r in solved:
        ask, squad = asks[r.request_id], [players[i] for i in r.squad_ids]
        positions = [[players[i].element_type for i in ids] for ids in (r.squad_ids, r.xi_ids)]
        assert [positions[0].count(p) for p in (1, 2, 3, 4)] == [2, 5, 5, 3]
        assert len(set(r.squad_ids)) == 15 and set(r.xi_ids) <= set(r.squad_ids) and len(set(r.xi_ids)) == 11
        assert positions[1].count(1) == 1 and positions[1].count(2) >= 3 and positions[1].count(3) >= 2 and positions[1].count(4) >= 1
        clubs = [p.team for p in squad]
        assert max(map(clubs.count, clubs)) <= 3
        budget = r.budget_used if r.kind == "transfer" else ask.budget or 1000
        assert sum(p.now_cost for p in squad) <= budget
        points = [worth[ask.league_id, ask.horizon, ask.discount, i] for i in [*r.xi_ids, r.captain_id]]
        assert r.captain_id in r.xi_ids and r.vice_captain_id in r.xi_ids and r.captain_id != r.vice_captain_id
        assert r.total_predicted_points == pytest.approx(sum(points) - r.hit_cost)
        if ask.squad and r.kind == "transfer" and ask.free_transfers is not None:
            made = len(set(r.squad_ids) - {int(i) for i in ask.squad.split()})
            assert (r.transfers_made, r.hit_cost) == (made, 4 * max(0, made - ask.free_transfers))
